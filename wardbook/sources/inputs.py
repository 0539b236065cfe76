"""Read the input datasets in a *data folder* with their declared schemas.

Each input is ``<name>.parquet``, either a single file or a folder of files:

- ``stays``: the typed table, one row per ``patient_id``;
- ``stay_changes``: the change feed;
- ``pending_stays``: typed batches waiting to be appended;
- ``staged_rows``: raw sheets, split into string cells;
- ``export_lines``: CSV exports, archived line by line. Alternatively, the CSV files themselves can
  be provided in a folder named ``exports``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardbook import schema
from wardbook.sources.csv_folder import read_csv_folder, watch_csv_folder
from wardbook.sources.files import Folder

MAX_BYTES_PER_TRIGGER = 256 * 2**30


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed stays table."""
    return _read_parquet(spark, data_dir, "stays", schema.STAY_SCHEMA)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed."""
    return _read_parquet(spark, data_dir, "stay_changes", schema.CHANGE_SCHEMA)


def read_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batches waiting to be appended."""
    return _read_parquet(spark, data_dir, "pending_stays", schema.PENDING_SCHEMA)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged rows of the raw sheets."""
    return _read_parquet(spark, data_dir, "staged_rows", schema.STAGED_SCHEMA)


def find_export_folder(spark: SparkSession, data_dir: str) -> str | None:
    """Return the path of the CSV export folder, or None if it does not exist."""
    folder = f"{data_dir}/exports"
    return folder if Folder(spark, folder).exists() else None


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports as numbered lines, from the export folder or the Parquet archive."""
    if folder := find_export_folder(spark, data_dir):
        return read_csv_folder(spark, folder)
    return _with_file_name_from_id(
        _read_parquet(spark, data_dir, "export_lines", schema.EXPORT_LINE_SCHEMA)
    )


def stream_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stays as a stream."""
    return stream_parquet(
        spark, _build_path_glob(data_dir, "stays"), schema.STAY_SCHEMA
    )


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed as a stream."""
    return stream_parquet(
        spark, _build_path_glob(data_dir, "stay_changes"), schema.CHANGE_SCHEMA
    )


def stream_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV exports as whole files, from the export folder or the Parquet archive.

    The archive is read in one micro-batch because an export's lines may be in any of its files.
    """
    if folder := find_export_folder(spark, data_dir):
        return watch_csv_folder(spark, folder)
    reader = spark.readStream.schema(schema.EXPORT_LINE_SCHEMA)
    return _with_file_name_from_id(
        reader.parquet(_build_path_glob(data_dir, "export_lines"))
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    input_schema: StructType,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files from a folder, splitting any backlog into size-limited micro-batches."""
    reader = spark.readStream.schema(input_schema).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    return reader.parquet(path)


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, input_schema: StructType
) -> DataFrame:
    return spark.read.schema(input_schema).parquet(f"{data_dir}/{name}.parquet")


def _build_path_glob(data_dir: str, name: str) -> str:
    """Build a glob for the input, because a streaming source treats a plain path as a folder."""
    return f"{data_dir}/{{{name}.parquet}}"


def _with_file_name_from_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("file_name", col("file_id").cast("string"))
