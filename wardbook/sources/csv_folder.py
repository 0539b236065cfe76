"""Read folders of CSV exports as numbered lines: ``file_id, file_name, line_no, line_text``.

Files are read as splittable text, so a very large export is processed by many tasks. They are
numbered in arrival order: by modification time, then by name. An empty file sorts last and gets
one empty placeholder line, so that it is reported like any other file with an invalid header.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
    year,
)

from wardbook.functions.cells import MISSING_TOKENS, finite_or_null
from wardbook.operators.joins import join_group_facts
from wardbook.operators.ordering import with_running_totals
from wardbook.schema import DATE_COLUMNS, MAX_LABEL_LENGTHS, STAY_COLUMNS
from wardbook.workspace import checkpointed

CSV_GLOB = "*.{csv,CSV,csv.gz,csv.bz2}"
QUARANTINE_FOLDER = "set_aside"


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the numbered lines of every CSV file in the folder.

    Raise if there are none: the path is probably wrong and would otherwise load as an empty table.
    """
    raw_lines = _clone_session_with_fixed_splits(spark).read.text(
        folder, pathGlobFilter=CSV_GLOB
    )
    if raw_lines.isEmpty():
        raise FileNotFoundError(f"{folder} holds no CSV exports")
    return _number_lines(
        _with_file_metadata(raw_lines),
        _list_source_files(spark, raw_lines),
        files_before=0,
    )


def list_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_url, modified, bytes`` without opening files. ``modified`` is null if empty."""
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter=CSV_GLOB)
    non_empty_files = files.select("_metadata.file_path", "modificationTime", "length")
    metadata = non_empty_files.toDF("file_url", "modified", "bytes")
    return (
        _list_source_files(spark, files)
        .join(metadata, "file_url", "left")
        .fillna({"bytes": 0})
    )


def watch_csv_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the folder's files for :func:`number_batch_files`. No file spans micro-batches."""
    reader = spark.readStream.option("pathGlobFilter", CSV_GLOB)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_file_metadata(reader.text(folder)).withMetadata(
        "file_url", {"folder": folder}
    )


def number_batch_files(batch_df: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Number a micro-batch's files, continuing after ``processed_files`` (keyed by ``file_name``).

    Empty files produce no rows in a stream, so they are taken from the folder listing instead.
    """
    folder = batch_df.schema["file_url"].metadata["folder"]
    listing = list_csv_folder(processed_files.sparkSession, folder)
    empty_files = listing.filter("bytes = 0").withColumn(
        "file_name", _decode_file_name()
    )
    new_empty_files = empty_files.join(
        processed_files, "file_name", "left_anti"
    ).select("file_url")
    return _number_lines(batch_df, new_empty_files, processed_files.count())


def write_csv_folder(stays: DataFrame, folder: str) -> DataFrame:
    """Export stays to a new folder as CSV files that round-trip to exactly the same rows.

    Stays that cannot be serialized losslessly are quarantined unchanged in the Parquet subfolder
    ``set_aside`` and returned, with the offending column names in ``unwritable``.
    """
    # Avoid scientific notation, which is the default for very large or very small floats.
    feedback = col("feedback").cast("string")
    decimal_feedback = when(~feedback.contains("E"), feedback).when(
        feedback.isNotNull(), format_string("%.60f", "feedback")
    )
    stays = stays.select(*STAY_COLUMNS, _unserializable_columns().alias("unwritable"))
    writable = stays.filter("unwritable = ''").drop("unwritable")
    writable.withColumn("feedback", decimal_feedback).write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    stays.filter("unwritable != ''").write.parquet(f"{folder}/{QUARANTINE_FOLDER}")
    return read_quarantined_stays(stays.sparkSession, folder)


def read_quarantined_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stays that :func:`write_csv_folder` could not serialize to CSV."""
    return spark.read.parquet(f"{folder}/{QUARANTINE_FOLDER}")


def _unserializable_columns() -> Column:
    """Return the comma-separated names of the columns that would not round-trip through CSV.

    This covers years outside 1-9999, non-finite feedback, and labels that are too long, contain
    a line break or match a missing-value token.
    """
    violations = {name: ~year(name).between(1, 9999) for name in DATE_COLUMNS}
    for name, max_length in MAX_LABEL_LENGTHS.items():
        label = col(name)
        is_unreadable = label.isin(*MISSING_TOKENS) | label.rlike(r"[\r\n]")
        violations[name] = is_unreadable | (length(label) > max_length)
    violations["feedback"] = (
        isnotnull("feedback") & finite_or_null(col("feedback")).isNull()
    )
    return concat_ws(
        ",", *(when(condition, name) for name, condition in violations.items())
    )


def _number_lines(
    raw_lines: DataFrame, listing: DataFrame, files_before: int
) -> DataFrame:
    """Assign IDs to the files in ``raw_lines`` and ``listing``, and number their lines from 1.

    A task reads a file block in order, so a line number is the position within the block plus the
    line count of earlier blocks. Only the per-block counts are shuffled; the text is not copied.
    """
    raw_lines = raw_lines.withColumn("place", monotonically_increasing_id())
    block_keys = ["file_url", "block_start"]
    block_counts = raw_lines.groupBy(*block_keys, "modified").agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    file_window = Window.partitionBy("file_url").orderBy("block_start")
    blocks = listing.join(block_counts, "file_url", "full").select(
        *block_keys,
        "modified",
        isnull("lines").alias("is_empty"),
        _decode_file_name().alias("file_name"),
        (F.sum("lines").over(file_window) - col("lines") - col("first") + 1).alias(
            "shift"
        ),
        (row_number().over(file_window) == 1).cast("int").alias("opens_file"),
    )
    arrival_order = ["is_empty", "modified", "file_name", *block_keys]
    blocks = with_running_totals(blocks, [], arrival_order, {"file_id": "opens_file"})
    blocks = checkpointed(blocks.withColumn("file_id", col("file_id") + files_before))

    file_cols = ["file_id", "file_name"]
    placeholder_lines = blocks.filter("is_empty").select(
        *file_cols, lit(1).cast("long"), lit("")
    )
    joined = join_group_facts(
        raw_lines.drop("modified"),
        blocks.select(*block_keys, *file_cols, "shift"),
        block_keys,
    )
    lines = joined.select(*file_cols, col("place") + col("shift"), "line_text")
    return placeholder_lines.union(lines).toDF(*file_cols, "line_no", "line_text")


def _clone_session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so file splits stay the same across scans as the executor count changes."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    return session


def _list_source_files(spark: SparkSession, source_df: DataFrame) -> DataFrame:
    """Return the source's input files as rows. Unlike a scan, this includes zero-byte files."""
    jvm = spark._jvm
    urls = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source_df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        urls, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # URLs without a host have one slash after the scheme in a scan, but three in the listing.
    normalized_url = regexp_replace("value", "^([^/]*:)///", "$1/")
    return DataFrame(dataset.toDF(), spark).select(normalized_url.alias("file_url"))


def _decode_file_name() -> Column:
    return url_decode(
        replace(substring_index("file_url", "/", -1), lit("+"), lit("%2B"))
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        col("_metadata.file_path").alias("file_url"),
        col("_metadata.file_modification_time").alias("modified"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )
