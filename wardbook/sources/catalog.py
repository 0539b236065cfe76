"""Register stored tables in the Spark catalog so that SQL clients can query them."""

import re
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

PARTITION_COLUMNS = "written string, key_range bigint"
PARTITIONS_PER_STATEMENT = 500

_MANAGED_VIEW_COMMENT = "The published partitions of a wardbook table"


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe as both a folder name and an unquoted SQL identifier."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"{name!r} must be lower-case letters, digits and underscores")
    return name


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {validate_identifier(name)} LOCATION ?",
        [location],
    )


def register_external_table(
    spark: SparkSession, table: str, schema: StructType, location: str
) -> None:
    """Register ``table`` as an external Parquet table at ``location``, atomically if possible."""
    if (
        _get_table_type(spark, table) == "TABLE"
        and spark.table(table).schema.toDDL() == schema.toDDL()
    ):
        spark.sql(f"ALTER TABLE {table} SET LOCATION ?", [location])
    else:
        unregister_table(spark, table)
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION ?",
            [location],
        )


def register_partitioned_view(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    partitions: Collection[str],
) -> None:
    """Register ``table`` as a view over only the given ``partitions`` under ``location``.

    The view hides the partition columns and alternates between two partitioned backing tables
    (blue/green): the standby table is updated first, then the view switches to it atomically.
    """
    if _get_table_type(spark, table) == "TABLE":
        unregister_table(spark, table)
    view_ddl = (
        spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
        if _get_table_type(spark, table)
        else ""
    )
    standby = next(name for name in _backing_table_names(table) if name not in view_ddl)

    if (
        _get_table_type(spark, standby)
        and spark.table(standby).schema[:-2].toDDL() != schema.toDDL()
    ):
        spark.sql(f"DROP TABLE {standby}")
    definition = (
        f"({schema.toDDL()}) USING parquet PARTITIONED BY ({PARTITION_COLUMNS})"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {standby} {definition} LOCATION ?", [location]
    )
    existing = {row[0] for row in spark.sql(f"SHOW PARTITIONS {standby}").collect()}
    _alter_partitions(
        spark,
        f"ALTER TABLE {standby} DROP",
        ",",
        sorted(existing.difference(partitions)),
    )
    _alter_partitions(
        spark, f"ALTER TABLE {standby} ADD", "", sorted(set(partitions) - existing)
    )
    query = f"SELECT * EXCEPT (written, key_range) FROM {standby}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} COMMENT '{_MANAGED_VIEW_COMMENT}' AS {query}"
    )


def unregister_table(spark: SparkSession, table: str) -> None:
    """Drop a table from the catalog without deleting its data files."""
    if table_type := _get_table_type(spark, table):
        spark.sql(f"DROP {table_type} {table}")
    if table_type == "VIEW":
        for name in _backing_table_names(table):
            unregister_table(spark, name)


def _backing_table_names(table: str) -> tuple[str, str]:
    return f"{table}__ranges_a", f"{table}__ranges_b"


def _alter_partitions(
    spark: SparkSession, command: str, separator: str, partitions: list[str]
) -> None:
    specs = [
        re.sub(r"written=(.*)/(.*)", r" PARTITION (written='\1', \2)", path)
        for path in partitions
    ]
    for start in range(0, len(specs), PARTITIONS_PER_STATEMENT):
        spark.sql(
            command + separator.join(specs[start : start + PARTITIONS_PER_STATEMENT])
        )


def _get_table_type(spark: SparkSession, table: str) -> str | None:
    """Return ``TABLE``, ``VIEW`` or None. Raise unless it is an external table or a wardbook view."""
    if not spark.catalog.tableExists(table):
        return None
    entry = spark.catalog.getTable(table)
    if entry.tableType != "EXTERNAL" and entry.description != _MANAGED_VIEW_COMMENT:
        raise ValueError(
            f"the catalog already holds {table}, and not as an external table"
        )
    return "TABLE" if entry.tableType == "EXTERNAL" else "VIEW"
