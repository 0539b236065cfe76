"""Ingestion checks exposed as queries over a data directory; see :mod:`wardbook.sources.inputs`."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.ingest import conform, exports, keys, profile
from wardbook.sources.inputs import read_exports, read_pending, read_staged, read_stays


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into string columns named after the table's columns."""
    return exports.parse_records(read_exports(spark, data_dir))


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, unknown and duplicate columns in each export's header."""
    return exports.check_headers(read_exports(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count and inferred type of each column in each raw sheet."""
    return profile.profile_sheets(read_staged(spark, data_dir))


def parse_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw admission and discharge dates, flagging sheets rejected for an invalid date."""
    return conform.parse_stay_dates(read_staged(spark, data_dir))


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw follow-up dates, flagging unparseable values that were coerced to null."""
    return conform.parse_followup_dates(read_staged(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells that violate the table's numeric types or label length limits."""
    return conform.find_invalid_cells(read_staged(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending ids that would violate the primary key."""
    return keys.find_key_violations(
        read_stays(spark, data_dir), read_pending(spark, data_dir)
    )


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pending rows with the stored stays that have the same id."""
    return keys.diff_resent_rows(
        read_stays(spark, data_dir), read_pending(spark, data_dir)
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six stays by id."""
    return profile.preview_rows(read_stays(spark, data_dir))
