"""Queries that run a streaming job to completion on a data folder and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardbook.sources.database import Database
from wardbook.sources.inputs import (
    read_stays,
    stream_changes,
    stream_exports,
    stream_stays,
)
from wardbook.streaming import alerts, balances, counts, intake


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as a stream and return the load status of each file."""
    intake_log = _run_stream_and_read(
        intake.start_csv_intake, intake.INTAKE_LOG, stream_exports(spark, data_dir)
    )
    return intake_log.select("file_id", "records", "status")


def stream_current_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each stay according to the change feed."""
    changes = stream_changes(spark, data_dir)
    return _run_stream_and_read(
        intake.start_current_stays, intake.CURRENT_STAYS, changes
    )


def stream_monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per month and diagnosis from the stream of stays."""
    stays = stream_stays(spark, data_dir)
    return _run_stream_and_read(
        counts.start_monthly_admissions, counts.ADMISSION_COUNTS, stays
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late changes per hour and change type."""
    changes = stream_changes(spark, data_dir)
    return _run_stream_and_read(
        counts.start_hourly_activity, counts.HOURLY_ACTIVITY, changes
    )


def stream_rolling_test_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tests ordered in each seven-day sliding window."""
    changes = stream_changes(spark, data_dir)
    return _run_stream_and_read(
        counts.start_rolling_test_demand, counts.TEST_DEMAND, changes
    )


def stream_beds_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied beds per bed type after applying all changes."""
    stays = read_stays(spark, data_dir)
    changes = stream_changes(spark, data_dir)
    return _run_stream_and_read(
        balances.start_beds_in_use, balances.BEDS_IN_USE, stays, changes
    )


def stream_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per admission month after applying all changes."""
    stays = read_stays(spark, data_dir)
    changes = stream_changes(spark, data_dir)
    return _run_stream_and_read(
        balances.start_net_revenue, balances.MONTHLY_REVENUE, stays, changes
    )


def stream_billing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming bills that exceed twice the baseline amount."""
    stays = read_stays(spark, data_dir)
    changes = stream_changes(spark, data_dir)
    return _run_stream_and_read(
        alerts.start_billing_alerts, alerts.BILLING_ALERTS, stays, changes
    )


def stream_followup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients who had no follow-up within 30 days of discharge."""
    changes = stream_changes(spark, data_dir)
    return _run_stream_and_read(
        alerts.start_followup_alerts, alerts.FOLLOWUP_ALERTS, changes
    )


def _run_stream_and_read(
    start: Callable[..., StreamingQuery], table: str, *inputs: DataFrame
) -> DataFrame:
    database = Database.scratch(inputs[0].sparkSession, table)
    start(*inputs, database).awaitTermination()
    return database.read(table)
