"""Streaming count aggregations.

No watermarks are used: late rows are always counted, and duplicates are detected no matter how long
after the original they arrive. Seen ids are therefore stored in a table, not in executor memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    lit,
    make_dt_interval,
    sequence,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.dates import hour_start, format_month, month_start
from wardbook.operators.changes import ADMIT
from wardbook.operators.spellings import merge_spellings
from wardbook.plans.incremental import (
    add_label_totals,
    add_totals,
    append_new_changes,
    record_spellings,
)
from wardbook.sources.database import Database, Draft
from wardbook.streaming.deliveries import start_streaming_job

ADMISSION_COUNTS = "admission_counts"
HOURLY_ACTIVITY = "hourly_activity"
LATE_CHANGES = "late_changes"
TEST_DEMAND = "test_demand"


def start_monthly_admissions(
    stays: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain ``admission_counts`` per month and diagnosis, with one state row per group."""

    def create_tables(draft: Draft) -> None:
        draft.create(
            ADMISSION_COUNTS, "month string, diagnosis string, admissions bigint"
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        counts = merge_spellings(batch_df, "diagnosis", "first_day")
        month = format_month("first_day").alias("month")
        draft.replace(ADMISSION_COUNTS, counts.select(month, "diagnosis", "admissions"))

    monthly_counts = stays.groupBy(
        "diagnosis", month_start("admit_date").alias("first_day")
    ).agg(count("*").alias("admissions"))
    return start_streaming_job(
        monthly_counts,
        database,
        ADMISSION_COUNTS,
        create_tables,
        process_batch,
        every,
        "complete",
    )


def start_hourly_activity(
    changes: DataFrame,
    database: Database,
    every: str | None = None,
    late_hours: int = 24,
) -> StreamingQuery:
    """Maintain ``hourly_activity``, the counts of on-time and late changes per hour and type.

    A change is late when it arrives more than ``late_hours`` after its event time. Late changes are
    also deduplicated and appended to ``late_changes`` with all their columns.
    """
    group_keys = ["hour_start", "change_type"]
    deadline = col("changed_at") + make_dt_interval(hours=lit(late_hours))
    is_late = col("received_at") > deadline

    def create_tables(draft: Draft) -> None:
        schema = (
            "hour_start timestamp_ntz, change_type string, on_time bigint, late bigint"
        )
        draft.create(HOURLY_ACTIVITY, schema)
        draft.create(LATE_CHANGES, changes.schema, "change_id")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        flagged_changes = batch_df.select(
            "change_id",
            hour_start("changed_at").alias("hour_start"),
            "change_type",
            (~is_late).cast("long").alias("on_time"),
            is_late.cast("long").alias("late"),
        )
        increments = append_new_changes(
            draft, f"{HOURLY_ACTIVITY}_seen", flagged_changes
        ).drop("change_id")
        draft.replace(
            HOURLY_ACTIVITY,
            add_totals(draft.read(HOURLY_ACTIVITY), increments, group_keys),
        )
        append_new_changes(draft, LATE_CHANGES, batch_df.filter(is_late))

    return start_streaming_job(
        changes, database, HOURLY_ACTIVITY, create_tables, process_batch, every
    )


def start_rolling_test_demand(
    changes: DataFrame,
    database: Database,
    every: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain ``test_demand``, the counts of tests ordered at admission per sliding window.

    A window starts each midnight. Orders are pre-aggregated by day, so only the daily counts are
    exploded into their windows.
    """

    def create_tables(draft: Draft) -> None:
        draft.create(
            TEST_DEMAND, "window_start date, test string, tests_ordered bigint"
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        orders = batch_df.filter(col("change_type") == ADMIT).select(
            "change_id", to_date("changed_at").alias("day"), "test"
        )
        increments = (
            append_new_changes(draft, f"{TEST_DEMAND}_seen", orders)
            .groupBy("day", "test")
            .agg(count("*").alias("tests_ordered"))
            .withColumn("days_in", explode(sequence(lit(0), lit(window_days - 1))))
            .select(
                date_sub("day", "days_in").alias("window_start"),
                "test",
                "tests_ordered",
            )
        )
        spellings = record_spellings(
            draft, f"{TEST_DEMAND}_spellings", batch_df, "test"
        )
        group_keys = ["window_start", "test"]
        demand = add_label_totals(
            draft.read(TEST_DEMAND), increments, group_keys, spellings
        )
        draft.replace(TEST_DEMAND, demand)

    changes_with_test = changes.select(
        "change_id", "change_type", "changed_at", "test"
    ).dropna(subset="test")
    return start_streaming_job(
        changes_with_test, database, TEST_DEMAND, create_tables, process_batch, every
    )
