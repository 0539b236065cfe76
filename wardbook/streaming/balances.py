"""Incremental aggregates, initialized from the stored stays and updated on corrections and voids.

A change retracts the contribution of the stay's previous version and adds the new one. ``stays`` is
the snapshot before the first change, and is read only when a job starts for the first time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.dates import format_month, month_start
from wardbook.functions.stays import net_amount
from wardbook.operators.changes import CHANGE_HEADING
from wardbook.plans.incremental import (
    add_label_totals,
    add_totals,
    record_spellings,
    init_ledger,
    compute_signed_deltas,
)
from wardbook.sources.database import Database, Draft
from wardbook.streaming.deliveries import start_streaming_job

BEDS_IN_USE = "beds_in_use"
MONTHLY_REVENUE = "monthly_revenue"


def start_beds_in_use(
    stays: DataFrame, changes: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain ``beds_in_use``: the count and earliest admission of open stays per bed type.

    A minimum cannot be retracted, so an intermediate table counts open stays per admission day.
    """
    daily_table = f"{BEDS_IN_USE}_by_day"
    ledger_table = f"{BEDS_IN_USE}_ledger"
    group_keys = ["bed_occupancy", "admit_date"]
    value_cols = [*group_keys, "discharge_date"]

    def apply_deltas(
        draft: Draft, deltas: DataFrame, spelling_source: DataFrame
    ) -> None:
        increments = (
            deltas.filter(isnotnull("admit_date") & isnull("discharge_date"))
            .groupBy(*group_keys)
            .agg(F.sum("sign").alias("beds"))
        )
        spellings = record_spellings(
            draft, f"{BEDS_IN_USE}_spellings", spelling_source, "bed_occupancy"
        )
        daily_totals = add_label_totals(
            draft.read(daily_table), increments, group_keys, spellings
        )
        by_bed_type = draft.replace(
            daily_table, daily_totals.filter(col("beds") != 0)
        ).groupBy("bed_occupancy")
        earliest_admit = F.min("admit_date").alias("earliest_admit_date")
        draft.replace(
            BEDS_IN_USE,
            by_bed_type.agg(F.sum("beds").alias("beds_in_use"), earliest_admit),
        )

    def initialize(draft: Draft) -> None:
        draft.create(daily_table, "bed_occupancy string, admit_date date, beds bigint")
        initial_deltas = init_ledger(draft, ledger_table, stays, value_cols)
        apply_deltas(draft, initial_deltas, initial_deltas)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        apply_deltas(
            draft,
            compute_signed_deltas(draft, ledger_table, batch_df, value_cols),
            batch_df,
        )

    bed_changes = changes.select(*CHANGE_HEADING, *value_cols)
    return start_streaming_job(
        bed_changes, database, BEDS_IN_USE, initialize, process_batch, every
    )


def start_net_revenue(
    stays: DataFrame, changes: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_revenue``: stay counts and billing net of insurance per admission month."""
    ledger_table = f"{MONTHLY_REVENUE}_ledger"
    value_cols = ["admit_date", "billing_amount", "health_insurance_amount"]

    def apply_deltas(draft: Draft, deltas: DataFrame) -> None:
        sign, net = col("sign"), net_amount()
        increments = (
            deltas.groupBy(month_start("admit_date").alias("month"))
            .agg(
                F.sum(sign).alias("patients"),
                F.sum(when(net.isNotNull(), sign).otherwise(0)).alias(
                    "billed_patients"
                ),
                F.sum(net * sign).alias("net_revenue"),
            )
            .withColumn("month", format_month("month"))
        )
        monthly_totals = (
            add_totals(draft.read(MONTHLY_REVENUE), increments, ["month"])
            .filter(col("patients") != 0)
            .withColumn(
                "net_revenue", when(col("billed_patients") != 0, col("net_revenue"))
            )
        )
        draft.replace(MONTHLY_REVENUE, monthly_totals)

    def initialize(draft: Draft) -> None:
        schema = (
            "month string, patients bigint, billed_patients bigint, net_revenue bigint"
        )
        draft.create(MONTHLY_REVENUE, schema)
        apply_deltas(draft, init_ledger(draft, ledger_table, stays, value_cols))

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        apply_deltas(
            draft, compute_signed_deltas(draft, ledger_table, batch_df, value_cols)
        )

    billing_changes = changes.select(*CHANGE_HEADING, *value_cols)
    return start_streaming_job(
        billing_changes, database, MONTHLY_REVENUE, initialize, process_batch, every
    )
