"""Incrementally maintain monthly admission and discharge counts per bed type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from wardbook.functions.dates import format_month, month_start
from wardbook.plans.incremental import (
    add_label_totals,
    record_spellings,
    init_ledger,
    compute_signed_deltas,
)
from wardbook.sources.database import Database, Draft

BED_FLOW = "bed_flow"
BED_FLOW_LEDGER = "bed_flow_ledger"
BED_FLOW_SPELLINGS = "bed_flow_spellings"

BED_FLOW_SCHEMA = """
    month string, bed_occupancy string,
    total_monthly_admissions bigint, total_monthly_discharges bigint,
    admissions_change bigint, discharges_change bigint
"""
FLOW_DATE_COLUMNS = {"admissions": "admit_date", "discharges": "discharge_date"}


def update_bed_flow(
    stays: DataFrame, changes: DataFrame, database: Database
) -> DataFrame:
    """Apply the changes to every affected month of ``bed_flow`` and return the table.

    The first call stores baseline counts from ``stays``, the snapshot before any change. Each
    change then retracts the stay's previous version and adds the new one. The ``_change`` columns
    hold the difference from the baseline. A redelivered change is counted only once.
    """
    columns = ["bed_occupancy", *FLOW_DATE_COLUMNS.values()]
    if BED_FLOW not in database.current():
        with database.next_release() as draft:
            draft.create(BED_FLOW, BED_FLOW_SCHEMA)
            baseline = init_ledger(draft, BED_FLOW_LEDGER, stays, columns)
            _apply_flows(draft, _compute_flows(baseline, is_change=False), baseline)

    with database.next_release() as draft:
        deltas = compute_signed_deltas(draft, BED_FLOW_LEDGER, changes, columns)
        return _apply_flows(draft, _compute_flows(deltas, is_change=True), changes)


def _compute_flows(signed_stays: DataFrame, is_change: bool) -> DataFrame:
    month_cols = [
        month_start(date_col).alias(flow_type)
        for flow_type, date_col in FLOW_DATE_COLUMNS.items()
    ]
    events = signed_stays.unpivot(
        ["bed_occupancy", "sign"], month_cols, "side", "month"
    ).dropna()
    agg_exprs = []
    for flow_type in FLOW_DATE_COLUMNS:
        net_count = F.sum(when(col("side") == flow_type, col("sign")).otherwise(0))
        agg_exprs.append(net_count.alias(f"total_monthly_{flow_type}"))
        agg_exprs.append(
            (net_count if is_change else lit(0)).alias(f"{flow_type}_change")
        )
    flows = events.groupBy("month", "bed_occupancy").agg(*agg_exprs)
    return flows.withColumn("month", format_month("month"))


def _apply_flows(draft: Draft, flows: DataFrame, label_source: DataFrame) -> DataFrame:
    keys = ["month", "bed_occupancy"]
    spellings = record_spellings(
        draft, BED_FLOW_SPELLINGS, label_source, "bed_occupancy"
    )
    totals = add_label_totals(draft.read(BED_FLOW), flows, keys, spellings)
    has_nonzero_count = greatest(
        *(col(name) != 0 for name in totals.columns if name not in keys)
    )
    return draft.replace(BED_FLOW, totals.filter(has_nonzero_count))
