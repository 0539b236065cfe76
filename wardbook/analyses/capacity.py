"""Daily bed occupancy reports.

A stay occupies a bed from its admission date (inclusive) to its discharge date (exclusive), or
through the report date if it is still open. Stays are never exploded into one row per day. Instead,
each emits a +1 and a -1 delta, which are summed per day, and a running total gives the occupancy.
Consecutive days are packed into one row, so labels are hashed and sorted per block, not per day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    flatten,
    get,
    greatest,
    lead,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from wardbook.operators.spellings import merge_keyed_spellings

BLOCK_DAYS = 16


def daily_bed_census(stays: DataFrame, report_date: date) -> DataFrame:
    """Count occupied beds and newly admitted patients per day and bed type."""
    block_window = Window.partitionBy("label_key").orderBy("first_day")
    closing_occupancy = F.sum(_array_sum(col("changes"))).over(block_window)
    days_to_next_block = lead("first_day").over(block_window) - col("first_day")
    daily_rows = (
        _aggregate_occupancy_changes(stays, "bed_occupancy", report_date)
        .withColumns({"closing": closing_occupancy, "until_next": days_to_next_block})
        .withColumn(
            "days", when(col("closing") > 0, col("until_next")).otherwise(BLOCK_DAYS)
        )
        .withColumn("night", explode(sequence(lit(0), col("days") - 1)))
    )
    remaining_delta = _array_sum(F.slice("changes", col("night") + 2, BLOCK_DAYS))
    return daily_rows.select(
        date_from_unix_date(col("first_day") + col("night")).alias("census_date"),
        "bed_occupancy",
        (col("closing") - remaining_delta).alias("beds_in_use"),
        zeroifnull(get("arrivals", "night")).alias("new_patients"),
    ).filter(col("beds_in_use") > 0)


def doctor_peak_caseload(stays: DataFrame, report_date: date) -> DataFrame:
    """Compute each doctor's peak concurrent patients and longest run of days with patients."""
    # The collected list is bounded by the date range (one entry per block), not the stay count.
    sorted_blocks = sort_array(collect_list(struct("first_day", "changes")))
    doctor_stats = (
        _aggregate_occupancy_changes(stays, "doctor", report_date)
        .dropna(subset="doctor")
        .groupBy("label_key", "doctor")
        .agg(_sweep_occupancy(sorted_blocks).alias("swept"))
    )
    return doctor_stats.select(
        "doctor",
        "swept.peak_patients",
        date_from_unix_date(col("swept.peak_day").cast("int")).alias("peak_date"),
        "swept.busy_days",
        "swept.longest_busy_run",
    )


def _aggregate_occupancy_changes(
    stays: DataFrame, label_col: str, report_date: date
) -> DataFrame:
    """Aggregate daily ``arrivals`` and net ``changes`` into arrays per label and block of days.

    Each block starts at ``first_day``, in days since the Unix epoch. Blocks with no admissions or
    discharges are omitted.
    """
    end_date = least("discharge_date", lit(report_date + timedelta(days=1)))
    event_days = when(
        col("admit_date") < end_date,
        array(unix_date("admit_date"), unix_date(end_date)),
    )
    day_offset = pmod("day", lit(BLOCK_DAYS))
    is_arrival = col("move") == 0
    offsets = range(BLOCK_DAYS)
    measures = {
        "changes": when(is_arrival, 1).otherwise(-1),
        "arrivals": is_arrival.cast("int"),
    }
    sum_exprs = (
        F.sum(when(day_offset == offset, value).otherwise(0)).alias(f"{name}_{offset}")
        for name, value in measures.items()
        for offset in offsets
    )
    array_exprs = (
        array(*(f"{name}_{offset}" for offset in offsets)).alias(name)
        for name in measures
    )
    # Use an outer explode so stays with no occupancy still contribute their label spellings.
    block_totals = (
        stays.select(label_col, posexplode_outer(event_days).alias("move", "day"))
        .groupBy(label_col, (col("day") - day_offset).alias("first_day"))
        .agg(*sum_exprs)
    )
    return (
        merge_keyed_spellings(block_totals, label_col, "first_day")
        .dropna(subset="first_day")
        .select("label_key", label_col, "first_day", *array_exprs)
    )


def _sweep_occupancy(blocks: Column) -> Column:
    """Compute peak occupancy and busy-day statistics in one pass over a label's sorted blocks."""

    def extract_events(block: Column) -> Column:
        def to_event(delta: Column, offset: Column) -> Column:
            day = block.first_day.cast("long") + offset
            return struct(day.alias("day"), delta.alias("change"))

        return F.filter(
            transform(block.changes, to_event), lambda event: event.change != 0
        )

    def apply_event(acc: Column, event: Column) -> Column:
        was_busy = acc.patients > 0
        patients = acc.patients + event.change
        occupied_days = when(was_busy, event.day - acc.day).otherwise(0)
        run_length = when(was_busy, acc.run + occupied_days).otherwise(0)
        peak_day = when(patients > acc.peak_patients, event.day).otherwise(acc.peak_day)
        return struct(
            event.day.alias("day"),
            patients.alias("patients"),
            run_length.alias("run"),
            greatest(acc.peak_patients, patients).alias("peak_patients"),
            peak_day.alias("peak_day"),
            (acc.busy_days + occupied_days).alias("busy_days"),
            greatest(acc.longest_busy_run, run_length).alias("longest_busy_run"),
        )

    fields = (
        "day patients run peak_patients peak_day busy_days longest_busy_run".split()
    )
    initial_state = struct(*(lit(0).cast("long").alias(name) for name in fields))
    return aggregate(
        flatten(transform(blocks, extract_events)), initial_state, apply_event
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
