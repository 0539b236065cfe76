"""Co-occurrence analysis of diagnoses, tests, bed types and doctors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id, try_divide

from wardbook.analyses.summaries import summarize
from wardbook.operators.joins import build_matrix_grid
from wardbook.operators.spellings import (
    merge_crossed_spellings,
    with_label_keys,
    with_display_labels,
)
from wardbook.workspace import checkpointed


def dashboard_filter_cube(stays: DataFrame) -> DataFrame:
    """Compute totals for every combination of the year, diagnosis, bed type and test filters.

    ``rolled_up`` is the grouping ID, with one bit per rolled-up dimension (8, 4, 2 and 1, in that
    order). It distinguishes subtotals from actual nulls. The cube runs on pre-aggregated totals
    rather than raw stays.
    """
    label_cols = ["diagnosis", "bed_occupancy", "test"]
    measures = ["billed_total", "insured_total", "days_total", "days_count"]
    partial_aggs = summarize(stays, ["Years", *label_cols], measures)
    base_aggs = merge_crossed_spellings(partial_aggs, label_cols, "Years")
    totals = base_aggs.cube("Years", *label_cols).agg(
        grouping_id().alias("rolled_up"),
        F.sum("stay_count").alias("patients"),
        F.sum("billed_total").alias("billed"),
        F.sum("insured_total").alias("insured"),
        try_divide(F.sum("days_total"), F.sum("days_count")).alias("avg_stay"),
    )
    return totals.select(
        "rolled_up", "Years", *label_cols, "patients", "billed", "insured", "avg_stay"
    )


def diagnosis_test_lift(stays: DataFrame) -> DataFrame:
    """Compute the lift (observed count / count expected by chance) of each diagnosis-test pair.

    Unobserved pairs are included with a lift of 0.
    """
    label_cols = ["diagnosis", "test"]
    observed = _count_non_null_combinations(stays, label_cols)
    diagnosis_counts = observed.groupBy("diagnosis").agg(
        F.sum("count").alias("with_diagnosis")
    )
    test_counts = observed.groupBy("test").agg(F.sum("count").alias("with_test"))
    total_stays = observed.agg(F.sum("count")).scalar()
    expected = col("with_diagnosis").cast("double") * col("with_test") / total_stays
    return (
        build_matrix_grid(diagnosis_counts, test_counts)
        .join(observed, label_cols, "left")
        .fillna({"count": 0})
        .select(*label_cols, col("count").alias("observed"), expected.alias("expected"))
        .withColumn("lift", col("observed") / col("expected"))
    )


def frequent_care_patterns(
    stays: DataFrame, support_denominator: int = 2000
) -> DataFrame:
    """Find (doctor, diagnosis, test) combinations with support >= 1 / ``support_denominator``.

    Counts are exact. Partial aggregation already reduces the shuffle to the distinct combinations,
    so a sketch would add error and a single-task merge for little gain. Display labels are looked
    up only for the frequent combinations, of which there are at most ``support_denominator``.
    """
    label_cols = ["doctor", "diagnosis", "test"]
    counts = checkpointed(stays.groupBy(*label_cols).count())
    non_null_counts = counts.dropna()
    total_stays = non_null_counts.agg(F.sum("count")).first()[0] or 0
    frequent_patterns = (
        with_label_keys(non_null_counts, *label_cols)
        .groupBy(*label_cols)
        .agg(F.sum("count").alias("estimated_stays"))
        .filter(col("estimated_stays") * support_denominator >= total_stays)
    )
    return with_display_labels(frequent_patterns, counts, *label_cols)


def _count_non_null_combinations(stays: DataFrame, label_cols: list[str]) -> DataFrame:
    """Return the ``count`` of stays per label combination, excluding those with a null label."""
    return checkpointed(
        merge_crossed_spellings(stays.groupBy(*label_cols).count(), label_cols).dropna()
    )
