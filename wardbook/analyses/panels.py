"""Aggregations for the dashboard panels.

Each function takes the stays, or a pre-aggregated summary with the required keys and measures, and
returns a lazily evaluated DataFrame. Null keys form their own group, labels are matched case- and
accent-insensitively, and means and percentages are computed exactly before rounding. Every sort
uses the grouping keys as final tie-breakers, so the order is deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from wardbook.analyses.summaries import (
    RATING_UNITS_PER_STAR,
    summarize,
    summarize_by_label,
)
from wardbook.functions.dates import SEASONS, format_month, season_of, year_of
from wardbook.functions.exact import rounded_percent, rounded_ratio
from wardbook.functions.labels import label_key, normalize_label_text
from wardbook.functions.stays import FOLLOWUP_DUE_DAYS, STANDARD_TESTS, MAX_RATING
from wardbook.operators.spellings import merge_spellings


def monthly_admissions(stays: DataFrame) -> DataFrame:
    """Count admissions per month, oldest first. Months with no admissions are omitted."""
    return (
        summarize(stays, ["admit_month"])
        .select(
            format_month("admit_month").alias("month"),
            col("stay_count").alias("monthly_patient_admissions"),
        )
        .orderBy("month")
    )


def seasonal_admissions(
    stays: DataFrame, seasons: Mapping[str, Sequence[int]] = SEASONS
) -> DataFrame:
    """Count admissions per year and season. December is grouped with January of the same year."""
    return (
        summarize(stays, ["admit_month"])
        .groupBy(
            year_of("admit_month").alias("Years"),
            season_of("admit_month", seasons).alias("season"),
        )
        .agg(F.sum("stay_count").alias("Seasonal_Admissions"))
    )


def bed_occupancy(stays: DataFrame) -> DataFrame:
    """Count admissions and discharges per month and bed type.

    As in a SQL join, null keys never match: when the month or bed type is null, admissions and
    discharges are reported in separate rows.
    """
    month_cols = ["admit_month", "discharge_month"]
    events = summarize(stays, ["bed_occupancy", *month_cols]).unpivot(
        ["bed_occupancy", "stay_count"], month_cols, "side", "first_day"
    )
    has_null_key = col("first_day").isNull() | col("bed_occupancy").isNull()
    event_counts = events.select(
        "bed_occupancy",
        format_month("first_day").alias("month"),
        when(has_null_key, col("side")).alias("lone_side"),
        _stay_count_if(col("side") == "admit_month").alias("total_monthly_admissions"),
        _stay_count_if(col("side") == "discharge_month").alias(
            "total_monthly_discharges"
        ),
    )
    return (
        merge_spellings(event_counts, "bed_occupancy", "month", "lone_side")
        .orderBy("month", "bed_occupancy", "lone_side")
        .select(
            "month",
            "bed_occupancy",
            "total_monthly_admissions",
            "total_monthly_discharges",
        )
    )


def top_diagnoses(stays: DataFrame, places: int = 5) -> DataFrame:
    """Return the most common diagnoses. A null diagnosis has a count of 0, so it sorts last."""
    diagnosis_count = _stay_count_if(col("diagnosis").isNotNull())
    return (
        summarize_by_label(stays, "diagnosis")
        .select("diagnosis", diagnosis_count.alias("diagnosis_count"))
        .orderBy(desc("diagnosis_count"), "diagnosis")
        .limit(places)
    )


def length_of_stay(stays: DataFrame) -> DataFrame:
    """Return the mean and maximum stay per diagnosis, in days. Negative lengths are included."""
    return summarize_by_label(
        stays, "diagnosis", ["days_total", "days_count", "days_most"]
    ).select(
        "diagnosis",
        rounded_ratio("days_total", "days_count").alias("avg_stay"),
        col("days_most").alias("max_stay"),
    )


def average_stay(stays: DataFrame) -> DataFrame:
    """Return the mean length of stay per diagnosis, in days."""
    return length_of_stay(stays).drop("max_stay")


def tests_by_diagnosis(
    stays: DataFrame, tests: Mapping[str, str] = STANDARD_TESTS
) -> DataFrame:
    """Pivot standard test counts by diagnosis. The total includes non-standard and null tests."""
    counts = summarize(stays, ["diagnosis", "test"]).select(
        "diagnosis",
        *_stay_counts_per_test(tests),
        col("stay_count").alias("Total_tests"),
    )
    return merge_spellings(counts, "diagnosis").orderBy(
        desc("Total_tests"), "diagnosis"
    )


def lab_supply_by_year(
    stays: DataFrame, tests: Mapping[str, str] = STANDARD_TESTS
) -> DataFrame:
    """Pivot standard test counts by admission year, for planning laboratory supplies."""
    counts = summarize(stays, ["Years", "test"]).select(
        "Years",
        *_stay_counts_per_test(tests),
        col("stay_count").alias("Number_of_tests"),
    )
    return counts.groupBy("Years").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


def test_counts(stays: DataFrame) -> DataFrame:
    """Count stays per test, most frequent first."""
    return (
        summarize_by_label(stays, "test")
        .withColumnRenamed("stay_count", "test_count")
        .orderBy(desc("test_count"), "test")
    )


def distinct_tests(stays: DataFrame) -> DataFrame:
    """Return the distinct test labels."""
    return summarize_by_label(stays, "test").select("test")


def billing_by_diagnosis(stays: DataFrame) -> DataFrame:
    """Total and average the bills per admission year and diagnosis. Unbilled stays count as visits."""
    return (
        summarize_by_label(
            stays, "diagnosis", ["billed_total", "billed_count"], ["Years"]
        )
        .select(
            "Years",
            "diagnosis",
            col("billed_total").alias("Total_billing"),
            col("stay_count").alias("Number_of_visits"),
            rounded_ratio("billed_total", "billed_count").alias(
                "Average_billing_per_visit"
            ),
        )
        .orderBy(desc("Average_billing_per_visit"), "Years", "diagnosis")
    )


def insurance_coverage(stays: DataFrame) -> DataFrame:
    """Return the insured total as a percentage of the billed total, per diagnosis."""
    return (
        summarize_by_label(stays, "diagnosis", ["billed_total", "insured_total"])
        .select(
            "diagnosis",
            col("billed_total").alias("Total_billing_amount"),
            col("insured_total").alias("Total_insurance_covered"),
            col("stay_count").alias("Number_of_patients"),
            rounded_percent("insured_total", "billed_total").alias(
                "Coverage_percentage"
            ),
        )
        .orderBy(desc("Coverage_percentage"), "diagnosis")
    )


def net_revenue(stays: DataFrame) -> DataFrame:
    """Return net revenue (billed minus insured amount) per admission year.

    The total and the mean include only stays where both amounts are non-null.
    """
    return (
        summarize(stays, ["Years"], ["net_total", "net_count"])
        .select(
            "Years",
            col("stay_count").alias("Total_patients"),
            col("net_total").alias("Net_Revenue"),
            rounded_ratio("net_total", "net_count", places=4).alias(
                "Avg_Revenue_Per_Patient"
            ),
        )
        .orderBy("Years")
    )


def followup_compliance(stays: DataFrame) -> DataFrame:
    """Count patients with and without a follow-up, per diagnosis."""
    status = when(col("followed_up"), "Followup present").otherwise("No Followup")
    return summarize_by_label(stays, "diagnosis", keys=["followed_up"]).select(
        "diagnosis",
        status.alias("followup_status"),
        col("stay_count").alias("Patient_count"),
    )


def followup_timeline(stays: DataFrame, due_days: int = FOLLOWUP_DUE_DAYS) -> DataFrame:
    """Summarize the delay between discharge and follow-up, per diagnosis.

    A follow-up on the due date is neither early nor late; one before discharge counts as early.
    """
    thresholds = {"gap_early": due_days, "gap_late": due_days}
    column_renames = {
        "gap_count": "Total_Followups",
        "gap_early": "early",
        "gap_late": "Late_Followups",
    }
    summary = summarize(stays, ["diagnosis"], ["gap_total", "gap_count"], **thresholds)
    return (
        merge_spellings(summary.withColumnsRenamed(column_renames), "diagnosis")
        .filter(col("Total_Followups") > 0)
        .select(
            "diagnosis",
            rounded_ratio("gap_total", "Total_Followups").alias("avg_followup_delay"),
            "Total_Followups",
            "Late_Followups",
            rounded_percent("early", "Total_Followups").alias(
                "Early_Followup_Percantage"
            ),
            rounded_percent("Late_Followups", "Total_Followups").alias(
                "Late_Followup_Percantage"
            ),
        )
        .orderBy(desc("Late_Followup_Percantage"), "diagnosis")
    )


def doctor_workload(stays: DataFrame) -> DataFrame:
    """Return each doctor's patient count and mean rating per admission year.

    ``patient_id`` is the primary key, so the row count equals the distinct patient count and no
    ids need to be shuffled.
    """
    scaled_count = col("rating_count") * RATING_UNITS_PER_STAR
    # Fall back to floating-point division on overflow. This only happens for extremely large
    # ratings, whose mean has no fractional part to round.
    mean_rating = coalesce(
        rounded_ratio(col("rating_units").try_cast("long"), scaled_count),
        try_divide("rating_units", scaled_count),
    )
    return (
        summarize_by_label(stays, "doctor", ["rating_units", "rating_count"], ["Years"])
        .select(
            "Years",
            "doctor",
            col("stay_count").alias("Patients_attended"),
            mean_rating.alias("Average_feedback"),
        )
        .orderBy("Years", desc("Patients_attended"), "doctor")
    )


def doctor_recovery_time(stays: DataFrame) -> DataFrame:
    """Return the minimum, mean and maximum length of stay per doctor, highest mean first."""
    return (
        summarize_by_label(
            stays, "doctor", ["days_total", "days_count", "days_least", "days_most"]
        )
        .select(
            "doctor",
            col("stay_count").alias("Total_patients"),
            col("days_least").alias("min_recovery_days"),
            rounded_ratio("days_total", "days_count").alias("avg_recovery_days"),
            col("days_most").alias("max_recovery_days"),
        )
        .orderBy(desc("avg_recovery_days"), "doctor")
    )


def top_rated_doctors(stays: DataFrame, rating: float = MAX_RATING) -> DataFrame:
    """Rank doctors by their number of top ratings and list the diagnoses of those stays.

    Display spellings are chosen from all stays regardless of rating, so the rating filter is
    applied after aggregating by doctor and diagnosis.
    """
    summary = summarize(stays, ["doctor", "diagnosis"], rating_tops=rating)
    for label_col in ("diagnosis", "doctor"):
        summary = summary.withColumn(f"{label_col}_key", label_key(label_col))
        summary = summary.withColumn(
            label_col, F.min(label_col).over(Window.partitionBy(f"{label_col}_key"))
        )
    diagnosis_struct = when(
        isnotnull("diagnosis"), struct("diagnosis_key", "diagnosis")
    )
    diagnosis_list = array_join(
        sort_array(collect_set(diagnosis_struct)).getField("diagnosis"), ","
    )
    return (
        summary.filter(col("rating_tops") > 0)
        .groupBy("doctor_key", "doctor")
        .agg(
            when(count("diagnosis") > 0, diagnosis_list).alias("diagnosis"),
            lit(float(rating)).alias("feedback"),
            F.sum("rating_tops").alias("number_of_ratings"),
        )
        .drop("doctor_key")
        .orderBy(desc("number_of_ratings"), "doctor")
    )


def _stay_count_if(condition: Column) -> Column:
    return when(condition, col("stay_count")).otherwise(0)


def _stay_counts_per_test(tests: Mapping[str, str]) -> list[Column]:
    test_key = label_key("test")
    return [
        _stay_count_if(test_key == normalize_label_text(label)).alias(name)
        for name, label in tests.items()
    ]
