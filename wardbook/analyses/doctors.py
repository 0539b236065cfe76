"""Comparative performance metrics for doctors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide, when

from wardbook.functions.exact import rounded_percent, rounded_ratio
from wardbook.functions.stays import MAX_RATING, net_amount, stay_days
from wardbook.operators.joins import join_group_facts
from wardbook.operators.ordering import with_running_totals
from wardbook.operators.spellings import merge_crossed_spellings
from wardbook.workspace import checkpointed


def doctor_scorecard(stays: DataFrame) -> DataFrame:
    """Summarize workload, average stay, ratings, follow-ups, revenue and top diagnosis by doctor."""
    partial_aggs = stays.groupBy("doctor", "diagnosis").agg(
        count("*").alias("patients"),
        F.sum(stay_days()).alias("days_total"),
        count(stay_days()).alias("days_count"),
        count_if(col("feedback") == MAX_RATING).alias("top_ratings"),
        count("followup_date").alias("followups"),
        F.sum(net_amount()).alias("net_total"),
    )
    diagnosis_sort_key = when(
        col("diagnosis").isNotNull(), struct(-col("patients"), "diagnosis")
    )
    doctor_stats = checkpointed(
        merge_crossed_spellings(partial_aggs, ["doctor", "diagnosis"])
        .dropna(subset="doctor")
        .groupBy("doctor")
        .agg(
            F.sum("patients").alias("patients"),
            rounded_ratio(F.sum("days_total"), F.sum("days_count")).alias("avg_stay"),
            F.sum("top_ratings").alias("five_star_ratings"),
            rounded_percent(F.sum("followups"), F.sum("patients")).alias(
                "followup_percent"
            ),
            F.sum("net_total").alias("net_revenue"),
            F.min(diagnosis_sort_key).getField("diagnosis").alias("main_diagnosis"),
        )
    )
    workload_counts = (
        doctor_stats.groupBy("patients")
        .count()
        .withColumn("minus_patients", -col("patients"))
    )
    ranks = with_running_totals(
        workload_counts, [], ["minus_patients"], {"as_busy": "count"}
    ).select("patients", (col("as_busy") - col("count") + 1).alias("workload_rank"))
    return doctor_stats.join(ranks, "patients").select(
        "doctor", "patients", "workload_rank", *doctor_stats.columns[2:]
    )


def case_mix_adjusted_stay(stays: DataFrame) -> DataFrame:
    """Compare each doctor's length of stay with the average for the same diagnoses and bed types.

    A ``stay_index`` above 1 means stays are longer than expected for the doctor's case mix.
    """
    case_mix_cols = ["diagnosis", "bed_occupancy"]
    valid_days = when(stay_days() >= 0, stay_days())
    case_totals = stays.groupBy("doctor", *case_mix_cols).agg(
        count(valid_days).alias("patients"), F.sum(valid_days).alias("days")
    )
    case_totals = checkpointed(
        merge_crossed_spellings(case_totals, ["doctor", *case_mix_cols]).filter(
            col("patients") > 0
        )
    )
    baselines = case_totals.groupBy(*case_mix_cols).agg(
        (F.sum("days") / F.sum("patients")).alias("usual_days")
    )
    return (
        join_group_facts(case_totals, baselines, case_mix_cols)
        .groupBy("doctor")
        .agg(
            F.sum("patients").alias("patients"),
            F.sum("days").alias("observed_days"),
            F.sum(col("patients") * col("usual_days")).alias("expected_days"),
        )
        .withColumn("stay_index", try_divide("observed_days", "expected_days"))
    )
