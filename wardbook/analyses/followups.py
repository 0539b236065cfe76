"""Follow-up reports: whether, and how soon, discharged patients return."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, lit

from wardbook.functions.dates import format_month, month_start
from wardbook.functions.stays import FOLLOWUP_DUE_DAYS, followup_gap_days
from wardbook.operators.joins import join_group_facts
from wardbook.operators.ordering import with_row_numbers
from wardbook.operators.spellings import get_display_spellings, with_label_keys

COHORT_DAYS = (7, 14, 30, 60)


def overdue_followups(
    stays: DataFrame, report_date: date, due_days: int = FOLLOWUP_DUE_DAYS
) -> DataFrame:
    """List all patients overdue for a follow-up, numbered per doctor by latest discharge first."""
    cutoff_date = report_date - timedelta(days=due_days)
    overdue = stays.filter(
        col("followup_date").isNull() & (col("discharge_date") < cutoff_date)
    )
    doctor_names = get_display_spellings(stays, "doctor")
    call_list = join_group_facts(
        with_label_keys(overdue, "doctor"), doctor_names, ["doctor"]
    ).select(
        "patient_id",
        col("shown").alias("doctor"),
        "discharge_date",
        datediff(lit(cutoff_date), "discharge_date").cast("long").alias("days_overdue"),
    )
    return with_row_numbers(
        call_list, ["doctor"], ["days_overdue", "patient_id"], "call_order"
    )


def followup_cohorts(stays: DataFrame) -> DataFrame:
    """Count patients with a follow-up within 7, 14, 30 and 60 days, per discharge month."""
    gap_days = followup_gap_days()
    max_days = max(COHORT_DAYS)
    return (
        stays.filter(col("discharge_date").isNotNull())
        .groupBy(month_start("discharge_date").alias("month"))
        .agg(
            count("*").alias("discharged"),
            *(
                count_if(gap_days.between(0, days)).alias(f"within_{days}")
                for days in COHORT_DAYS
            ),
            count_if(gap_days > max_days).alias(f"after_{max_days}"),
            count_if(gap_days < 0).alias("before_discharge"),
            count_if(gap_days.isNull()).alias("no_followup"),
        )
        .withColumn("month", format_month("month"))
    )
