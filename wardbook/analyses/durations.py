"""Length-of-stay distributions.

Lengths are whole days, so a histogram fully describes each diagnosis regardless of its number of
stays. All window functions in this module run over these histograms rather than raw stays.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    lit,
    product,
    when,
)

from wardbook.functions.stays import stay_days
from wardbook.operators.quantiles import nearest_rank
from wardbook.operators.spellings import merge_spellings

STAY_PERCENTILES = {"median_stay": 50, "p90_stay": 90, "p99_stay": 99}


def stay_distribution(stays: DataFrame) -> DataFrame:
    """Compute exact length-of-stay percentiles and bucket counts per diagnosis.

    Negative lengths are excluded.
    """
    days = col("days")

    def count_stays_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    histogram = stays.groupBy("diagnosis", stay_days().alias("days")).count()
    diagnosis_window = Window.partitionBy("diagnosis")
    return (
        merge_spellings(histogram, "diagnosis", "days")
        .filter(days >= 0)
        .withColumn("up_to", F.sum("count").over(diagnosis_window.orderBy("days")))
        .withColumn("patients", F.sum("count").over(diagnosis_window))
        .groupBy("diagnosis", "patients")
        .agg(
            *(
                nearest_rank("days", "up_to", "patients", percentile).alias(name)
                for name, percentile in STAY_PERCENTILES.items()
            ),
            count_stays_where(days == 0).alias("same_day"),
            count_stays_where(days.between(1, 7)).alias("days_1_to_7"),
            count_stays_where(days.between(8, 30)).alias("days_8_to_30"),
            count_stays_where(days > 30).alias("over_30_days"),
        )
    )


def discharge_survival_curve(stays: DataFrame, report_date: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of patients still in hospital, per diagnosis and day.

    Stays still open on the report date are right-censored: they remain in the risk set for their
    observed duration. Dropping them would bias the curve toward shorter stays.
    """
    duration = datediff(least("discharge_date", lit(report_date)), "admit_date")
    histogram = stays.groupBy("diagnosis", duration.cast("long").alias("stay_day")).agg(
        count("*").alias("patients"),
        count_if(col("discharge_date") <= report_date).alias("discharged"),
    )
    diagnosis_window = Window.partitionBy("diagnosis")
    conditional_survival = 1 - col("discharged") / col("at_risk")
    return (
        merge_spellings(histogram, "diagnosis", "stay_day")
        .filter(col("stay_day") >= 0)
        .withColumn(
            "at_risk",
            F.sum("patients").over(diagnosis_window.orderBy(desc("stay_day"))),
        )
        .filter(col("discharged") > 0)
        .select(
            "diagnosis",
            "stay_day",
            "at_risk",
            "discharged",
            product(conditional_survival)
            .over(diagnosis_window.orderBy("stay_day"))
            .alias("still_in_hospital"),
        )
    )
