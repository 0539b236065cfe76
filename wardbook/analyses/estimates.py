"""Approximate aggregations using sketches whose size is independent of the number of stays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
)

from wardbook.functions.dates import format_month, month_start, year_of
from wardbook.functions.labels import label_key
from wardbook.operators.spellings import merge_spellings
from wardbook.schema import PRIMARY_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB.
HLL_LG_CONFIG_K = 14

BILL_QUANTILES = {"median_bill": 0.5, "p90_bill": 0.9, "p99_bill": 0.99}


def build_patient_sketches(changes: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of patient IDs per doctor and month."""
    sketches = (
        changes.filter(col("doctor").isNotNull())
        .groupBy("doctor", month_start(to_date("changed_at")).alias("month"))
        .agg(hll_sketch_agg(PRIMARY_KEY, HLL_LG_CONFIG_K).alias("sketch"))
        .withColumn("month", format_month("month"))
    )
    return merge_spellings(sketches, "doctor", "month", sketch=hll_union_agg)


def estimate_distinct_patients(
    sketches: DataFrame, first_month: str | None = None, last_month: str | None = None
) -> DataFrame:
    """Estimate distinct patients per doctor and month from :func:`build_patient_sketches` output.

    A null doctor marks the rollup over all doctors, and a null month the rollup over all months in
    the given range.
    """
    if first_month:
        sketches = sketches.filter(col("month") >= first_month)
    if last_month:
        sketches = sketches.filter(col("month") <= last_month)
    return sketches.cube("doctor", "month").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients")
    )


def billing_quantiles(stays: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median, p90 and p99 billing amounts per year and diagnosis.

    Each estimate is an actual billing amount, with a relative rank error of at most 1/``accuracy``.
    """
    approx_quantiles = percentile_approx(
        "billing_amount", list(BILL_QUANTILES.values()), accuracy
    )
    return (
        stays.groupBy(
            year_of("admit_date").alias("Years"), label_key("diagnosis").alias("key")
        )
        .agg(
            F.min("diagnosis").alias("spelling"),
            count("billing_amount").alias("bills"),
            approx_quantiles.cast("array<long>").alias("estimates"),
        )
        .select(
            "Years",
            F.min("spelling").over(Window.partitionBy("key")).alias("diagnosis"),
            "bills",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(BILL_QUANTILES)
            ),
        )
        .filter(col("bills") > 0)
    )
