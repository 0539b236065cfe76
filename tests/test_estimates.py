"""Tests that sketches stay within their error bounds and samples are unbiased and deterministic."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number, xxhash64

from tests.support import assert_same_rows, run_sql, shown, to_tuples
from wardbook.analyses import estimates, quality
from wardbook.analyses import queries as analyses
from wardbook.functions.labels import label_key
from wardbook.sources.inputs import read_changes, read_stays


def get_exact_patient_counts(data_dir, month_filter="true"):
    counts_sql = f"""
        SELECT doctor, month, count(DISTINCT patient_id)
        FROM (SELECT {shown("doctor")}, strftime(changed_at, '%Y-%m') AS month, patient_id
              FROM stay_changes)
        WHERE doctor IS NOT NULL AND {month_filter} GROUP BY CUBE (doctor, month) HAVING count(*) > 0
    """
    return {
        (doctor, month): count
        for doctor, month, count in to_tuples(run_sql(counts_sql, data_dir))
    }


def assert_close_counts(estimated, exact):
    estimated = to_tuples(estimated)
    assert len(estimated) == len(exact)
    for doctor, month, patient_count in estimated:
        assert abs(patient_count - exact[doctor, month]) <= max(
            2, 0.05 * exact[doctor, month]
        )


def test_approx_patient_counts_are_within_tolerance(spark, any_dir):
    assert_close_counts(
        analyses.approx_patients_attended(spark, any_dir),
        get_exact_patient_counts(any_dir),
    )


def test_sketches_support_month_range_queries(spark, larger_dir):
    sketches_df = estimates.build_patient_sketches(read_changes(spark, larger_dir))
    estimated_df = estimates.estimate_distinct_patients(
        sketches_df, "2025-04", "2025-05"
    )
    assert_close_counts(
        estimated_df,
        get_exact_patient_counts(larger_dir, "month IN ('2025-04', '2025-05')"),
    )


def test_billing_quantiles_are_within_one_percent_rank_error(spark, any_dir):
    sorted_bills_sql = f"""
        SELECT Years, diagnosis, list(billing_amount ORDER BY billing_amount)
        FROM (SELECT year(admit_date) AS Years, {shown("diagnosis")}, billing_amount FROM stays)
        WHERE billing_amount IS NOT NULL GROUP BY ALL
    """
    bills_by_group = {
        (year, name): bills
        for year, name, bills in to_tuples(run_sql(sorted_bills_sql, any_dir))
    }
    rows = to_tuples(analyses.approx_billing_quantiles(spark, any_dir))
    assert len(rows) == len(bills_by_group)
    for year, diagnosis, count, *quantiles in rows:
        bills = bills_by_group[year, diagnosis]
        assert count == len(bills)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count), count)
            assert bills[min_rank - 1] <= estimate <= bills[max_rank - 1]


def test_sample_selects_smallest_hashes_per_diagnosis_regardless_of_row_order(
    spark, any_dir
):
    stays_df = read_stays(spark, any_dir)
    diagnosis_window = Window.partitionBy(label_key("diagnosis"))
    hash_order_window = diagnosis_window.orderBy(xxhash64(lit(0), "patient_id"))
    ranked_df = stays_df.select(
        F.min("diagnosis").over(diagnosis_window).alias("diagnosis"),
        row_number().over(hash_order_window).cast("long").alias("draw_no"),
        "patient_id",
        F.count("*").over(diagnosis_window).alias("group_stays"),
    )
    expected_df = ranked_df.filter("draw_no <= 20").withColumn(
        "weight", expr("group_stays / least(group_stays, 20)")
    )
    assert_same_rows(quality.audit_sample(stays_df.repartition(5)), expected_df)


def test_sample_is_not_biased_toward_low_or_high_ids(spark, larger_dir):
    below_median_sql = """
        SELECT patient_id, patient_id < median(patient_id) OVER same FROM stays
        WINDOW same AS (PARTITION BY strip_accents(lower(diagnosis)))
        QUALIFY count(*) OVER same >= 100
    """
    is_below_median = dict(to_tuples(run_sql(below_median_sql, larger_dir)))
    sampled_rows = to_tuples(
        analyses.audit_sample(spark, larger_dir).select("patient_id")
    )
    below_median_flags = [
        is_below_median[patient_id]
        for patient_id, in sampled_rows
        if patient_id in is_below_median
    ]
    assert abs(
        sum(below_median_flags) - len(below_median_flags) / 2
    ) <= 2.5 * math.sqrt(len(below_median_flags))
