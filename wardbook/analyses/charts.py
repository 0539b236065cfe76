"""Reshape dashboard panels for plotting. Functions take aggregated panel output, not raw stays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, concat_ws, lit

from wardbook.functions.stays import STANDARD_TESTS
from wardbook.operators.joins import build_matrix_grid
from wardbook.operators.ordering import with_row_numbers

# Years shown in the billing charts and in each of the two workload charts.
BILLING_CHART_YEARS = (2022, 2023, 2024)
WORKLOAD_CHARTS = {
    "doctor_workload_2023": (2023,),
    "doctor_workload_2022_2024": (2022, 2024),
}

BED_MEASURES = {
    "admissions": "total_monthly_admissions",
    "discharges": "total_monthly_discharges",
}


def build_bed_matrix_cells(bed_flow: DataFrame) -> DataFrame:
    """Return the admissions and discharges matrices in long format, with missing cells set to 0."""
    non_null_flow = bed_flow.dropna(subset=["month", "bed_occupancy"])
    grid = build_matrix_grid(
        non_null_flow.select("month").distinct(),
        non_null_flow.select("bed_occupancy").distinct(),
    )
    return (
        grid.join(non_null_flow, ["month", "bed_occupancy"], "left")
        .fillna(0)
        .unpivot(
            ["month", "bed_occupancy"],
            [col(column).alias(measure) for measure, column in BED_MEASURES.items()],
            "measure",
            "patients",
        )
        .select("measure", "month", "bed_occupancy", "patients")
    )


def get_matrix_bed_types(bed_flow: DataFrame) -> list[str]:
    """Return the bed types to pivot on. Raise rather than truncate if they exceed the limit."""
    non_null_flow = bed_flow.dropna(subset=["month", "bed_occupancy"])
    max_pivot_values = int(bed_flow.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = (
        non_null_flow.select("bed_occupancy").distinct().take(max_pivot_values + 1)
    )
    if len(distinct_rows) > max_pivot_values:
        raise ValueError(
            f"more than {max_pivot_values} bed types; see spark.sql.pivotMaxValues"
        )
    return sorted(row.bed_occupancy for row in distinct_rows)


def pivot_bed_matrices(
    bed_flow: DataFrame, bed_types: list[str] | None = None
) -> dict[str, DataFrame]:
    """Return both matrices, keyed by table name, with a row per month and a column per bed type."""
    non_null_flow = bed_flow.dropna(subset=["month", "bed_occupancy"])
    bed_types = bed_types or get_matrix_bed_types(bed_flow)

    # Pivot on positions so that dots and backticks in labels are not parsed as column syntax.
    position = array_position(
        lit(bed_types).cast("array<string>"), col("bed_occupancy")
    )
    by_month = (
        non_null_flow.withColumn("position", position)
        .groupBy("month")
        .pivot("position", list(range(1, len(bed_types) + 1)))
    )
    column_names = _make_unique_column_names(["month", *bed_types])
    return {
        f"bed_{measure}_matrix": by_month.sum(column)
        .fillna(0)
        .orderBy("month")
        .toDF(*column_names)
        for measure, column in BED_MEASURES.items()
    }


def diagnosis_test_points(
    crosstab: DataFrame, tests: Sequence[str] = tuple(STANDARD_TESTS)
) -> DataFrame:
    """Unpivot the test crosstab into points for a 3D chart.

    Diagnoses are indexed from 0 by descending stay count, and tests by their column order.
    """
    with_sort_key = crosstab.withColumn("minus_total", -col("Total_tests"))
    ranked = with_row_numbers(with_sort_key, [], ["minus_total", "diagnosis"], "place")
    label_parts = [coalesce("diagnosis", lit("None")), "tests", "total_tests"]
    return ranked.unpivot(
        ["diagnosis", "place"], list(tests), "tests", "total_tests"
    ).select(
        "diagnosis",
        "tests",
        "total_tests",
        (col("place") - 1).alias("diagnosis_m"),
        (array_position(lit(list(tests)), col("tests")) - 1).alias("tests_m"),
        concat_ws(" | ", *label_parts).alias("label"),
    )


def billing_year_slices(
    billing: DataFrame, years: Sequence[int] = BILLING_CHART_YEARS
) -> DataFrame:
    """Return billing totals for the given years, with yearly and overall maxima for axis scaling.

    The overall maximum is computed across all years, including those filtered out.
    """
    totals = billing.select("Years", "diagnosis", "Total_billing")
    yearly_max = totals.groupBy("Years").agg(
        F.max("Total_billing").alias("year_max_billing")
    )
    overall_max = totals.agg(F.max("Total_billing")).scalar()
    return (
        filter_by_years(totals, years)
        .join(yearly_max, "Years")
        .withColumn("overall_max_billing", overall_max)
    )


def workload_slices(
    workload: DataFrame, charts: Mapping[str, Sequence[int]] = WORKLOAD_CHARTS
) -> dict[str, DataFrame]:
    """Split the doctor workload into one DataFrame per chart."""
    return {name: filter_by_years(workload, years) for name, years in charts.items()}


def filter_by_years(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter a yearly panel to the given years."""
    return panel.filter(col("Years").isin(*years))


def _make_unique_column_names(labels: Sequence[str]) -> list[str]:
    """Append underscores to labels until each is non-empty and unique, ignoring case."""
    column_names, seen = [], {""}
    for name in labels:
        while name.upper() in seen:
            name += "_"
        seen.add(name.upper())
        column_names.append(name)
    return column_names
