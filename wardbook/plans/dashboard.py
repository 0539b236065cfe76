"""Publishing the dashboard: sixteen panels, the derived bed table and the chart data."""

from collections.abc import Callable, Iterable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from wardbook.analyses import charts, panels
from wardbook.analyses.summaries import MEASURES, summarize
from wardbook.sources.database import Database, Draft, Release
from wardbook.workspace import checkpointed, run_concurrently

BED_TABLE = "bed_occupancy_analysis"
TEST_POINTS = "diagnosis_test_points"
BILLING_SLICES = "billing_year_slices"

_DAYS_MEASURES = [name for name in MEASURES if name.startswith("days_")]
_RATING_MEASURES = [name for name in MEASURES if name.startswith("rating_")]
_GAP_MEASURES = [name for name in MEASURES if name.startswith("gap_")]
_AMOUNT_MEASURES = [
    name for name in MEASURES if name.startswith(("billed_", "insured_", "net_"))
]

# The summaries that panels share, with their keys and measures. Each takes one scan.
SUMMARIES = {
    "months": (["admit_month", "discharge_month", "bed_occupancy"], []),
    "diagnoses": (
        ["Years", "diagnosis", "test", "followed_up"],
        [*_DAYS_MEASURES, *_AMOUNT_MEASURES, *_GAP_MEASURES],
    ),
    "doctors": (["Years", "doctor", "diagnosis"], [*_DAYS_MEASURES, *_RATING_MEASURES]),
}

# The panels, by the summary that they read.
PANELS_BY_SOURCE = {
    "months": [
        panels.bed_occupancy,
        panels.monthly_admissions,
        panels.seasonal_admissions,
    ],
    "diagnoses": [
        panels.tests_by_diagnosis,
        panels.billing_by_diagnosis,
        panels.top_diagnoses,
        panels.length_of_stay,
        panels.test_counts,
        panels.lab_supply_by_year,
        panels.insurance_coverage,
        panels.net_revenue,
        panels.followup_compliance,
        panels.followup_timeline,
    ],
    "doctors": [
        panels.doctor_workload,
        panels.doctor_recovery_time,
        panels.top_rated_doctors,
    ],
}
PANELS = [panel.__name__ for group in PANELS_BY_SOURCE.values() for panel in group]

# The further tables that are cut from a stored panel, so that nothing is computed twice.
CHART_DATA = {
    "tests_by_diagnosis": lambda rows: {
        TEST_POINTS: charts.diagnosis_test_points(rows)
    },
    "billing_by_diagnosis": lambda rows: {
        BILLING_SLICES: charts.billing_year_slices(rows)
    },
    "doctor_workload": charts.workload_slices,
}


def refresh_dashboard(stays: DataFrame, database: Database) -> DataFrame:
    """Publish every dashboard table in one release, and return each panel's stored row count.

    Readers see the old dashboard or the new one, never a mixture.
    """
    with database.next_release() as draft:
        write_dashboard(stays, draft)
        return count_table_rows(draft, PANELS, "panel")


def write_dashboard(stays: DataFrame, draft: Draft) -> None:
    """The work of :func:`refresh_dashboard`, for a job that publishes the draft itself."""

    @cache
    def summary(source: str) -> DataFrame:
        return checkpointed(summarize(stays, *SUMMARIES[source]))

    # Too many bed types are the only reason to refuse, so they are found before any other work.
    bed_types = charts.get_matrix_bed_types(panels.bed_occupancy(summary("months")))
    chart_data = {
        "bed_occupancy": lambda rows: {
            BED_TABLE: rows,
            **charts.pivot_bed_matrices(rows, bed_types),
        },
        **CHART_DATA,
    }

    def write_panel(rows: DataFrame, panel: Callable[[DataFrame], DataFrame]) -> None:
        stored = draft.replace(panel.__name__, panel(rows))
        if further_tables := chart_data.get(panel.__name__):
            draft.replace_all(further_tables(stored))

    def write_panels_of(source: str) -> None:
        run_concurrently(
            draft.spark, partial(write_panel, summary(source)), PANELS_BY_SOURCE[source]
        )

    run_concurrently(draft.spark, write_panels_of, PANELS_BY_SOURCE)


def rebuild_bed_table(stays: DataFrame, database: Database) -> DataFrame:
    """Replace just ``bed_occupancy_analysis``, and return its stored rows by month."""
    with database.next_release() as draft:
        stored = draft.replace(BED_TABLE, panels.bed_occupancy(stays))
        return stored.orderBy("month", "bed_occupancy", "total_monthly_discharges")


def publish_bed_matrices(stays: DataFrame, database: Database) -> DataFrame:
    """Replace just the two wide bed matrices, and return their cells in long form."""
    bed_flow = checkpointed(panels.bed_occupancy(stays))
    with database.next_release() as draft:
        draft.replace_all(charts.pivot_bed_matrices(bed_flow))
    return charts.build_bed_matrix_cells(bed_flow)


def publish_workload(stays: DataFrame, database: Database) -> DataFrame:
    """Replace just the charted slices of the doctors' workload, and return the whole panel."""
    workload = checkpointed(panels.doctor_workload(stays))
    with database.next_release() as draft:
        draft.replace_all(charts.workload_slices(workload))
    return workload


def count_table_rows(
    release: Release, tables: Iterable[str], name_column: str
) -> DataFrame:
    """The ``row_count`` of each of the stored tables."""
    counts = (
        release.read(table).agg(
            lit(table).alias(name_column), count("*").alias("row_count")
        )
        for table in tables
    )
    return reduce(DataFrame.union, counts)
