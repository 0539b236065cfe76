"""Statistics for the dashboard panel captions, computed from the data so they stay up to date."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    struct,
    when,
)

from wardbook.functions.dates import season_of, year_of
from wardbook.functions.labels import label_key, normalize_label_text
from wardbook.functions.stays import STANDARD_TESTS
from wardbook.operators.spellings import merge_spellings
from wardbook.workspace import checkpointed

# Panel name -> (metric column, stay count column, key columns that identify a row).
HIGHLIGHT_SPECS = {
    "monthly_admissions": (
        "monthly_patient_admissions",
        "monthly_patient_admissions",
        ["month"],
    ),
    "seasonal_admissions": (
        "Seasonal_Admissions",
        "Seasonal_Admissions",
        ["Years", "season"],
    ),
    "bed_occupancy": (*["total_monthly_admissions"] * 2, ["month", "bed_occupancy"]),
    "top_diagnoses": ("diagnosis_count", "diagnosis_count", ["diagnosis"]),
    "length_of_stay": ("avg_stay", "Total_tests", ["diagnosis"]),
    "tests_by_diagnosis": ("Total_tests", "Total_tests", ["diagnosis"]),
    "test_counts": ("test_count", "test_count", ["test"]),
    "lab_supply_by_year": ("Number_of_tests", "Number_of_tests", ["Years"]),
    "billing_by_diagnosis": (
        "Total_billing",
        "Number_of_visits",
        ["Years", "diagnosis"],
    ),
    "insurance_coverage": ("Coverage_percentage", "Number_of_patients", ["diagnosis"]),
    "net_revenue": ("Net_Revenue", "Total_patients", ["Years"]),
    "followup_compliance": (
        "Patient_count",
        "Patient_count",
        ["diagnosis", "followup_status"],
    ),
    "followup_timeline": ("Late_Followup_Percantage", "Total_Followups", ["diagnosis"]),
    "top_rated_doctors": ("number_of_ratings", "number_of_ratings", ["doctor"]),
    "doctor_workload": ("Patients_attended", "Patients_attended", ["Years", "doctor"]),
    "doctor_recovery_time": ("avg_recovery_days", "Total_patients", ["doctor"]),
}


def build_highlights(
    read_panel: Callable[[str], DataFrame], min_stays: int = 0
) -> DataFrame:
    """Return one row per panel with its ``highest`` and ``lowest`` item, values and stay counts.

    Extreme means often come from misspelled labels with only one or two stays; set ``min_stays`` to
    exclude them. Rows with a null key or metric are also excluded. Ties are broken by item name,
    ascending.
    """

    def build_entries(panel: str) -> DataFrame:
        (metric_col, count_col, key_cols), panel_df = HIGHLIGHT_SPECS[
            panel
        ], read_panel(panel)
        if count_col not in panel_df.columns:
            panel_df = panel_df.join(read_panel("tests_by_diagnosis"), key_cols)
        return (
            panel_df.filter(col(count_col) >= min_stays)
            .dropna(subset=[metric_col, *key_cols])
            .select(
                lit(panel).alias("panel"),
                lit(metric_col).alias("figure"),
                concat_ws(" / ", *key_cols).alias("item"),
                col(metric_col).cast("double").alias("value"),
                col(count_col).alias("stays"),
            )
        )

    extremes = _aggregate_extremes(
        reduce(DataFrame.union, map(build_entries, HIGHLIGHT_SPECS)), "panel", "figure"
    )
    suffixes = {"item": "", "value": "_value", "stays": "_stays"}
    flattened_cols = (
        col(extreme)[field].alias(extreme + suffix)
        for extreme in ("highest", "lowest")
        for field, suffix in suffixes.items()
    )
    return extremes.select("panel", "figure", *flattened_cols)


def yearly_captions(stays: DataFrame) -> DataFrame:
    """Return each year's highest and lowest diagnosis, doctor, season and test.

    Diagnoses are ranked by total billing and the others by stay count. ``patients`` counts all of
    the item's stays in that year. Ties are broken by item name, ascending.
    """
    stays_with_periods = stays.withColumns(
        {"Years": year_of("admit_date"), "season": season_of("admit_date")}
    )
    label_cols = ["diagnosis", "doctor", "season", "test"]
    yearly_totals = checkpointed(
        stays_with_periods.groupingSets(
            [["Years", label_col] for label_col in label_cols], "Years", *label_cols
        ).agg(count("*").alias("stays"), F.sum("billing_amount").alias("billed"))
    )

    def build_entries(
        panel: str, label_col: str, metric_col: str, item: Column | None = None
    ) -> DataFrame:
        totals = yearly_totals.select("Years", label_col, "stays", "billed").dropna(
            subset=label_col
        )
        item = col(label_col) if item is None else item
        entry_cols = (
            lit(panel).alias("panel"),
            item.alias("item"),
            col(metric_col).alias("value"),
        )
        return (
            merge_spellings(totals, label_col, "Years")
            .select(*entry_cols, "Years", "stays")
            .dropna()
        )

    test_key = label_key("test")
    standard_test_names = (
        when(test_key == normalize_label_text(test), test)
        for test in STANDARD_TESTS.values()
    )
    panel_entries = [
        build_entries("billing_by_diagnosis", "diagnosis", "billed"),
        build_entries("doctor_workload", "doctor", "stays"),
        build_entries("seasonal_admissions", "season", "stays"),
        build_entries(
            "lab_supply_by_year", "test", "stays", coalesce(*standard_test_names)
        ),
    ]
    return (
        _aggregate_extremes(reduce(DataFrame.union, panel_entries), "panel", "Years")
        .unpivot(["panel", "Years"], None, "extreme", "entry")
        .select("panel", "Years", "extreme", "entry.*")
        .withColumnsRenamed({"value": "figure", "stays": "patients"})
    )


def _aggregate_extremes(entries: DataFrame, *keys: str) -> DataFrame:
    entry = struct("item", "value", "stays")
    return entries.groupBy(*keys).agg(
        min_by(entry, struct(-col("value"), "item")).alias("highest"),
        min_by(entry, struct("value", "item")).alias("lowest"),
    )
