"""Diagnosis trends. Window functions run on per-period aggregates, never on individual stays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from wardbook.functions.dates import (
    format_month,
    month_start,
    calendar_months_between,
    season_of,
    week_start,
    year_of,
)
from wardbook.operators.spellings import merge_spellings


def admission_trend(stays: DataFrame) -> DataFrame:
    """Return monthly admissions per diagnosis with month-over-month and year-over-year change.

    Missing months between a diagnosis's first and last admission are filled with 0.
    """
    month_window = Window.partitionBy("diagnosis").orderBy("first_day")
    months_to_next = calendar_months_between(
        lead("first_day").over(month_window), "first_day"
    )
    gap_filled_counts = (
        _count_admissions_per_period(stays, first_day=month_start("admit_date"))
        .withColumn("months", coalesce(months_to_next, lit(1)))
        .withColumn("later", explode(sequence(lit(0), col("months") - 1)))
        .select(
            "diagnosis",
            add_months("first_day", "later").alias("first_day"),
            when(col("later") == 0, col("admissions")).otherwise(0).alias("admissions"),
        )
    )
    admissions = col("admissions")
    prior_year = lag(admissions, 12).over(month_window)
    return gap_filled_counts.select(
        "diagnosis",
        format_month("first_day").alias("month"),
        admissions,
        (admissions - lag(admissions).over(month_window)).alias("month_change"),
        F.sum(admissions)
        .over(month_window.rowsBetween(-2, 0))
        .alias("trailing_3_months"),
        try_divide((admissions - prior_year) * 100, prior_year).alias(
            "year_growth_percent"
        ),
    )


def top_diagnoses_by_season(stays: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` diagnoses per year and season, with their share of admissions."""
    counts = _count_admissions_per_period(
        stays, Years=year_of("admit_date"), season=season_of("admit_date")
    ).dropna(subset="diagnosis")
    season_window = Window.partitionBy("Years", "season")
    rank = row_number().over(season_window.orderBy(desc("admissions"), "diagnosis"))
    return counts.select(
        "Years",
        "season",
        rank.cast("long").alias("place"),
        "diagnosis",
        "admissions",
        (col("admissions") * 100 / F.sum("admissions").over(season_window)).alias(
            "share_percent"
        ),
    ).filter(col("place") <= top_n)


def outbreak_alerts(
    stays: DataFrame,
    baseline_weeks: int = 8,
    factor: float = 2.5,
    min_admissions: int = 5,
) -> DataFrame:
    """Return weeks in which a diagnosis's admissions exceed ``factor`` times its trailing mean.

    Weeks without stays count as 0. A diagnosis absent from the baseline window raises no alert.
    """
    weekly_counts = _count_admissions_per_period(
        stays, week_start=week_start("admit_date")
    )
    baseline_window = (
        Window.partitionBy("diagnosis")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    admissions = col("admissions")
    baseline = col("baseline")
    return (
        weekly_counts.dropna(subset="diagnosis")
        .withColumn(
            "baseline", F.sum(admissions).over(baseline_window) / baseline_weeks
        )
        .filter((admissions >= min_admissions) & (admissions > baseline * factor))
        .withColumn("ratio", admissions / baseline)
    )


def _count_admissions_per_period(stays: DataFrame, **period_cols: Column) -> DataFrame:
    grouped = stays.withColumns(period_cols).groupBy("diagnosis", *period_cols)
    counts = merge_spellings(
        grouped.agg(count("*").alias("admissions")), "diagnosis", *period_cols
    )
    return counts.dropna(subset=list(period_cols))
