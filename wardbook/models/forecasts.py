"""Seasonal forecasts of daily counts, computed for all series at once.

Each daily forecast is the product of three components:

- the *level*: the series' mean over the last six months;
- the *seasonal factor*: the smoothed count around the same day in all prior years, relative to the
  level at that time. Each year is weighted by how much of its level window was observed, and
  low-volume series are shrunk towards the factor pooled across all series;
- the *weekday factor*: the weekday's share of all counts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
)

from wardbook.functions.dates import week_start
from wardbook.functions.labels import label_key, normalize_label_text
from wardbook.functions.stays import STANDARD_TESTS
from wardbook.operators.spellings import merge_spellings
from wardbook.workspace import checkpointed

YEAR_DAYS = 364
LEVEL_DAYS = 182

# Half-width of the triangular smoothing kernel. Whole weeks weight all weekdays equally.
SMOOTHING_DAYS = 14

# A series' own and pooled seasonal factors get equal weight when its past levels sum to this.
POOLING_LEVEL = 50

OUTLIER_SHARE = 0.002

# Safety stock covers this many standard deviations of Poisson noise plus relative model error.
SAFETY_STOCK_STDDEVS = 2
MODEL_ERROR = 0.1


def forecast_admissions(
    stays: DataFrame, origin: date, days: int = 84, outlier_share: float = OUTLIER_SHARE
) -> DataFrame:
    """Forecast daily admissions per bed type from ``origin``, with actuals where available."""
    raw_counts = (
        stays.groupBy("bed_occupancy", "admit_date")
        .count()
        .toDF("series", "day", "count")
    )
    counts = checkpointed(merge_spellings(raw_counts, "series", "day").dropna())
    bed_types = counts.filter(col("day") < origin).select("series").distinct()
    forecasts = forecast_daily_counts(counts, bed_types, origin, days, outlier_share)
    return forecasts.toDF(
        "bed_occupancy", "forecast_date", "actual_admissions", "forecast"
    )


def forecast_lab_demand(
    stays: DataFrame,
    origin: date,
    weeks: int = 12,
    tests: Sequence[str] = tuple(STANDARD_TESTS.values()),
    outlier_share: float = OUTLIER_SHARE,
) -> DataFrame:
    """Forecast weekly demand and stock levels per test from ``origin``, which must be a Monday."""
    if origin.weekday() != 0:
        raise ValueError(f"{origin} is not a Monday")
    test_key = label_key("test")
    test_name = coalesce(
        *(when(test_key == normalize_label_text(name), name) for name in tests)
    )
    counts = checkpointed(
        stays.groupBy("test", "admit_date")
        .count()
        .groupBy(test_name.alias("series"), col("admit_date").alias("day"))
        .agg(F.sum("count").alias("count"))
        .dropna()
    )
    series = stays.sparkSession.range(1).select(
        explode(lit(list(tests))).alias("series")
    )

    forecast = col("forecast")
    stddev = sqrt(forecast + (forecast * MODEL_ERROR) ** 2)
    return (
        forecast_daily_counts(counts, series, origin, weeks * 7, outlier_share)
        .groupBy(col("series").alias("test"), week_start("day").alias("week_start"))
        .agg(F.sum("actual").alias("actual_tests"), F.sum(forecast).alias("forecast"))
        .withColumn("stock_level", ceil(forecast + stddev * SAFETY_STOCK_STDDEVS))
    )


def forecast_daily_counts(
    counts: DataFrame,
    series: DataFrame,
    origin: date,
    days: int,
    outlier_share: float = OUTLIER_SHARE,
) -> DataFrame:
    """Return ``series, day, actual, forecast`` for each series over ``days`` days from ``origin``.

    ``counts`` has the columns ``series, day, count``. Only days before ``origin`` are used for
    fitting. The earliest ``outlier_share`` of the counts are assumed to have mistyped years and
    are dropped; pass 0 to keep them all.
    """
    if not 0 < days <= YEAR_DAYS - SMOOTHING_DAYS:
        raise ValueError(
            f"a forecast reaches 1 to {YEAR_DAYS - SMOOTHING_DAYS} days ahead"
        )
    counts = counts.select(
        "series", datediff("day", lit(origin)).alias("ahead"), "count"
    )
    days_ahead = col("ahead")
    history = counts.filter(days_ahead < 0)

    history_start, *weekday_counts = history.agg(
        percentile(days_ahead, outlier_share, col("count")),
        *(_sum_counts_where(pmod(days_ahead, lit(7)) == day) + 1 for day in range(7)),
    ).first()
    history_days = int(-history_start) if history_start else LEVEL_DAYS
    history = history.filter(days_ahead >= -history_days)
    weekday_factor = lit([7 * count / sum(weekday_counts) for count in weekday_counts])[
        days_ahead % 7
    ]

    grid = (
        series.join(
            _compute_levels(history, min(history_days, LEVEL_DAYS)), "series", "left"
        )
        .withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .join(
            _sum_seasonal_history(history, history_days, days),
            ["series", "ahead"],
            "left",
        )
        .join(
            counts.filter(days_ahead.between(0, days - 1)), ["series", "ahead"], "left"
        )
        .fillna(0)
    )
    day_window = Window.partitionBy(days_ahead)
    pooled_factor = try_divide(
        F.sum("count_then").over(day_window), F.sum("level_then").over(day_window)
    )
    pseudo_count = coalesce(pooled_factor, lit(1)) * POOLING_LEVEL
    seasonal_factor = (col("count_then") + pseudo_count) / (
        col("level_then") + POOLING_LEVEL
    )
    return grid.select(
        "series",
        date_add(lit(origin), days_ahead).alias("day"),
        col("count").alias("actual"),
        (col("level") * seasonal_factor * weekday_factor).alias("forecast"),
    )


def _sum_counts_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def _compute_levels(history: DataFrame, level_days: int) -> DataFrame:
    """Compute each series' current ``level`` and its summed levels at this point in prior years."""
    days_ago = -col("ahead") - 1
    years_ago = floor(days_ago / YEAR_DAYS)
    in_window = days_ago % YEAR_DAYS < level_days
    return history.groupBy("series").agg(
        (_sum_counts_where(in_window & (years_ago == 0)) / level_days).alias("level"),
        (_sum_counts_where(in_window & (years_ago > 0)) / level_days).alias(
            "level_then"
        ),
    )


def _sum_seasonal_history(
    history: DataFrame, history_days: int, days: int
) -> DataFrame:
    """For each forecast day, sum the smoothed counts for the same day across all prior years."""
    max_shift = SMOOTHING_DAYS - 1
    centre = col("ahead") + col("shift")
    years_ago = -floor(centre / YEAR_DAYS)
    day = pmod(centre, lit(YEAR_DAYS))
    level_coverage = least((history_days - years_ago * YEAR_DAYS) / LEVEL_DAYS, lit(1))
    weight = level_coverage * (SMOOTHING_DAYS - F.abs("shift")) / SMOOTHING_DAYS**2
    return (
        history.withColumn("shift", explode(sequence(lit(-max_shift), lit(max_shift))))
        .filter((years_ago > 0) & (day < days) & (level_coverage > 0))
        .groupBy("series", day.alias("ahead"))
        .agg(F.sum(col("count") * weight).alias("count_then"))
    )
