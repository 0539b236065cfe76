"""Shared aggregations for the dashboard panels.

Every measure can be merged from partial aggregates, so a *summary* at a finer grain than a panel
needs can be used in place of the raw stays. This lets the dashboard build many panels from a few
table scans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, signum

from wardbook.functions.cells import finite_or_null
from wardbook.functions.dates import month_start, year_of
from wardbook.functions.stays import (
    FOLLOWUP_DUE_DAYS,
    MAX_RATING,
    followup_gap_days,
    net_amount,
    stay_days,
)
from wardbook.operators.spellings import merge_spellings

RATING_UNITS_PER_STAR = 10_000


def _scaled_rating() -> Column:
    """Scale and round the rating to whole units so that its sum does not depend on row order."""
    units = finite_or_null(col("feedback")).cast("double") * RATING_UNITS_PER_STAR
    abs_plus_half = F.abs(units) + 0.5
    return signum(units) * (abs_plus_half - abs_plus_half % 1)


DERIVED_KEYS = {
    "Years": lambda: year_of("admit_date"),
    "admit_month": lambda: month_start("admit_date"),
    "discharge_month": lambda: month_start("discharge_date"),
    "followed_up": lambda: col("followup_date").isNotNull(),
}

MEASURES = {
    "stay_count": lambda: count("*"),
    "days_total": lambda: F.sum(stay_days()),
    "days_count": lambda: count(stay_days()),
    "days_least": lambda: F.min(stay_days()),
    "days_most": lambda: F.max(stay_days()),
    "billed_total": lambda: F.sum("billing_amount"),
    "billed_count": lambda: count("billing_amount"),
    "insured_total": lambda: F.sum("health_insurance_amount"),
    "net_total": lambda: F.sum(net_amount()),
    "net_count": lambda: count(net_amount()),
    "rating_units": lambda: F.sum(_scaled_rating()),
    "rating_count": lambda: count(finite_or_null(col("feedback"))),
    "rating_tops": lambda rating=MAX_RATING: count_if(
        col("feedback") == lit(rating).cast("float")
    ),
    "gap_total": lambda: F.sum(followup_gap_days()),
    "gap_count": lambda: count(followup_gap_days()),
    "gap_early": lambda due_days=FOLLOWUP_DUE_DAYS: count_if(
        followup_gap_days() < due_days
    ),
    "gap_late": lambda due_days=FOLLOWUP_DUE_DAYS: count_if(
        followup_gap_days() > due_days
    ),
}

# Functions for merging partial aggregates. Measures not listed here are summed.
MERGE_FUNCTIONS = {"days_least": F.min, "days_most": F.max}


def summarize(
    stays: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = (),
    **thresholds: float,
) -> DataFrame:
    """Aggregate stays, or roll up a finer-grained summary, by ``keys``. Labels are not normalized.

    The result always includes ``stay_count``, which identifies it as a summary. ``thresholds`` adds
    threshold-based measures as ``measure=value``. The values are ignored when rolling up a summary,
    which keeps the thresholds it was built with.
    """
    measures = ["stay_count", *measures, *thresholds]
    if "stay_count" in stays.columns:
        merge_exprs = (
            MERGE_FUNCTIONS.get(name, F.sum)(name).alias(name) for name in measures
        )
        return stays.groupBy(*keys).agg(*merge_exprs)
    group_cols = (
        DERIVED_KEYS[key]().alias(key) if key in DERIVED_KEYS else key for key in keys
    )
    agg_exprs = {name: MEASURES[name]() for name in measures}
    agg_exprs |= {
        name: MEASURES[name](threshold) for name, threshold in thresholds.items()
    }
    return stays.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def summarize_by_label(
    stays: DataFrame,
    label_col: str,
    measures: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``label_col`` and any additional ``keys``, merging the label's spelling variants."""
    return merge_spellings(
        summarize(stays, [label_col, *keys], measures),
        label_col,
        *keys,
        **MERGE_FUNCTIONS,
    )
