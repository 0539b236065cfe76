"""Derived columns for a single stay. Each is null if any of its inputs is null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, greatest, lit, when

# The five standard tests: report count column -> test label.
STANDARD_TESTS = {
    "BLOOD_TEST": "Blood Test",
    "MRI": "MRI",
    "CT_SCAN": "CT SCAN",
    "X_RAY": "X-RAY",
    "ULTRASOUND": "Ultrasound",
}

MIN_RATING = 1
MAX_RATING = 5
FOLLOWUP_DUE_DAYS = 30


def stay_days() -> Column:
    """Return the length of stay in days: 0 for a same-day stay, negative for swapped dates."""
    return datediff("discharge_date", "admit_date").cast("long")


def billed_days() -> Column:
    """Return the billable days: 1 for a same-day stay, null for a negative length of stay."""
    return when(stay_days() >= 0, greatest(stay_days(), lit(1)))


def followup_gap_days() -> Column:
    """Return the days from discharge to the follow-up visit."""
    return datediff("followup_date", "discharge_date").cast("long")


def net_amount() -> Column:
    """Return the billed amount not covered by insurance, as a long to avoid overflow."""
    return col("billing_amount").cast("long") - col("health_insurance_amount")


def rating_in_range() -> Column:
    """Return whether the feedback is within the valid rating range."""
    return col("feedback").between(MIN_RATING, MAX_RATING)
