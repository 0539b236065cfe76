"""Date and time expressions used as grouping keys in reports."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    hour,
    lit,
    make_dt_interval,
    to_date,
    trunc,
    when,
    year,
)

# Season name -> month numbers.
SEASONS = {
    "Winter": (12, 1, 2),
    "Summer": (3, 4, 5),
    "Monsoon": (6, 7, 8),
    "Autumn": (9, 10, 11),
}


def year_of(date_col: Column | str) -> Column:
    """Return the calendar year as a long, consistent with the other integers in reports."""
    return year(date_col).cast("long")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, a far cheaper grouping key than the formatted month."""
    return trunc(date_col, "month")


def format_month(date_col: Column | str) -> Column:
    """Format the month for reports, such as ``2024-03``."""
    return date_format(date_col, "yyyy-MM")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, regardless of the session time zone."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal unaffected by the session or system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def season_of(
    date_col: Column | str, seasons: Mapping[str, Sequence[int]] = SEASONS
) -> Column:
    """Return the season name for the date's month."""
    month = F.month(date_col)
    return coalesce(
        *(when(month.isin(*months), name) for name, months in seasons.items())
    )
