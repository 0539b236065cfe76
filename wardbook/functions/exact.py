"""Integer division and rounding without floating-point error.

Doubles round ties incorrectly: 23/160 is 14.375 percent, but the nearest double lies just below
that and would be reported as 14.37.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, signum, when

WIDE_INTEGER_TYPE = "decimal(28,0)"


def _cast_wide_integer(number: Column | str) -> Column:
    return (col(number) if isinstance(number, str) else number).cast(WIDE_INTEGER_TYPE)


def divide_truncate(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, returning a long."""
    return call_function("div", dividend, lit(divisor))


def divide_ceil(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of the quotient. The dividend must be non-negative."""
    return divide_truncate(dividend + (divisor - 1), divisor)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide and round to an integer, ties away from zero; return null if the divisor is 0."""
    magnitude = divide_truncate(
        F.abs(dividend) * 2 + F.abs(divisor), F.abs(divisor) * 2
    )
    return when(
        divisor != 0, (signum(dividend) * signum(divisor)).cast("long") * magnitude
    )


def rounded_ratio(
    dividend: Column | str, divisor: Column | str, places: int = 2
) -> Column:
    """Divide and round to ``places`` decimals, ties away from zero; null if the divisor is 0."""
    return (
        divide_half_up(
            _cast_wide_integer(dividend) * 10**places, _cast_wide_integer(divisor)
        )
        / 10**places
    )


def rounded_percent(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(_cast_wide_integer(part) * 100, total, places)
