"""Range partitioning on an integer key. Each range is identified by its inclusive lower bound."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, percentile_approx, split, when

MIN_KEY = -(2**63)

# The target range size has a fixed minimum and a minimum proportional to the number of ranges, so
# both the size and the number of ranges grow with the square root of the table's row count.
LEAST_RANGE_ROWS = 50_000
RANGE_ROWS_PER_RANGE = 2_500


def find_range_start(key: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the largest value that is at most ``key``."""
    if len(starts) == 1:
        return lit(starts[0]).cast("long")
    bounds = split(lit(",".join(map(str, starts))), ",").cast("array<long>")
    steps = lit([2**bit for bit in reversed(range(len(starts).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= key, index + step).otherwise(index)

    return bounds[aggregate(steps, lit(0), advance)]


def count_rows_per_range(keys: DataFrame, starts: Sequence[int]) -> dict[int, int]:
    """Count the rows of the single-column ``keys`` DataFrame in each non-empty range."""
    return dict(
        keys.groupBy(find_range_start(keys[0], starts).alias("start")).count().collect()
    )


def find_split_points(
    keys: DataFrame, starts: Sequence[int], rows: Mapping[int, int]
) -> set[int]:
    """Return split points for ranges whose count in ``rows`` is over twice the target size."""
    table_rows = max(sum(rows.values()), RANGE_ROWS_PER_RANGE * len(starts) ** 2)
    target_size = max(LEAST_RANGE_ROWS, math.isqrt(RANGE_ROWS_PER_RANGE * table_rows))
    oversized = {
        start: count for start, count in rows.items() if count > 2 * target_size
    }
    if not oversized:
        return set()
    num_parts = sum(oversized.values()) // target_size
    fractions = split(
        lit(",".join(str(i / num_parts) for i in range(1, num_parts))), ","
    )
    splits = percentile_approx(keys[0], fractions.cast("array<double>"), 20 * num_parts)
    return set(
        keys.filter(find_range_start(keys[0], starts).isin(*oversized))
        .agg(splits)
        .first()[0]
    )
