"""Exact percentiles computed from value counts, without collecting a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardbook.operators.joins import join_group_facts
from wardbook.operators.ordering import with_running_totals
from wardbook.workspace import checkpointed


def nearest_rank(
    value_col: str, cum_count_col: str, total_col: str, percent: int
) -> Column:
    """Aggregate to the smallest value whose cumulative count reaches ``percent`` of the total."""
    return F.min(
        when(col(cum_count_col) * 100 >= col(total_col) * percent, col(value_col))
    )


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with ``group_rows`` and the named nearest-rank ``percentiles``.

    Nulls in ``value_col`` are ignored. A group may have any number of distinct values.
    """
    counts = checkpointed(
        df.dropna(subset=value_col).groupBy(*groups, value_col).count()
    )
    group_sizes = counts.groupBy(*groups).agg(F.sum("count").alias("group_rows"))
    cumulative = with_running_totals(counts, groups, [value_col], {"up_to": "count"})
    return (
        join_group_facts(cumulative, group_sizes, groups)
        .groupBy(*groups, "group_rows")
        .agg(
            *(
                nearest_rank(value_col, "up_to", "group_rows", percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
