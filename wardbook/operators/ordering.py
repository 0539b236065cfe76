"""Ordered window functions that scale to groups of any size.

A standard window sorts a whole group in one task, so group sizes are counted first. Small groups
use a standard window. Large groups are range partitioned into ordered slices; each slice is
windowed independently and then adjusted using aggregates of the preceding and following slices.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from wardbook.operators.joins import find_hot_keys, join_null_safe, split_by_hot_keys
from wardbook.workspace import checkpointed

LARGE_GROUP_ROWS = 50_000
SLICES_PER_LARGE_GROUP = 4


def with_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    next_values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lead values within each group.

    The ``order_by`` columns are sorted ascending and must uniquely identify rows within a group.
    ``totals`` maps each output column to a non-null source column, summed up to and including the
    current row. ``next_values`` maps each output column to a source column read from the next row.
    If ``groups`` is empty, all rows form one group.
    """
    spec = _WindowColumns(order_by, totals, next_values or {})
    columns = [*rows.columns, *spec.totals, *spec.next_values]
    if not groups:
        rows = rows.withColumn("_everything", lit(0))
        groups = ["_everything"]
    rows = checkpointed(rows)

    hot_keys = find_hot_keys(rows, groups, LARGE_GROUP_ROWS)
    hot_row_count = hot_keys.agg(F.sum("hot_rows")).first()[0]
    if not hot_row_count:
        return spec.within(rows, groups).select(columns)

    num_slices = min(
        SLICES_PER_LARGE_GROUP * hot_row_count // LARGE_GROUP_ROWS,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_rows, other_rows = split_by_hot_keys(rows, hot_keys, groups)
    hot_result = spec.across_slices(hot_rows, groups, num_slices)
    return (
        spec.within(other_rows, groups)
        .select(columns)
        .union(hot_result.select(columns))
    )


def with_row_numbers(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str],
    name: str,
    next_values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group as column ``name``; see :func:`with_running_totals`."""
    ones_df = rows.withColumn("_one", lit(1))
    return with_running_totals(
        ones_df, groups, order_by, {name: "_one"}, next_values
    ).drop("_one")


class _WindowColumns(NamedTuple):
    """The window columns to add, with one strategy for small groups and one for large groups."""

    order: Sequence[str]
    totals: Mapping[str, str]
    next_values: Mapping[str, str]

    def within(self, rows: DataFrame, groups: Sequence[str]) -> DataFrame:
        """Add the columns with a standard window, and flag each group's last row ``_is_last``."""
        window = Window.partitionBy(*groups).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.select(
            "*",
            *(
                F.sum(src).over(running_window).alias(name)
                for name, src in self.totals.items()
            ),
            *(
                lead(src).over(window).alias(name)
                for name, src in self.next_values.items()
            ),
            lead(lit(False), default=True).over(window).alias("_is_last"),
        )

    def across_slices(
        self, rows: DataFrame, groups: Sequence[str], num_slices: int
    ) -> DataFrame:
        """Add the columns with one window per slice, running each slice in its own task."""
        # Range bounds are sampled, so checkpoint to keep the slices stable across both reads.
        partitioned = rows.repartitionByRange(num_slices, *groups, *self.order)
        rows = checkpointed(partitioned.withColumn("_slice", spark_partition_id()))
        keys = [*groups, "_slice"]
        windowed = self.within(rows.repartitionById(num_slices, "_slice"), keys)

        corrections = {name: col(name) + col(f"_before_{name}") for name in self.totals}
        for name in self.next_values:
            next_slice_value = col(f"_after_{name}")
            corrections[name] = when(col("_is_last"), next_slice_value).otherwise(
                col(name)
            )
        boundaries = broadcast(self._neighbours(rows, groups))
        return join_null_safe(windowed, boundaries, keys).withColumns(corrections)

    def _neighbours(self, rows: DataFrame, groups: Sequence[str]) -> DataFrame:
        """Return each slice's preceding totals and the first values of the next slice.

        The result has at most one row per large group plus one per slice.
        """
        sort_key = struct(*self.order)
        slice_stats = rows.groupBy(*groups, "_slice").agg(
            *(F.sum(src).alias(name) for name, src in self.totals.items()),
            *(
                min_by(src, sort_key).alias(name)
                for name, src in self.next_values.items()
            ),
        )
        window = Window.partitionBy(*groups).orderBy("_slice")
        offsets = {name: F.sum(name).over(window) - col(name) for name in self.totals}
        return slice_stats.select(
            *groups,
            "_slice",
            *(offset.alias(f"_before_{name}") for name, offset in offsets.items()),
            *(
                lead(name).over(window).alias(f"_after_{name}")
                for name in self.next_values
            ),
        )
