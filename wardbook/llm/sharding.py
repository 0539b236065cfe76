"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Rows are ordered by a key. Exact histograms, computed from keys and sizes only, iteratively refine
the candidate boundaries towards the target byte offsets. The full rows are then shuffled once.
"""

import math
from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from wardbook.llm.arrays import let, numeric_array_literal
from wardbook.llm.repeated_rows import salt_skewed_groups
from wardbook.llm.tables import materialize, unique_column_name, text_or_empty

# Shards are split into range partitions, each sorted by one task. Past this limit, ranges get larger.
MAX_RANGES = 2**16
PROBES_PER_ROUND = 1024

# A position in the sort order: the key, and a hash of the id as a tiebreaker.
SortPosition = tuple[int, int]
_MIN_LONG = -(2**63)


class _HistogramBin(NamedTuple):
    """Statistics for the rows between adjacent probes. ``keys`` and ``ties`` are (min, max) pairs."""

    lower: SortPosition
    upper: SortPosition | None
    bytes_before: int
    rows_before: int
    size: int
    rows: int
    keys: tuple[int, int]
    ties: tuple[int, int]

    @property
    def is_one_place(self) -> bool:
        """Whether all rows share one sort position, so that no probe can split the bin."""
        return self.keys[0] == self.keys[1] and self.ties[0] == self.ties[1]

    def probes(self, num_probes: int) -> set[SortPosition]:
        """Return evenly spaced probes over the bin's keys, or its tiebreakers if it has only one key."""
        has_single_key = self.keys[0] == self.keys[1]
        low, high = self.ties if has_single_key else self.keys
        split_points = {
            high - (high - low) * i // num_probes for i in range(num_probes)
        }
        return {
            (self.keys[0], point) if has_single_key else (point, _MIN_LONG)
            for point in split_points
        }


class _BoundaryTarget(NamedTuple):
    """A target boundary. Rows with the same key are split only if they exceed ``whole_group`` bytes."""

    bytes_before: float
    tolerance: float
    whole_group: float

    def needs_finer(self, hist_bin: _HistogramBin) -> bool:
        """Return whether both bin edges are outside the tolerance and the bin can be subdivided."""
        return self.would_part(hist_bin) and not hist_bin.is_one_place

    def would_part(self, hist_bin: _HistogramBin) -> bool:
        """Return whether both bin edges are outside the tolerance and its rows are allowed to be split."""
        offset = self.bytes_before - hist_bin.bytes_before
        if min(offset, hist_bin.size - offset) <= self.tolerance or hist_bin.rows == 1:
            return False
        return hist_bin.keys[0] < hist_bin.keys[1] or hist_bin.size > self.whole_group

    def splitter(self, hist_bin: _HistogramBin) -> tuple[SortPosition | None, int]:
        """Return the bin edge closest to the target and the number of rows before it."""
        if self.bytes_before - hist_bin.bytes_before <= hist_bin.size / 2:
            return hist_bin.lower, hist_bin.rows_before
        return hist_bin.upper, hist_bin.rows_before + hist_bin.rows


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 8,
    key: Column | None = None,
    tolerance: float = 0.001,
    max_group_share: float = 0.1,
    range_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot``, the row's index within its shard.

    Shards are contiguous ranges of ``key``, an integer that defaults to a hash of the text. Each
    boundary is within ``tolerance`` (a fraction of the shard size) of its target, or as close as key
    groups allow: rows with equal keys stay in one shard unless they exceed ``max_group_share`` of a
    shard, or the size of a range. The result is partitioned into sorted ranges of about
    ``range_bytes``, ready to be written.

    Ties are broken by a hash of ``doc_id``. Duplicate rows get adjacent slots unless there are so
    many that they must be split, in which case they are salted by input position. A null text is
    treated as empty, null keys sort first, and texts are never split. Existing columns with the
    output names are overwritten; others are passed through. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = (
        xxhash64(text_or_empty())
        if key is None
        else coalesce(key.cast("long"), lit(_MIN_LONG))
    )
    position_col = unique_column_name(docs, "place")
    partition_col = unique_column_name(docs, "part")
    keyed_df = docs.withColumns(
        {
            position_col: struct(key.alias("key"), xxhash64("doc_id").alias("tie")),
            "size": octet_length(text_or_empty()).cast("long") + 1,
        }
    )
    sizes_df = materialize(keyed_df.select(col(position_col).alias("place"), "size"))
    bins = _compute_histogram(sizes_df, [])
    shard_bytes = sum(b.size for b in bins) / shards
    ranges_per_shard = max(
        1, min(math.ceil(shard_bytes / range_bytes), MAX_RANGES // shards)
    )
    targets = [
        (
            _BoundaryTarget(
                i * shard_bytes / ranges_per_shard,
                shard_bytes / ranges_per_shard / 4,
                0,
            )
            if i % ranges_per_shard
            else _BoundaryTarget(
                i * shard_bytes / ranges_per_shard,
                tolerance * shard_bytes,
                max_group_share * shard_bytes,
            )
        )
        for i in range(1, shards * ranges_per_shard if bins else 0)
    ]
    target_bins = _refine_bins(sizes_df, bins, targets)
    if skewed_sizes := [
        b.size for target, b in zip(targets, target_bins) if target.would_part(b)
    ]:
        keyed_df = _salt_skewed_positions(
            keyed_df, position_col, sizes_df, min(skewed_sizes)
        )
        sizes_df = materialize(
            keyed_df.select(col(position_col).alias("place"), "size")
        )
        target_bins = _refine_bins(sizes_df, _compute_histogram(sizes_df, []), targets)

    splitters = [target.splitter(b) for target, b in zip(targets, target_bins)]
    row_offsets = [0, *(offset for _, offset in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    index_in_range = (
        row_number().over(Window.partitionBy(partition_col).orderBy(position_col)) - 1
    )
    return (
        keyed_df.withColumn(
            partition_col,
            _search_probes(
                col(position_col), [position for position, _ in splitters if position]
            ),
        )
        .repartitionById(shards * ranges_per_shard, partition_col)
        .withColumn("shard", (col(partition_col) / ranges_per_shard).cast("int"))
        .withColumn(
            "slot",
            numeric_array_literal(slot_offsets, "long")[col(partition_col)]
            + index_in_range,
        )
        .drop(position_col, partition_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`shard_by_bytes` as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _salt_skewed_positions(
    keyed_df: DataFrame, position_col: str, sizes_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Salt the tiebreakers of rows that share a sort position and total at least ``min_bytes``."""
    salt_col = unique_column_name(keyed_df, "serial")
    salted_position = col(position_col).withField("tie", xxhash64("doc_id", salt_col))
    salted_df = salt_skewed_groups(
        keyed_df, col(position_col), sizes_df, min_bytes, salt_col
    )
    return salted_df.withColumn(position_col, salted_position).drop(salt_col)


def _refine_bins(
    sizes_df: DataFrame, bins: list[_HistogramBin], targets: list[_BoundaryTarget]
) -> list[_HistogramBin]:
    """Subdivide bins until no target needs refinement, and return the bin containing each target."""
    while True:
        byte_offsets = [b.bytes_before for b in bins]
        target_bins = [
            bins[bisect_right(byte_offsets, target.bytes_before) - 1]
            for target in targets
        ]
        coarse_bins = {
            b for target, b in zip(targets, target_bins) if target.needs_finer(b)
        }
        if not coarse_bins:
            return target_bins
        probes = {edge for b in target_bins for edge in (b.lower, b.upper) if edge}
        for b in coarse_bins:
            probes |= b.probes(max(4, PROBES_PER_ROUND // len(coarse_bins)))
        bins = _compute_histogram(sizes_df, sorted(probes))


def _compute_histogram(
    sizes_df: DataFrame, probes: list[SortPosition]
) -> list[_HistogramBin]:
    """Compute exact byte and row counts between the sorted probes, omitting empty bins."""
    bin_stats_df = sizes_df.groupBy(_search_probes(col("place"), probes)).agg(
        F.sum("size"),
        F.count("*"),
        *(
            agg_func(f"place.{field}")
            for field in ("key", "tie")
            for agg_func in (F.min, F.max)
        ),
    )
    edges = [(_MIN_LONG, _MIN_LONG), *probes, None]
    bins, running_totals = [], (0, 0)
    for bin_idx, size, num_rows, *bounds in sorted(bin_stats_df.collect()):
        key_bounds = tuple(bounds[:2])
        tie_bounds = tuple(bounds[2:])
        bins.append(
            _HistogramBin(
                edges[bin_idx],
                edges[bin_idx + 1],
                *running_totals,
                size,
                num_rows,
                key_bounds,
                tie_bounds,
            )
        )
        running_totals = (running_totals[0] + size, running_totals[1] + num_rows)
    return bins


def _search_probes(position: Column, probes: list[SortPosition]) -> Column:
    """Count the sorted probes at or before ``position`` using binary search."""
    keys, tiebreakers = (
        numeric_array_literal((probe[field] for probe in probes), "long")
        for field in (0, 1)
    )
    steps = numeric_array_literal(
        (2**bit for bit in reversed(range(len(probes).bit_length()))), "int"
    )

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            key = get(keys, count + step - 1)
            tiebreaker = get(tiebreakers, count + step - 1)
            is_at_or_before = (key < target.key) | (
                (key == target.key) & (tiebreaker <= target.tie)
            )
            return when(is_at_or_before, count + step).otherwise(count)

        return aggregate(steps, lit(0), advance)

    return let(position, binary_search)
