"""Exact Jaccard similarity self-join in metric space, based on Jacox and Samet's Quickjoin.

Regions too large for one task are iteratively partitioned around pivots across the cluster; the
rest are partitioned further within a single task (see :mod:`wardbook.llm.voronoi`). Each set has
one *home* region, which also contains every set it links to. Tasks emit only link counts and
star-graph edges, never the full list of matching pairs.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    concat_ws,
    explode,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from wardbook.llm import voronoi
from wardbook.llm.tables import materialize
from wardbook.operators.joins import join_group_facts

# Tasks are sized by estimated cost. Each set costs its shingle count plus this fixed overhead.
COST_PER_SET = 1000
MAX_TASK_COST = 1_500_000

_ITEM_SCHEMA = "region string, node long, copies long, shingles binary, home boolean, distance double"
_LINK_SCHEMA = "node long, root long, links long"
_SCATTERED_MARKER = "~"


def self_join_regions(
    items: DataFrame,
    prefixes: DataFrame,
    threshold: Fraction,
    count_links: bool,
    task_load: int,
) -> DataFrame:
    """Self-join the sets ``(node, copies, shingles)`` within each ``region``.

    Returns ``(node, root, links)`` rows, where node and root are in the same connected component.
    With ``count_links``, a node's ``links`` sum to the total copies of all other sets it links to.
    ``prefixes`` contains ``(node, token)`` rows; linked sets must share at least one token.
    """
    items = items.select(
        col("region").cast("string"),
        *("node", "copies", "shingles"),
        lit(True).alias("home"),
        lit(1.0).alias("distance"),
        lit(None).cast("long").alias("parent_load"),
    )
    is_oversized = col("region_load") > task_load
    is_stalled = col("region_load") >= voronoi.STALL_RATIO * col("parent_load")
    is_sparse = (col("innermost") == 1) & ~col("region").contains(_SCATTERED_MARKER)
    strategy_expr = (
        when(~col("is_home"), "unneeded")
        .when(is_stalled & is_sparse, "scatter")
        .when(is_stalled, "tile")
        .otherwise("split")
    )

    link_dfs = []
    while True:
        items = materialize(
            items.withColumn("load", shiftright(length("shingles"), 3) + COST_PER_SET)
        )
        region_stats = items.groupBy("region").agg(
            F.sum("load").alias("region_load"),
            F.max("parent_load").alias("parent_load"),
            F.min("distance").alias("innermost"),
            bool_or("home").alias("is_home"),
        )
        oversized_regions = materialize(
            region_stats.filter(is_oversized).withColumn("fate", strategy_expr)
        )
        strategies = {
            row.fate for row in oversized_regions.select("fate").distinct().collect()
        }
        items_with_stats = join_group_facts(
            items, oversized_regions.drop("parent_load"), ["region"], "left"
        )

        role_columns = {"probe": col("home"), "target": lit(True)}
        single_task_items = items_with_stats.filter(col("fate").isNull()).withColumns(
            role_columns
        )
        link_dfs.append(_join_groups(single_task_items, ["region"], threshold))
        cell_dfs = []
        for strategy in sorted(strategies):
            strategy_items = items_with_stats.filter(col("fate") == strategy)
            if strategy == "split":
                cell_dfs.append(_split(strategy_items, threshold, task_load))
            elif strategy == "scatter":
                cell_dfs.append(_scatter(strategy_items, prefixes, task_load))
            elif strategy == "tile":
                link_dfs += _join_in_tiles(
                    strategy_items, threshold, count_links, task_load
                )
        if not cell_dfs:
            return reduce(DataFrame.union, link_dfs)
        items = reduce(DataFrame.union, cell_dfs)


def _decode_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles, np.uint64) for shingles in rows["shingles"].to_pylist()
    ]


def _hash_bucket(count: Column) -> Column:
    return pmod(xxhash64("region", "node"), count)


def _explode_buckets(count: Column) -> Column:
    return explode(when(count > 0, sequence(lit(0), count - 1)))


def _split(items: DataFrame, threshold: Fraction, task_load: int) -> DataFrame:
    """Partition regions into Voronoi cells. All chunks of a region get the same pivot candidates."""
    n_chunks = ceil(col("region_load") / task_load)
    candidates = (
        items.filter("home")
        .groupBy("region", _hash_bucket(lit(voronoi.PIVOT_CANDIDATES)))
        .agg(min_by(struct("*"), xxhash64("region", "node")).alias("item"))
        .select("item.*")
        .select(
            "*", _explode_buckets(n_chunks).alias("chunk"), lit(True).alias("candidate")
        )
    )
    members = items.select(
        "*", _hash_bucket(n_chunks).alias("chunk"), lit(False).alias("candidate")
    )

    def split_chunk(chunk: pa.Table) -> pa.Table:
        is_candidate = chunk["candidate"].to_numpy()
        pivots = voronoi.choose_pivots(
            _decode_shingle_sets(chunk.filter(is_candidate).sort_by("node"))
        )
        region, chunk = chunk["region"][0].as_py(), chunk.filter(~is_candidate)
        cells = voronoi.split(_decode_shingle_sets(chunk), pivots, threshold)
        row_indices, cell_ids = np.nonzero(cells.windows)
        return pa.table(
            {
                "region": pa.array(
                    [f"{region}/{cell_id}" for cell_id in cell_ids], pa.string()
                ),
                **{
                    name: chunk[name].take(row_indices)
                    for name in ("node", "copies", "shingles")
                },
                "home": chunk["home"].to_numpy()[row_indices]
                & (cells.own[row_indices] == cell_ids),
                "distance": cells.distances[row_indices, cell_ids],
                "parent_load": chunk["region_load"].take(row_indices),
            }
        )

    grouped = members.union(candidates).groupBy("region", "chunk")
    return grouped.applyInArrow(split_chunk, f"{_ITEM_SCHEMA}, parent_load long")


def _scatter(items: DataFrame, prefixes: DataFrame, task_load: int) -> DataFrame:
    """Hash-partition sparse outer regions, whose sets are too far apart for pivots to be effective.

    A set's home cell is derived from its smallest shingle, which colocates most near-duplicates.
    Each set is also replicated to the home cells of the sets it shares a prefix token with.
    """
    n_cells = ceil(4 * col("region_load") / task_load)
    home_cell = when(col("home"), pmod(xxhash64(substring("shingles", 1, 8)), n_cells))
    items = items.withColumn("own_cell", home_cell)
    tokens = materialize(
        items.select("region", "node", "own_cell").join(prefixes, "node")
    )
    token_cells = tokens.select(
        "region", "token", col("own_cell").alias("cell")
    ).dropna()
    assignments = tokens.join(materialize(token_cells.distinct()), ["region", "token"])
    assignments = assignments.select("region", "node", "cell").distinct()
    return items.join(assignments, ["region", "node"]).select(
        concat_ws(_SCATTERED_MARKER, "region", "cell").alias("region"),
        *("node", "copies", "shingles"),
        col("cell").eqNullSafe(col("own_cell")).alias("home"),
        "distance",
        lit(None).cast("long").alias("parent_load"),
    )


def _join_in_tiles(
    items: DataFrame, threshold: Fraction, count_links: bool, task_load: int
) -> list[DataFrame]:
    """Join regions that pivots cannot partition, such as a very large cluster of near-duplicates.

    Sets within half the link distance of the region's pivot form the *core*. They are all pairwise
    linked, so a sum replaces the comparisons. Without ``count_links``, the core also includes every
    set guaranteed to link to the set nearest the pivot. Comparisons involving non-core sets are
    distributed over a grid of tasks.
    """
    radius = float(1 - threshold) - voronoi.EPSILON
    is_core = col("distance") <= radius / 2
    if not count_links:
        is_core |= col("distance") + col("innermost") <= radius
    is_home, load = col("home"), col("load")
    grid_filters = {
        "rim": (is_home & ~is_core, lit(True)),
        "core": (is_home & is_core, ~is_core),
    }
    grid_dimensions = {
        f"{grid}_{axis}": ceil(
            2 * F.sum(when(condition, load).otherwise(0)) / task_load
        )
        for grid, conditions in grid_filters.items()
        for axis, condition in zip(("rows", "columns"), conditions)
    }
    region_stats = items.groupBy("region").agg(
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("node"))).alias("root"),
        *(count.alias(name) for name, count in grid_dimensions.items()),
    )
    items = join_group_facts(items, region_stats, ["region"])

    def assign_tiles(
        grid: str, condition: Column, row: Column, column: Column, probe: bool
    ) -> DataFrame:
        return items.filter(condition).select(
            *("region", "node", "copies", "shingles"),
            *(lit(grid).alias("grid"), row.alias("row"), column.alias("column")),
            *(lit(probe).alias("probe"), lit(not probe).alias("target")),
        )

    tile_dfs = []
    for grid, (is_probe, is_target) in grid_filters.items():
        n_rows = col(f"{grid}_rows")
        n_columns = col(f"{grid}_columns")
        tile_dfs.append(
            assign_tiles(
                grid,
                is_probe,
                _hash_bucket(n_rows),
                _explode_buckets(n_columns),
                probe=True,
            )
        )
        tile_dfs.append(
            assign_tiles(
                grid,
                is_target,
                _explode_buckets(n_rows),
                _hash_bucket(n_columns),
                probe=False,
            )
        )
    core_links = when(is_home, col("core_copies") - col("copies")).otherwise(0)
    tile_keys = ["region", "grid", "row", "column"]
    return [
        items.filter(is_core).select("node", "root", core_links.alias("links")),
        _join_groups(reduce(DataFrame.union, tile_dfs), tile_keys, threshold),
    ]


def _join_groups(items: DataFrame, keys: list[str], threshold: Fraction) -> DataFrame:
    def join_group(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        copies = group["copies"].to_numpy()
        role_indices = (
            np.flatnonzero(group[role].to_numpy()) for role in ("probe", "target")
        )
        results = [np.zeros((3, 0), np.int64)]
        for probes, targets, adjacency in voronoi.join(
            _decode_shingle_sets(group), *role_indices, threshold
        ):
            non_self_links = adjacency & (nodes[probes, None] != nodes[targets])
            results.append(
                [nodes[probes], nodes[probes], non_self_links @ copies[targets]]
            )
            for (
                component_probes,
                component_targets,
            ) in voronoi.iter_connected_components(adjacency):
                component = np.union1d(
                    nodes[probes[component_probes]], nodes[targets[component_targets]]
                )
                results.append(np.broadcast_arrays(component[1:], component[0], 0))
        return pa.table([*np.hstack(results)], ["node", "root", "links"])

    join_input = items.select(*keys, "node", "copies", "shingles", "probe", "target")
    return join_input.groupBy(*keys).applyInArrow(join_group, _LINK_SCHEMA)
