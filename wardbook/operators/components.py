"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with path length, and the edge count never increases.
Each task first contracts its own edges into stars, so few iterations are needed, if any.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from wardbook.operators.joins import join_group_facts
from wardbook.workspace import checkpointed

EDGES_PER_TASK = 500_000
BATCHES_PER_CONTRACTION = 100


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component, as ``(node, root)``.

    ``edges`` has two columns of the same sortable type. Root nodes get no row of their own.
    """
    src, dst = edges.columns
    edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = checkpointed(edges.distinct())
    edges = checkpointed(
        _contract_edges(edges.coalesce(edges.count() // EDGES_PER_TASK + 1))
    )
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Link each node to its smallest connected node within a bounded chunk of the partition."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
            endpoints = pa.concat_arrays(
                [batch[c] for c in ("node", "root") for batch in chunk]
            )
            nodes = endpoints.unique().sort()
            endpoints = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            roots = np.arange(len(nodes))
            while (roots[endpoints[0]] != roots[endpoints[1]]).any():
                np.minimum.at(
                    roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            stars = pa.record_batch([nodes, nodes.take(roots)], ["node", "root"])
            yield stars.filter(roots != np.arange(len(nodes)))

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return join_group_facts(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(src, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "member")
    return (
        endpoints.groupBy("member")
        .agg(count("*").alias("links"), bool_or(col("end") == "node").alias("points"))
        .filter(col("points") & (col("links") > 1))
        .isEmpty()
    )
