"""Near-duplicate detection using an exact Jaccard join on word shingles and connected components.

Documents with identical shingle sets are collapsed into one node before the join. The nodes are
partitioned into regions by :mod:`~wardbook.llm.neighbourhoods`, then
:mod:`~wardbook.llm.metric_join` finds all links within each region.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    when,
    zeroifnull,
)

from wardbook.llm.metric_join import MAX_TASK_COST, self_join_regions
from wardbook.llm.neighbourhoods import (
    find_hot_shingles,
    assign_regions,
    build_prefix_tokens,
    build_shingle_profiles,
    shingle_sets,
)
from wardbook.llm.tables import (
    deduplicate_by_doc_id,
    split_join_candidates,
    materialize,
)
from wardbook.operators.components import find_component_roots
from wardbook.operators.joins import is_broadcastable, join_group_facts


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = True,
    task_load: int = MAX_TASK_COST,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each document.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets,
    compared by 64-bit hash, is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and ``n_links`` counts the other directly linked documents, including exact
    duplicates. With ``count_links=False``, ``n_links`` is null and large clusters of
    near-duplicates need fewer comparisons.

    Text shorter than ``width`` words yields one shingle. Null or empty text has no shingles and no
    links. Long texts are not truncated. Rows are deduplicated by id, keeping the text that sorts
    last; rows with a null id have no links and no component. Empty input gives empty output. Other
    columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold = Fraction(threshold).limit_denominator(10**6)
    docs = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    hot_shingles = find_hot_shingles(docs, width)
    profiles = materialize(build_shingle_profiles(docs, hot_shingles, threshold, width))

    can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    digest_groups = profiles.filter(can_link).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    representatives = digest_groups.join(profiles.drop("digest"), "doc_id")
    nodes = materialize(representatives.withColumnRenamed("doc_id", "node"))
    prefixes = build_prefix_tokens(docs, nodes, hot_shingles, threshold, width)
    regions = materialize(
        assign_regions(prefixes).join(nodes.select("node", "copies"), "node")
    )

    @arrow_udf("binary")
    def encode_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.tobytes()
                for _, sets in shingle_sets(texts, width)
                for shingles in sets
            ]
        )

    texts = docs.withColumnRenamed("doc_id", "node")
    if is_broadcastable(regions):
        items = texts.join(broadcast(regions), "node")
    else:
        candidates, _ = split_join_candidates(texts, regions, {"node": col("node")})
        items = candidates.join(regions, "node")
    items = items.withColumn("shingles", encode_shingle_sets("text"))
    links = materialize(
        self_join_regions(items, prefixes, threshold, count_links, task_load)
    )

    linked_digests = (
        nodes.join(find_component_roots(links.select("node", "root")), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .filter("n_links > 0 OR root IS NOT NULL")
        .select("digest", coalesce("root", "node").alias("root"), "n_links")
    )
    keyed_profiles = profiles.withColumn("digest", when(can_link, col("digest")))
    return join_group_facts(keyed_profiles, linked_digests, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        when(lit(count_links), zeroifnull("n_links")).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, **join_options) -> DataFrame:
    """Keep the lowest-id row per :func:`jaccard_components` component, plus rows with a null id."""
    docs = deduplicate_by_doc_id(docs)
    components = jaccard_components(docs, count_links=False, **join_options)
    duplicate_ids = materialize(
        components.filter("doc_id > component_id").select("doc_id")
    )
    if is_broadcastable(duplicate_ids):
        return docs.join(
            broadcast(duplicate_ids),
            docs["doc_id"] == duplicate_ids["doc_id"],
            "left_anti",
        )
    candidates, non_candidates = split_join_candidates(
        docs, duplicate_ids, {"doc_id": col("doc_id")}
    )
    deduplicated = candidates.join(
        duplicate_ids, candidates["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return deduplicated.union(non_candidates)
