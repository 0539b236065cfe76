"""Prefix filtering to partition documents into the initial regions of the Jaccard join.

Unrelated texts are all at distance 1 from every pivot, so pivots cannot partition a whole corpus,
but shared shingles can. With shingles sorted by ascending frequency, two linked sets must share one
of their first ``(1 - threshold) * size + 1`` shingles, their *prefix*. A region is a connected
component of documents that share prefix tokens, so no link crosses regions. Most documents have
only unique shingles in their prefix; they belong to no region and have no links.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    size,
    sort_array,
)

from wardbook.llm.batches import (
    WHITESPACE_TRANSLATION,
    TokenizedBatch,
    binary_array,
    offsets,
    iter_text_chunks,
    run_lengths,
    run_starts,
)
from wardbook.llm.tables import top_k_by_count, materialize
from wardbook.operators.components import find_component_roots
from wardbook.operators.joins import join_group_facts

# Shingles that are frequent in a sample of the documents sort last and are never shuffled for
# counting. Any ordering yields the same links, so sampling affects the plan but not the result.
PROBE_FRACTION = 0.005
PROBE_HITS = 4
MAX_HOT_SHINGLES = 100_000

SHINGLES_PER_BUCKET = 1_500_000

# A token is a shingle's sort key: frequency class in the high bits, shingle id in the low bits.
_IDENTITY_BITS = 56
_HOT_CLASS = 127
_PROFILE_SCHEMA = (
    "struct<n_shingles:long, digest:binary, hot:array<long>, n_counted:long>"
)


def find_hot_shingles(docs: DataFrame, width: int) -> pa.Array:
    """Return the most frequent shingles in a sample of ``docs``, sorted by ascending frequency."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in shingle_sets(batch["text"], width):
                yield pa.record_batch(
                    [np.concatenate(sets).view(np.int64)], ["shingle"]
                )

    sampled = (
        docs.select("text")
        .sample(PROBE_FRACTION, seed=0)
        .mapInArrow(extract_shingles, "shingle long")
    )
    frequent = materialize(
        sampled.groupBy("shingle").count().filter(col("count") >= PROBE_HITS)
    )
    hot_shingles = (
        top_k_by_count(frequent, "count", MAX_HOT_SHINGLES).toArrow().sort_by("count")
    )
    return pa.array(hot_shingles["shingle"].to_numpy().view(np.uint64))


def shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield each chunk's row slice and the lowercased word shingle set of each of its rows."""
    for row_slice, chunk in iter_text_chunks(texts):
        yield row_slice, TokenizedBatch(chunk, WHITESPACE_TRANSLATION).shingle_sets(
            width
        )


def build_shingle_profiles(
    docs: DataFrame, hot_shingles: pa.Array, threshold: Fraction, width: int
) -> DataFrame:
    """Compute each shingle set's size, digest, hot prefix tokens and number of non-hot shingles."""

    @arrow_udf(_PROFILE_SCHEMA)
    def compute_profiles(texts: pa.Array) -> pa.Array:
        rows = []
        for _, sets in shingle_sets(texts, width):
            chunk_ranks = _hot_ranks(np.concatenate(sets), hot_shingles)
            for shingles, ranks in zip(
                sets, np.split(chunk_ranks, offsets([*map(len, sets)])[1:])
            ):
                ranks = np.sort(ranks[ranks >= 0]).astype(np.int64)
                n_hot_in_prefix = max(
                    len(ranks) - math.ceil(threshold * len(shingles)) + 1, 0
                )
                tokens = ranks[:n_hot_in_prefix] | _HOT_CLASS << _IDENTITY_BITS
                rows.append(
                    (
                        len(shingles),
                        xxhash.xxh3_128_digest(shingles),
                        tokens,
                        len(shingles) - len(ranks),
                    )
                )
        field_names = ["n_shingles", "digest", "hot", "n_counted"]
        return pa.StructArray.from_arrays([*map(pa.array, zip(*rows))], field_names)

    return docs.select("doc_id", compute_profiles("text").alias("of")).select(
        "doc_id", "of.*"
    )


def build_prefix_tokens(
    docs: DataFrame,
    nodes: DataFrame,
    hot_shingles: pa.Array,
    threshold: Fraction,
    width: int,
) -> DataFrame:
    """Return ``(node, token)`` for the shared prefix tokens of the shingle profiles in ``nodes``."""
    n_counted = nodes.agg(F.sum(col("n_counted") * col("copies"))).first()[0] or 1
    shared_tokens = _find_shared_tokens(
        docs, hot_shingles, width, math.ceil(n_counted / SHINGLES_PER_BUCKET)
    )

    max_distance = 1 - threshold
    prefix_length = expr(
        f"n_shingles * {max_distance.numerator} div {max_distance.denominator} + 1"
    )
    tokens = coalesce("tokens", array())
    shared_prefix_length = greatest(
        prefix_length - (col("n_counted") - size(tokens)), lit(0)
    ).cast("int")
    return materialize(
        nodes.join(shared_tokens, "node", "left").select(
            "node",
            explode(concat(F.slice(tokens, 1, shared_prefix_length), "hot")).alias(
                "token"
            ),
        )
    )


def assign_regions(prefixes: DataFrame) -> DataFrame:
    """Return ``(node, region)`` for each node that shares a prefix token with another node."""
    token_stats = prefixes.groupBy("token").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    shared_tokens = token_stats.filter("n > 1").drop("n")
    roots = find_component_roots(
        join_group_facts(prefixes, shared_tokens, ["token"]).select("node", "first")
    )
    return roots.union(roots.select("root", "root").distinct()).toDF("node", "region")


def _hot_ranks(shingles: np.ndarray, hot_shingles: pa.Array) -> np.ndarray:
    return pc.index_in(shingles, hot_shingles).fill_null(-1).to_numpy()


def _find_shared_tokens(
    docs: DataFrame, hot_shingles: pa.Array, width: int, n_buckets: int
) -> DataFrame:
    """Return each document (``node``) with the sorted ``tokens`` of its shared, non-hot shingles.

    Within a bucket, shingles are keyed by 32 bits. A hash collision can only enlarge a region.
    """

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, sets in shingle_sets(batch["text"], width):
                shingles = np.concatenate(sets)
                doc_ids = np.repeat(
                    batch["doc_id"][row_slice].to_numpy(), [*map(len, sets)]
                )
                indices = np.flatnonzero(_hot_ranks(shingles, hot_shingles) < 0)
                bucket_ids = ((shingles[indices] >> 32) % n_buckets).view(np.int64)
                bucket_ids, indices = np.divmod(
                    np.sort(bucket_ids << 32 | indices), 2**32
                )
                bucket_offsets = np.append(run_starts(bucket_ids), len(bucket_ids))
                keys = binary_array(
                    shingles[indices].astype(np.uint32), 4 * bucket_offsets
                )
                columns = [
                    bucket_ids[bucket_offsets[:-1]],
                    keys,
                    binary_array(doc_ids[indices], 8 * bucket_offsets),
                ]
                yield pa.record_batch(columns, ["bucket", "keys", "owners"])

    def find_shared_in_bucket(group_key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint32).astype(
            np.int64
        )
        doc_ids = np.frombuffer(b"".join(group["owners"].to_pylist()), np.int64)
        packed_keys = np.sort(keys << 31 | np.arange(len(keys)))
        key_counts = run_lengths(run_starts(packed_keys >> 31), len(keys))
        doc_frequency = np.empty(len(keys), np.int64)
        doc_frequency[packed_keys & 2**31 - 1] = np.repeat(key_counts, key_counts)

        shared_indices = np.flatnonzero(doc_frequency > 1)
        frequency_class = np.minimum(
            8 * np.log2(doc_frequency[shared_indices]), _HOT_CLASS - 1
        ).astype(np.int64)
        shingle_ids = (
            group_key[0].as_py() << 32 | keys[shared_indices]
        ) % 2**_IDENTITY_BITS
        return pa.table(
            {
                "node": doc_ids[shared_indices],
                "token": frequency_class << _IDENTITY_BITS | shingle_ids,
            }
        )

    return (
        docs.filter(col("doc_id").isNotNull())
        .mapInArrow(bucket_shingles, "bucket long, keys binary, owners binary")
        .groupBy("bucket")
        .applyInArrow(find_shared_in_bucket, "node long, token long")
        .groupBy("node")
        .agg(sort_array(collect_list("token")).alias("tokens"))
    )
