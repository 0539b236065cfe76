"""Benchmark decontamination: size-partitioned MinHash containment search with exact verification.

A short item has near-zero Jaccard similarity with a long document that quotes it, so the search
uses containment: each item's sketch holds its smallest shingle hashes, and every document shingle
is checked against the sketches. Items are partitioned by size, and a partition's upper bound limits
how many shingles of a contained item can be missing. Its sketches are longer than that limit, so
there are no false negatives. Each candidate is then verified against its full shingle set.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from wardbook.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedBatch,
    distinct,
    offsets,
    iter_text_chunks,
    concat_ranges,
)
from wardbook.llm.tables import (
    materialize,
    unique_column_name,
    text_or_empty,
    join_document_attributes,
)

# A contained item matches at least this many of its sketch values, unless it has too few shingles.
MIN_SKETCH_HITS = 3
_PREFILTER_BITS = 23


class _ShingleIndex(NamedTuple):
    """The shingle sets and sorted sketch values of all items with the same shingle ``width``."""

    width: int
    item_ids: pa.Array
    shingles: np.ndarray
    edges: np.ndarray
    needed_hits: np.ndarray
    sketch_values: np.ndarray
    sketch_items: np.ndarray


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return ``(doc_id, item_id, containment)`` for pairs with containment >= ``threshold``.

    Containment is the fraction of an item's shingles found in the document. Shingles are ``width``
    words, ignoring case and ASCII punctuation, and are compared by 64-bit hash. An item with fewer
    words must match in full, and one with no words never matches. The benchmark is broadcast in
    blocks of about ``block_bytes``, each requiring one pass over the documents, and no text is
    shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold = Fraction(threshold).limit_denominator(10**6)
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_overlaps = (
        _search_block(
            docs, items.filter(block_col == block_id).distinct(), threshold, width
        )
        for block_id in range(num_blocks)
    )
    return reduce(DataFrame.union, block_overlaps)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and their maximum ``containment``.

    ``search_options`` are passed to :func:`find_overlaps`. Every row gets a result, and rows with
    the same ``doc_id``, including null, get the same one. Null and empty texts are never flagged,
    and an empty benchmark flags nothing. Long texts are not truncated. Empty input gives empty
    output. The added columns overwrite existing columns of the same name; all others are preserved.
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, **search_options).groupBy("doc_id")
    doc_matches = overlaps_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    match_col = unique_column_name(docs, "found")
    result_columns = {
        "contaminated": col(match_col).isNotNull(),
        "item_ids": coalesce(col(match_col).item_ids, array()),
        "containment": coalesce(col(match_col).containment, lit(0.0)),
    }
    joined_df = join_document_attributes(
        docs, doc_matches, {"doc_id": col("doc_id")}, match_col
    )
    return joined_df.withColumns(result_columns).drop(match_col)


def _search_block(
    docs: DataFrame, block: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    indexes = _build_indexes(block.toArrow(), threshold, width)
    broadcast_indexes = docs.sparkSession.sparkContext.broadcast(
        [tuple(index) for index in indexes]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [_ShingleIndex(*fields) for fields in broadcast_indexes.value]
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        for index in indexes:
            prefilter[_prefilter_slot(index.sketch_values)] = True
        for batch in batches:
            for row_slice, words in _words(batch["text"]):
                for index in indexes:
                    if matches := list(
                        _find_contained_items(words, index, prefilter, threshold)
                    ):
                        text_indices, item_indices, containments = map(
                            list, zip(*matches)
                        )
                        id_arrays = [
                            batch["doc_id"][row_slice].take(text_indices),
                            index.item_ids.take(item_indices),
                        ]
                        yield pa.record_batch([*id_arrays, containments], schema.names)

    schema = (
        docs.select("doc_id")
        .schema.add(block.schema["item_id"])
        .add("containment", "double")
    )
    overlaps = materialize(
        docs.select("doc_id", "text").mapInArrow(search_partition, schema)
    )
    broadcast_indexes.unpersist()
    return overlaps


def _words(texts: pa.Array) -> Iterator[tuple[slice, TokenizedBatch]]:
    for row_slice, chunk in iter_text_chunks(pc.utf8_lower(texts)):
        yield row_slice, TokenizedBatch(chunk, ALPHANUMERIC_TRANSLATION)


def _prefilter_slot(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (2**_PREFILTER_BITS - 1)


def _build_indexes(
    items: pa.Table, threshold: Fraction, width: int
) -> Iterator[_ShingleIndex]:
    """Yield one index per shingle width in use. Only very short items need a smaller width."""
    shingle_sets, widths = [], []
    for _, words in _words(items["text"].combine_chunks()):
        shingle_sets += words.shingle_sets(width)
        widths += np.minimum(np.diff(words.first), width).tolist()
    for index_width in set(widths) - {0}:
        item_indices = np.flatnonzero(np.equal(widths, index_width))
        sizes = np.array([len(shingle_sets[i]) for i in item_indices])
        shingles = np.concatenate([shingle_sets[i] for i in item_indices])
        item_offsets = offsets(sizes)

        # Each size partition's upper bound is a power of two.
        upper_bound = 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
        tolerance = 1 - threshold
        max_missing = upper_bound * tolerance.numerator // tolerance.denominator
        sketch_sizes = np.minimum(max_missing + MIN_SKETCH_HITS, sizes)

        sketch_values = shingles[concat_ranges(item_offsets[:-1], sketch_sizes)]
        order = np.argsort(sketch_values)
        sketch_items = np.repeat(np.arange(len(item_indices)), sketch_sizes)[order]
        item_ids = items["item_id"].combine_chunks().take(item_indices)
        needed_hits = sketch_sizes - max_missing
        yield _ShingleIndex(
            index_width,
            item_ids,
            shingles,
            item_offsets,
            needed_hits,
            sketch_values[order],
            sketch_items,
        )


def _find_contained_items(
    words: TokenizedBatch,
    index: _ShingleIndex,
    prefilter: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(text_idx, item_idx, containment)`` for candidates that pass exact verification."""
    shingles, text_offsets = words.shingles(index.width)
    positions = np.flatnonzero(prefilter[_prefilter_slot(shingles)])
    text_indices, group_starts = np.unique(
        np.searchsorted(text_offsets, positions, "right") - 1, return_index=True
    )
    for text_idx, text_positions in zip(
        text_indices.tolist(), np.split(positions, group_starts[1:])
    ):
        probe_hashes = distinct(shingles[text_positions])
        low, high = (
            np.searchsorted(index.sketch_values, probe_hashes, side)
            for side in ("left", "right")
        )
        item_indices, hits = np.unique(
            index.sketch_items[concat_ranges(low, high - low)], return_counts=True
        )
        candidates = item_indices[hits >= index.needed_hits[item_indices]].tolist()
        if not candidates:
            continue
        text_shingles = np.sort(
            shingles[text_offsets[text_idx] : text_offsets[text_idx + 1]]
        )
        for item_idx in candidates:
            item_shingles = index.shingles[
                index.edges[item_idx] : index.edges[item_idx + 1]
            ]
            is_present = (
                text_shingles.take(
                    np.searchsorted(text_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            )
            if int(is_present.sum()) >= threshold * len(item_shingles):
                yield text_idx, item_idx, float(is_present.mean())
