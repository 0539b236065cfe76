"""Exact substring deduplication across documents, using a depth-limited suffix sort.

Suffixes are sorted on their first ``min_bytes`` bytes only, by most-significant-digit radix passes,
so the groups that remain equal are exactly the duplicate windows. The first pass is the shuffle,
which partitions all windows into buckets by anchor (see :mod:`wardbook.llm.suffixes`). Later passes
compare the raw bytes within each bucket, so hash collisions cannot cause false matches.

A bucket that is too large for one task is sorted in salted partitions. Only the windows that
survive deduplication within their partition are then compared across partitions.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftleft,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardbook.llm.batches import (
    binary_array,
    offsets,
    iter_text_chunks,
    concat_ranges,
    run_starts,
)
from wardbook.llm.suffixes import Bundles, ByteWindows
from wardbook.llm.tables import (
    deduplicate_by_doc_id,
    materialize,
    unique_column_name,
    expand_struct,
)
from wardbook.operators.joins import broadcast_if_small, join_group_facts

CHUNK_BYTES = 2**17
BUNDLES_PER_BATCH = 300_000

# Sorting a bucket yields byte ranges to remove, plus the input for the next pass: blocks of
# serialized bundles (the "parcel" column) or individual windows.
_SORT_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "end", "bucket", "bundles"], pa.int64())
    | dict.fromkeys(["parcel", "window"], pa.binary())
)
_REMOVAL_RESULT_SCHEMA = "struct<n_bytes:long, removed:array<struct<start:long,end:long>>, kept_bytes:binary>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, bucket_bundles: int = 160_000
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Adds ``n_bytes`` (the original UTF-8 length), ``removed`` (the merged ``(start, end)`` ranges)
    and ``kept_bytes``. ``text`` is replaced by the decoded ``kept_bytes``, with U+FFFD for any split
    character. Existing columns with these names are overwritten; other columns are passed through.
    Each task sorts at most about ``bucket_bundles`` bundles at once.

    A null text is treated as empty. Long texts are not truncated, and repeats within a single
    document are kept. Rows with the same id are deduplicated, keeping the greatest text; rows with
    a null id are excluded from matching. Empty input produces empty output.
    """
    docs = deduplicate_by_doc_id(docs)
    ranges_col = unique_column_name(docs, "runs")
    doc_ranges_df = materialize(
        _find_duplicate_ranges(docs, ByteWindows(min_bytes), bucket_bundles)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(shiftleft("start", 32) + col("end"))).alias(
                ranges_col
            )
        )
    )
    joined_df = docs.join(broadcast_if_small(doc_ranges_df), "doc_id", "left")
    deduplicated_df = expand_struct(
        joined_df, arrow_udf(_remove_ranges, _REMOVAL_RESULT_SCHEMA)("text", ranges_col)
    ).drop(ranges_col)
    return deduplicated_df.withColumn(
        "text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _find_duplicate_ranges(
    docs: DataFrame, windows: ByteWindows, capacity: int
) -> DataFrame:
    """Return the ``(doc_id, start, end)`` byte ranges to remove. Ranges may overlap."""
    texts_df = docs.select(col("doc_id").cast("long"), "text").dropna()
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_buckets = math.ceil(2 * total_bytes / windows.per_bundle / capacity)
    counts_df = texts_df.mapInArrow(
        partial(_count_bundles_per_bucket, windows, num_buckets),
        "bucket long, bundles long",
    )
    # The salt is a hash of the block, so a retried task must produce identical blocks.
    blocks_df = texts_df.sortWithinPartitions("doc_id").mapInArrow(
        partial(_partition_bundles, windows, num_buckets, capacity),
        "bucket long, bundles long, parcel binary",
    )

    # Heavily duplicated documents and passages reduce to one copy per salted partition, so their
    # buckets fit in the second pass.
    first_pass_df = _sort_buckets(blocks_df, counts_df, windows, capacity, singly=False)
    result_dfs, blocks_df = [first_pass_df], first_pass_df.where(
        col("parcel").isNotNull()
    )
    if not blocks_df.isEmpty():
        second_pass_df = _sort_buckets(
            blocks_df, blocks_df, windows, capacity, singly=True
        )
        result_dfs += [
            second_pass_df.where(col("window").isNull()),
            _later_windows(second_pass_df),
        ]
    range_dfs = (df.select("doc_id", "start", "end").dropna() for df in result_dfs)
    return reduce(DataFrame.union, range_dfs)


def _sort_buckets(
    blocks_df: DataFrame,
    counts_df: DataFrame,
    windows: ByteWindows,
    capacity: int,
    singly: bool,
) -> DataFrame:
    """Sort each bucket to find duplicates, splitting oversized buckets into salted partitions.

    Salted partitions also emit their surviving windows: individually if ``singly``, else as bundles.
    """
    num_salts = ceil(F.sum("bundles") / capacity).alias("parts")
    oversized_df = counts_df.groupBy("bucket").agg(num_salts).where(col("parts") > 1)
    blocks_df = blocks_df.select("bucket", "bundles", "parcel")
    blocks_df = join_group_facts(blocks_df, oversized_df, ["bucket"], "left")

    def sort_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        bucket, salt = (value.as_py() for value in key)
        blocks = zip(group["parcel"].to_pylist(), group["bundles"].to_pylist())
        bundles = Bundles.concatenate(windows.unpack(*block) for block in blocks)
        is_duplicate = windows.repeats(bundles)
        tables = [
            _SORT_RESULT_SCHEMA.empty_table(),
            _get_repeated_ranges(windows, bundles, is_duplicate),
        ]
        if salt is not None and singly:
            tables.append(_explode_windows(windows, bundles).filter(~is_duplicate))
        elif salt is not None:
            fully_duplicated = np.logical_and.reduceat(
                is_duplicate, offsets(bundles.heads["count"])[:-1]
            )
            remaining_bundles = bundles.take(~fully_duplicated)
            tables.append(
                _pack_bundles(
                    windows,
                    remaining_bundles,
                    np.full((~fully_duplicated).sum(), bucket),
                    capacity,
                )
            )
        return pa.concat_tables(tables, promote_options="default")

    salted_df = blocks_df.withColumn("part", pmod(xxhash64("parcel"), "parts"))
    return materialize(
        salted_df.groupBy("bucket", "part").applyInArrow(
            sort_group, from_arrow_schema(_SORT_RESULT_SCHEMA)
        )
    )


def _later_windows(outcome: DataFrame) -> DataFrame:
    """Return the windows whose full content also occurs in an earlier document.

    This handles skewed anchors that occur in many different contexts.
    """
    windows_df = outcome.where(col("window").isNotNull())
    earliest_df = windows_df.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    return join_group_facts(windows_df, earliest_df, ["window"]).where(
        "doc_id > earliest"
    )


def _iter_bundles(
    windows: ByteWindows, batches: Iterable[pa.RecordBatch]
) -> Iterator[Bundles]:
    """Yield all document windows as batches of bundles, splitting long texts into overlapping chunks."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            for doc_id, text in zip(batch["doc_id"][row_slice].to_pylist(), texts):
                for start in range(0, len(text) - windows.length + 1, CHUNK_BYTES):
                    chunk = text[start : start + CHUNK_BYTES + windows.length - 1]
                    chunks.append((doc_id, start, chunk))
                    if (buffered_bytes := buffered_bytes + len(chunk)) >= CHUNK_BYTES:
                        yield windows.bundle(chunks)
                        chunks, buffered_bytes = [], 0
    if chunks:
        yield windows.bundle(chunks)


def _iter_bucketed_bundles(
    windows: ByteWindows, num_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[Bundles, np.ndarray]]:
    """Yield bundles with their bucket ids, in batches large enough for the blocks to compress well."""
    bundle_iter = _iter_bundles(windows, batches)
    for chunk in bundle_iter:
        buffer, num_bundles = [chunk], len(chunk.heads)
        while num_bundles < BUNDLES_PER_BATCH and (chunk := next(bundle_iter, None)):
            buffer.append(chunk)
            num_bundles += len(chunk.heads)
        bundles = Bundles.concatenate(buffer)
        buffer.clear()
        yield bundles, (windows.anchor_hashes(bundles) % num_buckets).view(np.int64)


def _count_bundles_per_bucket(
    windows: ByteWindows, num_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, bucket in _iter_bucketed_bundles(windows, num_buckets, batches):
        yield pa.record_batch(
            [*np.unique(bucket, return_counts=True)], ["bucket", "bundles"]
        )


def _partition_bundles(
    windows: ByteWindows,
    num_buckets: int,
    capacity: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bundles, bucket in _iter_bucketed_bundles(windows, num_buckets, batches):
        yield from _pack_bundles(windows, bundles, bucket, capacity).to_batches()


def _pack_bundles(
    windows: ByteWindows, bundles: Bundles, bucket: np.ndarray, capacity: int
) -> pa.Table:
    """Serialize bundles by bucket, in blocks small enough to distribute across salted partitions."""
    sort_order = np.argsort(bucket, kind="stable")
    block_starts = np.union1d(
        run_starts(bucket[sort_order]),
        np.arange(0, len(sort_order), capacity // 16 + 1),
    )
    block_indices = np.split(sort_order, block_starts)[1:]
    return pa.table(
        {
            "bucket": bucket[sort_order[block_starts]],
            "bundles": pa.array(map(len, block_indices), pa.int64()),
            "parcel": pa.array(
                (windows.pack(bundles.take(indices)) for indices in block_indices),
                pa.binary(),
            ),
        }
    )


def _get_repeated_ranges(
    windows: ByteWindows, bundles: Bundles, is_duplicate: np.ndarray
) -> pa.Table:
    """Return the byte ranges covered by consecutive duplicate windows within each bundle."""
    headers = bundles.heads
    bundle_offsets = offsets(bundles.heads["count"])
    continues_run = np.append(is_duplicate, False) & np.append(False, is_duplicate)
    continues_run[bundle_offsets] = False
    first_idx, last_idx = (
        np.flatnonzero(is_duplicate & ~mask)
        for mask in (continues_run[:-1], continues_run[1:])
    )
    bundle_idx = np.searchsorted(bundle_offsets, first_idx, "right") - 1
    start = headers["start"][bundle_idx] + first_idx - bundle_offsets[bundle_idx]
    end = start + last_idx - first_idx + windows.length
    return pa.table(
        {"doc_id": headers["doc_id"][bundle_idx], "start": start, "end": end}
    )


def _explode_windows(windows: ByteWindows, bundles: Bundles) -> pa.Table:
    headers = bundles.heads
    contents = windows.contents(bundles)
    start = concat_ranges(headers["start"], headers["count"])
    return pa.table(
        {
            "doc_id": np.repeat(headers["doc_id"], headers["count"]),
            "start": start,
            "end": start + windows.length,
            "window": binary_array(
                contents.ravel(), np.arange(len(start) + 1) * windows.length
            ),
        }
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    ends = np.maximum.accumulate(ends)
    gap_indices = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gap_indices + 1]), np.append(
        ends[gap_indices], ends[-1:]
    )


def _remove_ranges(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Merge each text's sorted byte ranges and remove them from the text."""
    sizes, spans, kept_arrays = [], [], []
    row_offsets = runs.offsets.to_numpy()
    packed_ranges = runs.values.to_numpy()
    for row_slice, chunk in iter_text_chunks(texts):
        kept_texts = []
        for row_idx, text in enumerate(chunk, row_slice.start):
            starts, ends = _merge_ranges(
                *np.divmod(
                    packed_ranges[row_offsets[row_idx] : row_offsets[row_idx + 1]],
                    2**32,
                )
            )
            kept_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
            kept_texts.append(b"".join(text[start:end] for start, end in kept_ranges))
            sizes.append(len(text))
            spans.append((starts, ends))
        kept_arrays.append(pa.array(kept_texts, pa.binary()))
    flat_spans = pa.StructArray.from_arrays(
        [*map(np.concatenate, zip(*spans))], ["start", "end"]
    )
    removed = pa.ListArray.from_arrays(
        offsets([len(starts) for starts, _ in spans]), flat_spans
    )
    return pa.StructArray.from_arrays(
        [sizes, removed, pa.concat_arrays(kept_arrays)],
        ["n_bytes", "removed", "kept_bytes"],
    )
