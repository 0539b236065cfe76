"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Documents are hash-partitioned into groups of a target byte size, which also randomizes their order.
Each group is tokenized and packed in one step, so token ids never go through a shuffle.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from wardbook.llm.batches import binary_array, offsets, concat_ranges
from wardbook.llm.repeated_rows import salt_skewed_groups
from wardbook.llm.tables import materialize, text_or_empty
from wardbook.llm.tokenizing import ByteLevelEncoder

# Process many groups per task so that they reuse the encoder's word cache.
GROUPS_PER_TASK = 64
_ROW_BYTES = 256

_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
    group_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    The columns are ``doc_id``, ``start`` (within the document), ``length``, ``ids`` (32-bit
    little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` (within the sequence). Each
    document is encoded as its token ids followed by ``end_id``, then split into full sequences and
    a remainder. Remainders are split further only if a group's padding fraction would otherwise
    exceed ``max_padding``.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates, and
    null ids are preserved. Ties are broken by id and text. The result is independent of input
    partitioning unless the duplicates of one row total ``group_bytes``, in which case they are
    salted by input position. Empty input gives empty output. Other columns are ignored.
    """
    encoder = ByteLevelEncoder(tokenizer_file)
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    row_hash = xxhash64("doc_id", "text")
    row_size = octet_length("text") + _ROW_BYTES
    sizes = materialize(docs.select(row_hash.alias("identity"), row_size.alias("size")))
    n_groups = math.ceil((sizes.agg(F.sum("size")).first()[0] or 1) / group_bytes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_groups, parallelism), math.ceil(n_groups / GROUPS_PER_TASK))

    def pack_group(group_key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_offsets = encoder.encode(
            group["text"].cast(pa.large_binary()).to_pylist()
        )
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype("<u4")
        doc_tokens = np.diff(doc_offsets) + 1
        doc_index, start, length, window, offset = _assign_pieces_to_windows(
            doc_tokens, capacity, max_padding
        )
        return pa.table(
            {
                "doc_id": group["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "ids": binary_array(token_ids, 4 * offsets(length)),
                "doc_tokens": doc_tokens[doc_index],
                "sequence_id": window * n_groups + group_key[1].as_py(),
                "offset": offset,
            }
        )

    return (
        salt_skewed_groups(docs, row_hash, sizes, group_bytes, "serial")
        .withColumn("group", pmod(xxhash64("doc_id", "text", "serial"), lit(n_groups)))
        .drop("serial")
        .withColumn("task", (col("group") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "group")
        .applyInArrow(
            pack_group,
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}",
        )
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, ids)`` rows.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    token_ids = aggregate(ordered_ids, lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), token_ids.alias("ids")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = substring(
        lit(pad_id.to_bytes(4, "little") * capacity), lit(1), 4 * pad_length
    )
    return sequences.withColumn("ids", concat("ids", padding))


def difference(sizes: list[int], count: int) -> list[tuple[int, list[int]]]:
    """Partition items into ``count`` balanced windows, returned as ``(size, items)``, largest first.

    Each item starts as its own partial partition. The two partitions with the largest spread are
    repeatedly merged, pairing the largest windows of one with the smallest of the other, until one
    partition remains. Empty windows are not stored.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, windows), (_, _, other_windows) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        n_empty = count - len(windows)
        for i, (size, items) in enumerate(other_windows[n_empty:], 1):
            windows[-i] = (windows[-i][0] + size, windows[-i][1] + items)
        windows += other_windows[:n_empty]
        windows.sort(reverse=True)
        min_size = windows[-1][0] if len(windows) == count else 0
        heapq.heappush(heap, (min_size - windows[0][0], tiebreaker, windows))
    return heap[0][2] if heap else []


def pack_into_windows(
    sizes: list[int], capacity: int, most: float
) -> list[list[int]] | None:
    """Return the item indices in each window, adding windows until none exceeds ``capacity``.

    Returns None if no packing is found using up to ``most`` windows.
    """
    n_windows = math.ceil(sum(sizes) / capacity)
    while n_windows <= most:
        windows = difference(sizes, n_windows)
        overflow = sum(max(size - capacity, 0) for size, _ in windows)
        if not overflow:
            return [items for _, items in windows]
        n_windows += math.ceil(overflow / capacity)
    return None


def _assign_pieces_to_windows(
    doc_tokens: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, ...]:
    """Return the document index, start, length, window and offset of each piece, in token order."""
    n_full, remainder = np.divmod(doc_tokens, capacity)
    max_windows = (
        math.ceil(doc_tokens.sum() / capacity / (1 - max_padding)) - n_full.sum()
    )
    max_length, windows = 2 * capacity, None
    while windows is None:
        max_length //= 2
        piece_counts = n_full + -(-remainder // max_length)
        doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        remainder_index = piece_index - n_full[doc_index]
        start = (
            np.minimum(piece_index, n_full[doc_index]) * capacity
            + np.maximum(remainder_index, 0) * max_length
        )
        length = np.where(
            remainder_index < 0,
            capacity,
            np.minimum(doc_tokens[doc_index] - start, max_length),
        )
        remainder_pieces = np.flatnonzero(remainder_index >= 0)
        windows = pack_into_windows(
            length[remainder_pieces].tolist(), capacity, max_windows
        )

    window = np.zeros_like(doc_index)
    offset = np.zeros_like(doc_index)
    window[remainder_index < 0] = len(windows) + np.arange(n_full.sum())
    for window_index, items in enumerate(windows):
        pieces = remainder_pieces[sorted(items)]
        window[pieces], offset[pieces] = window_index, offsets(length[pieces])[:-1]
    return doc_index, start, length, window, offset
