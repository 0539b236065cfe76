"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from n-gram counts.

A byte is encoded as eight binary decisions. Each decision has a tree of contexts, the preceding 0
to ``depth`` bytes. A node assigns its bits the Krichevsky-Trofimov probability ``Pe`` and averages
that with its children: ``Pw = (Pe + product of the children's Pw) / 2``. Neither depends on the
order of the bits, so the model is fully determined by the corpus's n-gram counts. An n-gram is a
byte and its context packed into one integer, with the byte in the most significant position,
followed by the most recent context byte.

The subtrees under the two most recent bytes are independent and are computed separately. Their size
is bounded by the alphabet, regardless of corpus size. The levels above have at most 65,535 nodes.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

from wardbook.llm.batches import sliding_uint64_view, offsets
from wardbook.llm.tables import materialize
from wardbook.llm.unit_tables import UnitExtractor

# This byte never occurs in valid UTF-8. It terminates each text and pads its initial context.
BOUNDARY = b"\xff"
_ROOT_DEPTH = 2


class _Nodes(NamedTuple):
    """The nodes of one level. A key is ``context << 8 | decision``; ``log_p`` is a natural log."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_p: np.ndarray


class _Level(NamedTuple):
    """A level's nodes, the mixture weight of each node's estimate, and each child's node index."""

    nodes: _Nodes
    own_weight: np.ndarray
    node_of: np.ndarray

    def mix(
        self, parent_mixture: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the accumulated probability of a 1 bit and the weight left for deeper contexts."""
        p_one, weight = parent_mixture
        estimate = (self.nodes.ones + 0.5) / (self.nodes.zeros + self.nodes.ones + 1)
        return p_one + weight * self.own_weight * estimate, weight * (
            1 - self.own_weight
        )


def byte_ngrams(depth: int) -> UnitExtractor:
    """Return an extractor of each byte and end-of-text marker with its ``depth`` context bytes."""
    if not _ROOT_DEPTH <= depth <= 5:
        raise ValueError("the depth must be 2 to 5 bytes")
    return UnitExtractor("long", partial(_extract_ngrams, depth))


def with_log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Add ``value`` to the n-gram counts: the log10 probability of the byte given its context."""
    root = shiftright("unit", 8 * (depth - _ROOT_DEPTH)).bitwiseAND(0xFFFF)
    subtrees = counts.withColumn("root", root).groupBy("root")

    def compute_root_nodes(ngrams: pa.Table) -> pa.Table:
        return pa.table(_build_subtree(ngrams, depth)[1][-1].nodes._asdict())

    root_totals = (
        subtrees.applyInArrow(
            compute_root_nodes, "keys long, zeros double, ones double, log_p double"
        )
        .groupBy(col("keys").bitwiseAND(0xFF00FF))
        .sum("zeros", "ones", "log_p")
    )
    order1 = _build_parent_level(
        _Nodes(*(column.to_numpy() for column in root_totals.toArrow()))
    )
    order0 = _build_parent_level(order1.nodes)
    order1_mixture = order1.mix(
        tuple(part[order0.node_of] for part in order0.mix((0.0, 1.0)))
    )
    order1_keys = order1.nodes.keys

    def predict(ngrams: pa.Table) -> pa.Table:
        bits, levels = _build_subtree(ngrams, depth)
        parent_indices = np.searchsorted(
            order1_keys, _parent_keys(levels[-1].nodes.keys)
        )
        mixture = tuple(part[parent_indices] for part in order1_mixture)
        for level in reversed(levels):
            mixture = tuple(part[level.node_of] for part in level.mix(mixture))
        log_p = (
            np.log10(np.where(bits, mixture[0], 1 - mixture[0]))
            .reshape(-1, 8)
            .sum(axis=1)
        )
        return ngrams.drop_columns("root").append_column("value", [log_p])

    schema = "unit long, seen long, trained long, value double"
    return materialize(subtrees.applyInArrow(predict, schema))


def _extract_ngrams(depth: int, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    data = b"".join(BOUNDARY * depth + text + BOUNDARY for text in texts)
    ngrams = sliding_uint64_view(data + bytes(7)) & np.uint64(256 ** (depth + 1) - 1)
    text_offsets = offsets([len(text) + 1 for text in texts])
    cross_text_indices = (text_offsets[1:] + depth * np.arange(len(texts)))[
        :, None
    ] + np.arange(depth)
    return (
        pa.array(np.delete(ngrams, cross_text_indices.ravel()).view(np.int64)),
        text_offsets,
    )


def _build_subtree(ngrams: pa.Table, depth: int) -> tuple[np.ndarray, list[_Level]]:
    """Return the eight bits of each n-gram's byte and the subtree's levels from leaves to root."""
    packed = ngrams["unit"].to_numpy()[:, None]
    train_counts = ngrams["trained"].to_numpy()[:, None]
    byte, context = np.divmod(packed, 256**depth)
    shifts = np.arange(7, -1, -1)
    bits = byte >> shifts & 1
    decisions = (byte + 256) >> shifts + 1
    keys = (context << 8 | decisions).ravel()
    ones = (train_counts * bits).ravel()
    levels = [_build_level(keys, (train_counts * (1 - bits)).ravel(), ones, None)]
    for _ in range(depth - _ROOT_DEPTH):
        levels.append(_build_parent_level(levels[-1].nodes))
    return bits.ravel(), levels


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    return keys >> 16 << 8 | keys & 0xFF


def _build_parent_level(children: _Nodes) -> _Level:
    return _build_level(
        _parent_keys(children.keys), children.zeros, children.ones, children.log_p
    )


def _build_level(
    keys: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    child_log_p: np.ndarray | None,
) -> _Level:
    """Aggregate items into nodes by key. ``child_log_p`` is None for the leaf level."""
    keys, node_indices = np.unique(keys, return_inverse=True)
    zeros = np.bincount(node_indices, zeros)
    ones = np.bincount(node_indices, ones)
    log_pe = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    log_pe -= math.log(math.pi)
    if child_log_p is None:
        return _Level(
            _Nodes(keys, zeros, ones, log_pe), np.ones(len(keys)), node_indices
        )
    log_sum = np.logaddexp(log_pe, np.bincount(node_indices, child_log_p))
    return _Level(
        _Nodes(keys, zeros, ones, log_sum - math.log(2)),
        np.exp(log_pe - log_sum),
        node_indices,
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values.tolist()), float)[inverse]
