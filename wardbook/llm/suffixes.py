"""Bundle, serialize and radix-sort fixed-length suffix prefixes within a task.

A *window* is a suffix truncated to a fixed length. Its *anchor* is its minimizer: the substring of
about a third of its length with the smallest hash, so equal windows have equal anchors. Adjacent
windows usually share an anchor and are shuffled as one *bundle*, which stores their overlapping
bytes once.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from wardbook.llm.batches import (
    sliding_uint64_view,
    mix64,
    offsets,
    concat_ranges,
    run_lengths,
    run_starts,
)

DIGIT_BYTES = 5

# ``start`` and ``first`` are the offsets of a bundle's first window in its document and its row.
_BUNDLE_HEADER_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("first", "u1"), ("count", "u1")]
)


class Bundles(NamedTuple):
    """A batch of bundles, each with a header and a row of text centred on its anchor."""

    heads: np.ndarray
    rows: np.ndarray

    def take(self, indices: np.ndarray) -> "Bundles":
        """Return the bundles selected by ``indices``."""
        return Bundles(self.heads[indices], self.rows[indices])

    @staticmethod
    def concatenate(batches: Iterable["Bundles"]) -> "Bundles":
        """Concatenate several batches of bundles into one."""
        return Bundles(*map(np.concatenate, zip(*batches)))


class ByteWindows:
    """Bundling, serialization and duplicate detection for windows of ``length`` bytes."""

    def __init__(self, length: int):
        if not 24 <= length <= 255:
            raise ValueError("windows must be 24 to 255 bytes long")
        self.length = length
        self._anchor_bytes = length // 24 * 8
        self._margin = length - self._anchor_bytes
        self._row_bytes = length + self._margin

    @property
    def per_bundle(self) -> float:
        """The expected number of windows in a bundle."""
        return self._margin / 2 + 1

    def bundle(self, segments: list[tuple[int, int, bytes]]) -> Bundles:
        """Bundle all windows of ``(doc_id, start, bytes)`` segments. No window spans segments."""
        doc_ids, starts, texts = zip(*segments)
        margin = self._margin
        data = np.frombuffer(b"".join([bytes(margin), *texts, bytes(margin)]), np.uint8)
        sizes = np.array([len(text) for text in texts])
        segment_offsets = offsets(sizes)[:-1] + margin
        counts = sizes - self.length + 1
        positions = concat_ranges(segment_offsets, counts)
        anchors = self._anchors(data)[positions]
        bundle_starts = run_starts(anchors)
        first_pos = positions[bundle_starts]
        row_start = anchors[bundle_starts] - margin
        segment_idx = np.searchsorted(segment_offsets, first_pos, "right") - 1

        headers = np.empty(len(bundle_starts), _BUNDLE_HEADER_DTYPE)
        headers["doc_id"] = np.array(doc_ids)[segment_idx]
        headers["start"] = first_pos + (starts - segment_offsets)[segment_idx]
        headers["first"], headers["count"] = first_pos - row_start, run_lengths(
            bundle_starts, len(positions)
        )
        return Bundles(headers, sliding_window_view(data, self._row_bytes)[row_start])

    def anchor_hashes(self, bundles: Bundles) -> np.ndarray:
        """Hash each bundle's anchor. This is the most significant radix digit of its windows."""
        anchors = np.ascontiguousarray(
            bundles.rows[:, self._margin : self.length]
        ).view("<u8")
        hashes = np.zeros(len(anchors), np.uint64)
        for word in anchors.T:
            hashes = mix64(hashes ^ word)
        return hashes

    def pack(self, bundles: Bundles) -> bytes:
        """Serialize and compress the bundles, omitting bytes that none of their windows cover."""
        byte_planes = (
            bundles.heads.view(np.uint8).reshape(-1, _BUNDLE_HEADER_DTYPE.itemsize).T
        )
        compressor = zstandard.ZstdCompressor(level=1).compressobj()
        blocks = [
            compressor.compress(part.tobytes())
            + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for part in (byte_planes, bundles.rows[self._used(bundles.heads)])
        ]
        return b"".join([*blocks, compressor.flush()])

    def unpack(self, payload: bytes, count: int) -> Bundles:
        """Deserialize ``count`` bundles from a payload produced by :meth:`pack`."""
        data = np.frombuffer(
            zstandard.decompress(payload, count * 2 * self._row_bytes), np.uint8
        )
        byte_planes, text = np.split(data, [count * _BUNDLE_HEADER_DTYPE.itemsize])
        headers = (
            byte_planes.reshape(-1, count).T.copy().view(_BUNDLE_HEADER_DTYPE)[:, 0]
        )
        rows = np.zeros((count, self._row_bytes), np.uint8)
        rows[self._used(headers)] = text
        return Bundles(headers, rows)

    def contents(self, bundles: Bundles) -> np.ndarray:
        """Return the bytes of every window, one window per row."""
        return sliding_window_view(bundles.rows.ravel(), self.length)[
            self._places(bundles)
        ]

    def repeats(self, bundles: Bundles) -> np.ndarray:
        """Return a mask of the windows that also occur in a document with a smaller id."""
        doc_ids = bundles.heads["doc_id"]
        counts = bundles.heads["count"]
        is_duplicate = np.zeros(counts.sum(dtype=np.int64), bool)

        # The first pass sorts whole bundles, since all windows in a bundle share their first digit.
        anchors = self.anchor_hashes(bundles) >> (64 - 8 * DIGIT_BYTES)
        candidates, groups = _radix_sort_groups(
            doc_ids, np.zeros(len(doc_ids), np.uint64), [anchors.take]
        )
        window_ids = concat_ranges(offsets(counts)[candidates], counts[candidates])
        bundles = bundles.take(candidates)
        counts = counts[candidates]

        doc_ids = np.repeat(doc_ids[candidates], counts)
        windows, groups = _radix_sort_groups(
            doc_ids, np.repeat(groups, counts), self._digits(bundles)
        )
        group_starts = run_starts(groups)
        doc_ids = doc_ids[windows]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, group_starts),
            run_lengths(group_starts, len(groups)),
        )
        is_duplicate[window_ids[windows[doc_ids > min_doc_ids]]] = True
        return is_duplicate

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor offset for the window at each offset. Ties go to the leftmost."""
        chunks = sliding_uint64_view(data)
        count = len(data) - self._anchor_bytes + 1
        min_keys = np.zeros(count, np.uint64)
        for offset in range(0, self._anchor_bytes, 8):
            min_keys += chunks[offset : offset + count]
            min_keys *= np.uint64(0xD6E8FEB86659FD93)
        min_keys &= np.uint64(0xFFFFFFFF00000000)
        min_keys |= np.arange(count, dtype=np.uint64)
        width = 1
        while step := min(width, self._margin + 1 - width):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        return min_keys.astype(np.int32)

    def _used(self, headers: np.ndarray) -> np.ndarray:
        prefix_masks = np.tri(self._row_bytes + 1, self._row_bytes, -1, bool)
        first = headers["first"].astype(np.intp)
        return (
            prefix_masks[first + headers["count"] + self.length - 1]
            ^ prefix_masks[first]
        )

    def _places(self, bundles: Bundles) -> np.ndarray:
        row_starts = np.arange(len(bundles.heads)) * self._row_bytes
        return concat_ranges(
            row_starts + bundles.heads["first"], bundles.heads["count"]
        )

    def _digits(self, bundles: Bundles) -> Iterator[Callable[[np.ndarray], np.ndarray]]:
        """Yield radix digit extractors: the window's anchor position, then its bytes in chunks."""
        positions = self._places(bundles)
        chunks = sliding_uint64_view(np.append(bundles.rows, np.zeros(8, np.uint8)))

        def extract_digit(depth: int, windows: np.ndarray) -> np.ndarray:
            return chunks[positions[windows] + depth].byteswap() >> (
                64 - 8 * DIGIT_BYTES
            )

        yield lambda windows: (positions[windows] % self._row_bytes).view(np.uint64)
        for depth in range(0, self.length, DIGIT_BYTES):
            yield partial(extract_digit, min(depth, self.length - DIGIT_BYTES))


def _radix_sort_groups(
    doc_ids: np.ndarray,
    groups: np.ndarray,
    digit_fns: Iterable[Callable[[np.ndarray], np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort items within their ascending ``groups``, most significant digit first.

    A group is pruned as soon as all its items belong to one document. Returns the sorted indices
    of the remaining items and their group ids. Items in the same group match on every digit.
    """
    indices = np.arange(len(doc_ids))
    for digit_fn in digit_fns:
        keys = groups << 8 * DIGIT_BYTES | digit_fn(indices)
        order = np.argsort(keys, kind="stable")
        indices = indices[order]
        keys = keys[order]
        doc_ids = doc_ids[order]
        same_group = keys[1:] == keys[:-1]
        groups = np.zeros(len(keys), np.intp)
        np.cumsum(~same_group, out=groups[1:])
        is_multi_doc = np.zeros(len(keys), bool)
        is_multi_doc[groups[1:][same_group & (doc_ids[1:] != doc_ids[:-1])]] = True
        keep = np.flatnonzero(is_multi_doc[groups])
        indices = indices[keep]
        groups = groups[keep].view(np.uint64)
        doc_ids = doc_ids[keep]
    return indices, groups
