"""Words and shingles of a batch of texts inside a task, as NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks work through their texts in portions of about this size, which bounds their memory.
CHUNK_BYTES = 2 * 2**20

_SPACE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_SHORT_WORD_BYTES = 32


def build_translation_table(separators: Iterable[int]) -> bytes:
    """A byte table that lower-cases A to Z and turns the separators into spaces."""
    blank = set(separators)
    return bytes(_SPACE if byte in blank else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = build_translation_table(range(0x09, 0x0E))
ALPHANUMERIC_TRANSLATION = build_translation_table(
    byte for byte in range(0x80) if not chr(byte).isalnum()
)


def iter_text_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Consecutive rows and their whole texts as UTF-8, with null as the empty text."""
    texts = texts.cast(pa.large_binary())
    for rows in split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit):
        yield rows, [text or b"" for text in texts[rows].to_pylist()]


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Runs of consecutive items that exceed ``limit`` by no more than their last item."""
    edges = [*run_starts((np.cumsum(sizes) - sizes) // limit).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in zip(edges, edges[1:])]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    """The lengths of the runs that begin at ``starts``."""
    return np.diff(starts, append=end)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item begins when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    places = offsets(lengths)
    return np.repeat(starts - places[:-1], lengths) + np.arange(places[-1])


def segment_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of the values from each edge to the next."""
    sums = np.add.reduceat(np.append(values, 0), edges[:-1])
    return np.where(edges[:-1] < edges[1:], sums, 0)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    return values[run_starts(values)]


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """A view that reads the eight bytes from each place as one little-endian number."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    values ^= values >> 29
    return values


def binary_array(data: np.ndarray | bytes, edges: np.ndarray) -> pa.Array:
    """The bytes from each edge to the next, without a copy."""
    buffers = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)


class TokenizedBatch:
    """The words of several texts; those of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    def __init__(self, texts: list[bytes], table: bytes):
        self._data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(table), np.uint8
        )
        solid = self._data != _SPACE
        edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
        self._starts = edges[::2].copy()
        self._lengths = edges[1::2] - edges[::2]
        self.first = np.searchsorted(
            self._starts, offsets([len(text) + 1 for text in texts])
        )

    def strings(self) -> pa.Array:
        """The words themselves."""
        return binary_array(
            self._data.tobytes().replace(b" ", b""), offsets(self._lengths)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken in eight bytes at a time."""
        hashes = mix64(
            mix64(self._chunk(slice(None), 0)) + self._lengths.view(np.uint64)
        )
        longer = np.flatnonzero(self._lengths > 8)
        for done in range(8, _MAX_SHORT_WORD_BYTES, 8):
            hashes[longer] = mix64(hashes[longer] ^ self._chunk(longer, done))
            longer = longer[self._lengths[longer] > done + 8]
        for word in longer:
            start = self._starts[word]
            hashes[word] = xxhash.xxh3_64_intdigest(
                self._data[start : start + self._lengths[word]]
            )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words, and where those of each text begin.

        A shorter text has its whole sequence of words as one shingle, and an empty one has none.
        """
        counts = np.diff(self.first)
        padded = np.insert(self.hashes(), np.repeat(self.first[1:], width - 1), 0)
        runs = np.zeros(len(padded) - width + 1, np.uint64)
        for place in reversed(range(width)):
            runs *= _HASH_MULTIPLIER
            runs += padded[place : place + len(runs)]
        begins = self.first[:-1] + (width - 1) * np.arange(len(counts))
        counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return mix64(runs[concat_ranges(begins, counts)]), offsets(counts)

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Each text's distinct shingles, ascending."""
        shingles, edges = self.shingles(width)
        return [distinct(own) for own in np.split(shingles, edges[1:-1])]

    def _chunk(self, words: np.ndarray | slice, done: int) -> np.ndarray:
        """Up to eight bytes of each of the words, after the first ``done``."""
        spare_bits = 8 * np.maximum(done + 8 - self._lengths[words], 0)
        return sliding_uint64_view(self._data)[
            self._starts[words] + done
        ] << spare_bits.view(np.uint64)
