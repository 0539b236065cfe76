"""Batched byte-level BPE encoding with a per-task cache, so repeated words are encoded once.

A byte-level tokenizer pre-tokenizes text with a fixed regex and encodes each piece independently.
This module splits only where that regex is guaranteed to split too, so the token ids are identical
to the tokenizer's.
"""

import json
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardbook.llm.batches import binary_array, offsets, concat_ranges

REMEMBERED_BYTES = 48 * 2**20
_WORDS_PER_CALL = 1000

# In UTF-8, every whitespace character begins with one of these bytes.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class ByteLevelEncoder:
    """Encoder equivalent to the tokenizer in a ``tokenizers`` file, without adding special tokens.

    The file is read on construction, and its contents are serialized with the encoder.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            config.get("normalizer")
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._edges = np.zeros(1, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data = b"".join(texts)
        text_offsets = offsets([len(text) for text in texts])
        split_points = self._cuts(data, text_offsets)
        words = binary_array(data, split_points).dictionary_encode()

        cache_idx = np.full(len(words.dictionary), -1)
        dict_idx = pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        new_words = words.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        new_ids, new_ends = self._encode_words(new_words)
        ids = np.concatenate([self._ids, new_ids])
        id_offsets = np.concatenate([self._edges, len(self._ids) + new_ends])
        if (
            ids.nbytes + id_offsets.nbytes + self._words.nbytes + new_words.nbytes
            <= REMEMBERED_BYTES
        ):
            self._words, self._ids, self._edges = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                id_offsets,
            )

        word_idx = words.indices.to_numpy()
        starts = id_offsets[cache_idx][word_idx]
        lengths = (id_offsets[cache_idx + 1] - id_offsets[cache_idx])[word_idx]
        return (
            ids[concat_ranges(starts, lengths)],
            offsets(lengths)[np.searchsorted(split_points, text_offsets)],
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets at which it is safe to split.

        Splits fall before a space or around a newline that is followed by non-whitespace, and
        before a period or comma that follows an ASCII letter.
        """
        codes = np.frombuffer(data, np.uint8)
        non_whitespace = ~_build_byte_mask(_WHITESPACE_LEAD_BYTES)
        is_split = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(codes[:-1] == ord(" "))
        is_split[spaces] = non_whitespace[codes[spaces + 1]]
        newlines = np.flatnonzero(codes[:-1] == ord("\n"))
        newlines = newlines[non_whitespace[codes[newlines + 1]]]
        is_split[newlines] = is_split[newlines + 1] = True
        # The lookahead from a text's last byte reads the next text, so it cannot justify a split.
        is_split[np.maximum(text_offsets - 1, 0)] = False
        punctuation = (
            np.flatnonzero((codes[1:] == ord(".")) | (codes[1:] == ord(","))) + 1
        )
        is_split[punctuation] |= _build_byte_mask(string.ascii_letters.encode())[
            codes[punctuation - 1]
        ]
        for start, end in zip(text_offsets.tolist(), text_offsets[1:].tolist()):
            if any(data.find(token, start, end) >= 0 for token in self._added):
                is_split[start:end] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' concatenated token ids and each word's end offset into them.

        The offsets follow from byte lengths, since a word's tokens cover exactly its bytes.
        """
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            options = {"is_pretokenized": True, "add_special_tokens": False}
            ids.append(
                np.uint32(self._tokenizer.encode_batch_fast([batch], **options)[0].ids)
            )
        ids = np.concatenate([np.zeros(0, np.uint32), *ids])
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, "right"
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, by id. The vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes
