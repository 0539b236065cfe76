"""License detection by matching text against marked-up templates.

Each template is compiled into a word-level automaton. Text matches only if all required words
match exactly; optional sections may be absent and wildcard sections may contain any words.
The markup is described in :mod:`wardbook.llm.license_templates`.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wardbook.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedBatch,
    distinct,
    iter_text_chunks,
    concat_ranges,
)
from wardbook.llm.license_templates import TEMPLATES
from wardbook.llm.tables import expand_struct

_TEMPLATE_TOKEN_PATTERN = re.compile(
    r"[][{|}]|<\w+ (\d+)-(\d+)>|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
)

# Sentinels for wildcard and epsilon transitions, out-of-vocabulary words and document boundaries.
_ANY_WORD, _NO_WORD = -1, -2
_OTHER_WORD, _END_OF_TEXT = -3, -4

_RESULT_SCHEMA = """struct<n_words:long, license_share:double,
    licenses:array<struct<label:string, template:int, start:long, end:long>>>"""


class Automaton:
    """An acyclic NFA for one template. States are topologically ordered and the last one accepts.

    Word ids are assigned in ``vocabulary``, which is shared by all automata in a scan.
    """

    def __init__(self, markup: str, vocabulary: dict[bytes, int]):
        self._vocabulary = vocabulary
        self._edges: list[list[tuple[int, int]]] = [[]]
        self._sequence(_TEMPLATE_TOKEN_PATTERN.finditer(markup), 0, closers=("",))
        self._openers = self._first_words(0)
        if min(self._openers) < 0:
            raise ValueError(f"a template must begin with wording: {markup!r}")

    def matches(
        self, tokens: np.ndarray, positions_by_word: list[np.ndarray]
    ) -> np.ndarray:
        """Return ``(start, end)`` for each match that is not contained in another match.

        All partial matches advance together, one state at a time. Each is a start and a current
        position packed into one integer. ``positions_by_word`` maps word ids to token positions.
        """
        starts = np.concatenate(
            [positions_by_word[word_id] for word_id in self._openers]
        )
        pending = defaultdict(list, {0: [starts << 32 | starts]})
        accept_state = len(self._edges) - 1
        while pending and (state := min(pending)) != accept_state:
            partial_matches = distinct(np.concatenate(pending.pop(state)))
            next_tokens = tokens[partial_matches & 0xFFFFFFFF]
            for symbol, target in self._edges[state]:
                is_match = (
                    next_tokens != _END_OF_TEXT
                    if symbol == _ANY_WORD
                    else next_tokens == symbol
                )
                advanced = (
                    partial_matches
                    if symbol == _NO_WORD
                    else partial_matches[is_match] + 1
                )
                if len(advanced):
                    pending[target].append(advanced)
        accepted = np.concatenate([starts[:0], *pending[accept_state]])
        spans = np.stack(np.divmod(accepted, 2**32), axis=1)
        spans = spans[np.lexsort((-spans[:, 1], spans[:, 0]))]
        return spans[np.diff(np.maximum.accumulate(spans[:, 1]), prepend=0) > 0]

    def _sequence(
        self, markup_tokens: Iterator[re.Match], state: int, closers: tuple[str, ...]
    ) -> tuple[int, str]:
        """Compile markup up to a delimiter in ``closers``; return the end state and delimiter."""
        closer = ""
        for token in markup_tokens:
            if token[0] in ("]", "|", "}"):
                closer = token[0]
                break
            state = self._region(token, markup_tokens, state)
        if closer not in closers:
            raise ValueError("the brackets of a template do not match")
        return state, closer

    def _region(
        self, token: re.Match, markup_tokens: Iterator[re.Match], state: int
    ) -> int:
        if token[0] == "[":
            return self._new_state(
                _NO_WORD, state, self._sequence(markup_tokens, state, ("]",))[0]
            )
        if token[0] == "{":
            end_states, closer = [], "|"
            while closer == "|":
                end_state, closer = self._sequence(markup_tokens, state, ("|", "}"))
                end_states.append(end_state)
            return self._new_state(_NO_WORD, *end_states)
        if token[1]:
            wildcard_states = [state]
            for _ in range(int(token[2])):
                wildcard_states.append(self._new_state(_ANY_WORD, wildcard_states[-1]))
            return self._new_state(_NO_WORD, *wildcard_states[int(token[1]) :])
        word_id = self._vocabulary.setdefault(
            token[0].encode().lower(), len(self._vocabulary)
        )
        return self._new_state(word_id, state)

    def _new_state(self, symbol: int, *sources: int) -> int:
        for source in sources:
            self._edges[source].append((symbol, len(self._edges)))
        self._edges.append([])
        return len(self._edges) - 1

    def _first_words(self, state: int) -> set[int]:
        word_ids = set() if self._edges[state] else {_NO_WORD}
        for symbol, target in self._edges[state]:
            word_ids |= self._first_words(target) if symbol == _NO_WORD else {symbol}
        return word_ids


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Add ``n_words``, the matched ``licenses`` and ``license_share`` (fraction of words matched).

    Each match has its template's ``label`` and index, and zero-based ``start`` and ``end`` word
    offsets. Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are
    lowercased. Matches are sorted by start, then template.

    Rows are scanned independently, without truncation or a shuffle, so duplicate rows get identical
    results and empty input gives empty output. Null or empty text has no words and a share of 0.
    Existing columns with the same names are overwritten; all other columns are preserved.
    """
    vocabulary: dict[bytes, int] = {}
    automata = [Automaton(markup, vocabulary) for _, markup in templates]
    labels = [label for label, _ in templates]

    @arrow_udf(_RESULT_SCHEMA)
    def scan_texts(texts: pa.Array) -> pa.Array:
        vocab_words = pa.array(list(vocabulary), pa.binary())
        batches = (
            TokenizedBatch(chunk, ALPHANUMERIC_TRANSLATION)
            for _, chunk in iter_text_chunks(texts)
        )
        return pa.concat_arrays(
            [_scan_batch(batch, vocab_words, automata, labels) for batch in batches]
        )

    return expand_struct(docs, scan_texts("text"))


def _scan_batch(
    batch: TokenizedBatch,
    vocab_words: pa.Array,
    automata: list[Automaton],
    labels: list[str],
) -> pa.Array:
    word_ids = (
        pc.index_in(batch.strings(), vocab_words).fill_null(_OTHER_WORD).to_numpy()
    )
    tokens = np.insert(word_ids, batch.first[1:], _END_OF_TEXT)
    doc_offsets = batch.first + np.arange(len(batch.first))
    positions = np.flatnonzero(tokens >= 0)
    postings = np.sort(tokens[positions].astype(np.int64) << 32 | positions)
    split_points = np.searchsorted(postings, np.arange(1, len(vocab_words)) << 32)
    positions_by_word = np.split(postings & 0xFFFFFFFF, split_points)

    template_spans = [
        automaton.matches(tokens, positions_by_word) for automaton in automata
    ]
    template_ids = np.repeat(
        np.arange(len(template_spans), dtype=np.int32),
        [len(spans) for spans in template_spans],
    )
    start, end = np.concatenate(template_spans).T
    doc_start = doc_offsets[np.searchsorted(doc_offsets, start, "right") - 1]
    matches = pa.StructArray.from_arrays(
        [
            pa.array(labels).take(template_ids),
            template_ids,
            start - doc_start,
            end - doc_start,
        ],
        ["label", "template", "start", "end"],
    ).take(np.argsort(start, kind="stable"))

    n_words = np.diff(batch.first)
    n_matched_words = np.diff(
        np.searchsorted(distinct(concat_ranges(start, end - start)), doc_offsets)
    )
    matches_by_doc = pa.ListArray.from_arrays(
        np.searchsorted(np.sort(start), doc_offsets), matches
    )
    return pa.StructArray.from_arrays(
        [n_words, n_matched_words / np.maximum(n_words, 1), matches_by_doc],
        ["n_words", "license_share", "licenses"],
    )
