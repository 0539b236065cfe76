"""Tests for license template matching. The copyright holders are fictional."""

import re
from itertools import product

import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, create_documents_df
from wardbook.llm import queries
from wardbook.llm.licenses import Automaton, scan_licenses

ISC_LICENSE_TEXT = """Copyright (c) 2031 Made-up Works Ltd.
 * Permission to use, copy, modify, and distribute this software for any purpose with or without
 * fee is hereby granted, provided that the above copyright notice and this permission notice
 * appear in all copies."""


def test_license_phrases_match_brute_force(spark, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc cc_by\nGNU General\tPublic License; apache",
        "license: MIT",
        "license mit licensed, émit license, mit\u00a0license, (MIT) LICENSE",
        "apache license " * 10_000,
    ]
    columns = "n_words", "n_base", "first_word", "last_word", "base_labels"
    expected = dict(enumerate(map(brute_force.license_phrases, texts)))
    assert (
        collect_by_doc_id(queries.license_labels(spark, data_dir(texts)), *columns)
        == expected
    )


def test_only_required_template_text_must_match(spark, data_dir):
    expected = {
        ISC_LICENSE_TEXT: ("isc", 1.0),
        ISC_LICENSE_TEXT.split("\n", 1)[1].replace(
            "and distribute", "and/or distribute"
        ): ("isc", 1.0),
        ISC_LICENSE_TEXT.replace("any purpose", "any lawful purpose"): ("", 0.0),
        ISC_LICENSE_TEXT.removesuffix("copies."): ("", 0.0),
        "Note: licensed under CC BY-NC 4.0": ("cc-by,cc-by-nc-4.0", 7 / 8),
    }
    result = collect_by_doc_id(
        queries.license_labels(spark, data_dir(list(expected))), "labels", "score"
    )
    assert result == dict(enumerate(expected.values()))


def test_automaton_matches_equivalent_regex(spark):
    texts = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("abc", repeat=length)
    ]
    docs = create_documents_df(spark, [" ".join(text) for text in texts])
    scanned_df = scan_licenses(
        docs, [("x", "[c] a [b [b]] <gap 0-2> {c|b a} <last 1-1>")]
    )

    def find_maximal_spans(text):
        spans = product(range(len(text) + 1), repeat=2)
        spans = [
            (s, e)
            for s, e in spans
            if re.fullmatch("c?a(bb?)?.{0,2}(c|ba).", text[s:e])
        ]
        return [
            span
            for span in spans
            if sum(s <= span[0] and span[1] <= e for s, e in spans) == 1
        ]

    actual = collect_by_doc_id(scanned_df, "licenses.start", "licenses.end")
    assert [list(zip(*actual[doc_id])) for doc_id in range(len(texts))] == [
        *map(find_maximal_spans, texts)
    ]


@pytest.mark.parametrize("markup", ["a [b", "a b]", "{a|b", "<any 1-2> a", "[a]", ""])
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton(markup, {})
