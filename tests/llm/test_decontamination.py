"""Tests for the containment search, checked against a brute-force all-pairs comparison."""

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import to_tuples
from wardbook.llm import queries
from wardbook.llm.decontamination import find_overlaps


@pytest.mark.parametrize(("percent", "block_bytes"), [(80, 10**6), (50, 2500)])
def test_overlaps_match_brute_force(spark, percent, block_bytes):
    items = [
        generate_text(f"item {n_words}", n_words)
        for n_words in (2, 4, 5, 6, 14, 20, 21, 37, 60, 150, 400)
    ]
    excerpts = [
        replace_random_words(item, n_edits, n_edits)
        for item in items
        for n_edits in range(3)
    ]
    excerpts += [
        item[: len(item) * tenths // 10] for item in items for tenths in (5, 6, 8, 9)
    ]
    texts = [
        f"{generate_text(n, 300)} {excerpt} {generate_text(-n, 9)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += EDGE_CASE_TEXTS
    items += [None, "?!", items[4]]
    benchmark_df = create_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    )

    overlaps_df = find_overlaps(
        create_documents_df(spark, texts), benchmark_df, percent / 100, 5, block_bytes
    )
    expected = brute_force.compute_overlaps(
        dict(enumerate(texts)), dict(enumerate(items)), percent
    )
    assert sorted(to_tuples(overlaps_df)) == sorted(
        (*pair, containment) for pair, containment in expected.items()
    )


def test_finds_short_item_in_long_text_ignoring_case_and_punctuation(spark, data_dir):
    words = generate_text("item", 14).split()
    reformatted_item = "!! ".join(words).upper()
    texts = [
        f"{EDGE_CASE_TEXTS[-1]} {reformatted_item}",
        " ".join(words[2:]),
        " ".join(words[3:]),
    ]
    result = queries.benchmark_contamination(
        spark, data_dir(texts, ["other", " ".join(words)])
    )
    assert collect_by_doc_id(result, "contaminated", "containment", "item_ids") == {
        0: (True, 1.0, [1]),
        1: (True, 0.8, [1]),
        2: (False, 0.0, []),
    }
