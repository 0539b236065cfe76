"""Tests for suffix-sort substring deduplication against a brute-force sliding-window reference."""

import pytest
from pyspark.sql.functions import sha2, size

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from wardbook.llm import queries, repeats

PASSAGE = "".join(chr(65 + n * n % 53) for n in range(50))


def test_repeat_removal_matches_brute_force(spark, data_dir):
    chunk_boundary_bytes = EDGE_CASE_TEXTS[-1].encode()[repeats.CHUNK_BYTES - 30 :][:60]
    texts = [
        *EDGE_CASE_TEXTS,
        chunk_boundary_bytes.decode(errors="ignore"),
        *(PASSAGE[:25], PASSAGE[25:], PASSAGE * 2, PASSAGE[:49], PASSAGE),
        f"1{PASSAGE}2{PASSAGE}{PASSAGE}3",
        *(replace_random_words(generate_text(0, 200), seed, 8) for seed in range(6)),
        *(
            generate_text(seed, 4000, vocabulary=2).replace(" ", "__")
            for seed in range(3)
        ),
        *("a" * 300, "a" * 49, "ba" * 99 + "a" * 50),
    ]
    result_df = queries.repeated_passages(spark, data_dir(texts))
    assert collect_by_doc_id(
        result_df, *result_df.columns[1:]
    ) == brute_force.remove_repeated_substrings(dict(enumerate(texts)))


@pytest.mark.parametrize("length", [31, 50])
def test_skewed_passages_and_anchors_use_partitioned_sort(spark, monkeypatch, length):
    calls, original_fn = [], repeats._later_windows
    monkeypatch.setattr(
        repeats, "_later_windows", lambda rows: calls.append(1) or original_fn(rows)
    )
    texts = [
        f"{generate_text(n, 6)} {PASSAGE * 2} {generate_text(-n, 6)}"
        for n in range(150)
    ]
    texts += ["=" * 400, "=" * 300, "=" * 20 + "-" * 200]
    doc_ids = [(n * 37) % len(texts) - 9 for n in range(len(texts))]
    result_df = repeats.remove_repeats(
        create_documents_df(spark, texts, doc_ids), length, bucket_bundles=100
    )
    expected = brute_force.remove_repeated_substrings(dict(zip(doc_ids, texts)), length)
    digests = collect_by_doc_id(result_df, size("removed"), sha2("kept_bytes", 256))
    assert digests == {doc_id: row[2:] for doc_id, row in expected.items()}
    assert calls


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    result_df = repeats.remove_repeats(
        create_documents_df(spark, [f"{PASSAGE}é", f"<{PASSAGE}è>"])
    )
    assert collect_by_doc_id(result_df, "removed", "kept_bytes", "text")[1] == (
        [{"start": 1, "end": 52}],
        b"<\xa8>",
        "<\ufffd>",
    )
