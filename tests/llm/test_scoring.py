"""Tests for the unigram and context-tree language models against reference implementations."""

import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)
from wardbook.llm import queries, unit_tables
from wardbook.llm.scoring import score_texts


@pytest.fixture
def little_is_broadcast(monkeypatch):
    monkeypatch.setattr(unit_tables, "MOST_BROADCAST_UNITS", 20)


def test_unigram_scores_and_held_out_bits_per_byte(
    spark, data_dir, little_is_broadcast
):
    texts = [
        *EDGE_CASE_TEXTS,
        "One ONE É é",
        *(generate_text(seed, 200) for seed in range(20)),
    ]
    held_out_ids = [
        n for n in range(len(texts)) if zlib.crc32(str(n).encode()) % 5 == 1
    ]
    in_domain_id, out_of_domain_id = held_out_ids[-2:]
    texts[out_of_domain_id] = "Quite another language, by the look of it."

    columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "held_out",
        "bits_per_byte",
    )
    scores = collect_by_doc_id(
        queries.language_model_scores(spark, data_dir(texts)), *columns
    )
    expected = brute_force.unigram_scores(
        dict(enumerate(texts)), scores.keys() - held_out_ids
    )
    for doc_id, expected_row in expected.items():
        assert scores[doc_id][:5] == pytest.approx(
            (*expected_row, doc_id in held_out_ids), rel=1e-10
        )
    assert scores[in_domain_id][-1] < 3 < 6 < scores[out_of_domain_id][-1]


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_context_tree_weighting_reference(
    spark, little_is_broadcast, depth
):
    texts = [
        *(generate_text(seed, 40, vocabulary=30) for seed in range(4)),
        "ab" * 40,
        None,
        "ab😀 gh",
    ]
    scores = collect_by_doc_id(
        score_texts(create_documents_df(spark, texts), col("doc_id") % 3 == 0, depth),
        "score",
    )
    tree = brute_force.ContextTree(
        [text for n, text in enumerate(texts) if n % 3], depth
    )
    assert [scores[n][0] for n in range(7)] == pytest.approx(
        [*map(tree.score, texts)], rel=1e-9
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores = score_texts(create_documents_df(spark, ["abc"]), lit(True)).first()
    assert (scores.n_known, scores.bits_per_byte) == (0, pytest.approx(8))


def test_hashed_long_words_fit_broadcast_limit_and_stay_distinct():
    words = [b"x" * 65, b"short", b"x" * 64, b"x" * 65, b"x" * 64 + b"y", b"x" * 10_000]
    units = unit_tables.hash_long_words(pa.array(words)).to_pylist()
    assert max(map(len, units)) <= unit_tables.MAX_BROADCAST_UNIT_LENGTH
    assert [*map(units.index, units)] == [*map(words.index, words)]
