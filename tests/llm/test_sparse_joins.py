"""Tests that sparse joins avoid shuffling text when the attribute table is too large to broadcast."""

import pytest
from pyspark.sql.functions import col, size

from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import measure_shuffle, to_sorted_tuples
from wardbook.llm.near_duplicates import drop_near_duplicates
from wardbook.llm.quality import apply_quality_rules
from wardbook.llm.secret_scan import scan_secrets
from wardbook.llm.tables import join_document_attributes
from wardbook.operators import joins

UNIQUE_TEXTS = [generate_text(seed, 200) for seed in range(200)]
QUARTER_CORPUS_BYTES = sum(map(len, UNIQUE_TEXTS)) // 4


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "16b")
    settings("spark.sql.adaptive.enabled", False)


def test_texts_without_boilerplate_are_not_shuffled(spark):
    texts = [f"{text}\nmenu" for text in UNIQUE_TEXTS[:10]] + UNIQUE_TEXTS[10:]
    result_df = apply_quality_rules(create_documents_df(spark, texts))
    assert measure_shuffle(result_df, "dataSize") < QUARTER_CORPUS_BYTES
    expected = {doc_id: (text, doc_id < 10) for doc_id, text in enumerate(UNIQUE_TEXTS)}
    assert collect_by_doc_id(result_df, "text", "n_removed_lines") == expected


def test_selecting_only_kept_flag_does_not_shuffle_text(spark):
    result_df = apply_quality_rules(
        create_documents_df(spark, [f"{text}\nmenu" for text in UNIQUE_TEXTS])
    )
    assert (
        measure_shuffle(result_df.select("doc_id", "kept"), "dataSize")
        < QUARTER_CORPUS_BYTES
    )


def test_texts_without_secrets_are_not_shuffled(spark):
    # The secret is a fake test value.
    texts = [f"{text} token=made-up" for text in UNIQUE_TEXTS[:10]] + UNIQUE_TEXTS[10:]
    result_df = scan_secrets(create_documents_df(spark, texts))
    assert measure_shuffle(result_df, "dataSize") < QUARTER_CORPUS_BYTES
    assert collect_by_doc_id(result_df, size("spans")) == {
        doc_id: (doc_id < 10,) for doc_id in range(200)
    }


def test_texts_without_duplicates_are_not_shuffled(spark):
    result_df = drop_near_duplicates(
        create_documents_df(spark, UNIQUE_TEXTS + UNIQUE_TEXTS[:10])
    )
    assert measure_shuffle(result_df, "dataSize") < QUARTER_CORPUS_BYTES
    assert to_sorted_tuples(result_df.select("doc_id", "text")) == list(
        enumerate(UNIQUE_TEXTS)
    )


@pytest.mark.parametrize(("words", "shared"), [(1, False), (1000, False), (1000, True)])
def test_join_prefilter_preserves_all_rows_and_attributes(
    spark, monkeypatch, words, shared
):
    monkeypatch.setattr(joins, "MOST_FILTER_WORDS", words)
    doc_ids = [None, None, *sorted([*range(-100, 100), 0, 0, 1])]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [None] * len(doc_ids), doc_ids)
    )
    docs_df = docs_df.withColumn("doc_id", col("doc_id").cast("int"))
    text_by_id = {key: f"of {key}" for key in (None, *range(-99, 200, 3))}
    attributes_df = create_documents_df(
        spark, list(text_by_id.values()), list(text_by_id)
    ).select("doc_id", "text")
    result_df = join_document_attributes(
        docs_df, attributes_df, {"doc_id": col("doc_id")}, "own", shared
    )
    assert result_df.columns == [*docs_df.columns, "own"]
    assert to_sorted_tuples(result_df.select("doc_id", "own.text")) == [
        (n, text_by_id.get(n)) for n in doc_ids
    ]
