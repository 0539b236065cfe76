"""End-to-end tests for the corpus pipeline on synthetic documents. The credential is fake."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from wardbook.llm.queries import TOKENIZER_FILE
from wardbook.llm.tables import DOCUMENT_COLUMNS


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, data_dir):
    benchmark_item = generate_text("item", 20)
    clean_texts = [generate_text(n, 100) for n in range(6)]
    texts = [
        *(f"{text}\nBack to the top" for text in clean_texts),
        "too short",
        replace_random_words(clean_texts[0], 0, 1),
        f"{generate_text(8, 100)} {benchmark_item}",
        f"{generate_text(9, 30)} password = 'madeup'",
        EDGE_CASE_TEXTS[-1],
    ]
    pieces_df = corpus_pipeline.run(spark, data_dir(texts, [benchmark_item])).select(
        "doc_id", "start", "ids"
    )
    token_ids_by_doc = {}
    for doc_id, _, ids in to_sorted_tuples(pieces_df):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == {
        **dict(enumerate(clean_texts)),
        9: f"{generate_text(9, 30)} [ASSIGN]'",
        10: EDGE_CASE_TEXTS[-1],
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 1, 1, 2]),
        ("near_duplicates", [None, 1, 3, 4]),
        ("decontamination", [None, 1, 1, 2, 3, 4]),
        ("secret_scan", [None, 1, 1, 2, 3, 4]),
        ("packing", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    sf_dir = data_dir([])
    docs = create_documents_df(
        spark, [generate_text(0, 30)] * 4 + [None, ""], [None, 1, 1, 2, 3, 4]
    )
    result = stage(spark, with_conflicting_columns(docs), sf_dir).toArrow()
    assert [row[0] for row in to_sorted_tuples(result)] == kept
    assert name == "packing" or result.column_names == DOCUMENT_COLUMNS
    assert stage(spark, docs.limit(0), sf_dir).isEmpty()
