"""Tests for every operator on empty tables, null IDs, duplicate rows and column name conflicts."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from wardbook.llm import pii
from wardbook.llm.decontamination import flag_contaminated
from wardbook.llm.licenses import scan_licenses
from wardbook.llm.near_duplicates import jaccard_components
from wardbook.llm.pii_examples import generate_synthetic_examples
from wardbook.llm.quality import apply_quality_rules
from wardbook.llm.queries import pack_for_training
from wardbook.llm.repeats import remove_repeats
from wardbook.llm.scoring import score_texts
from wardbook.llm.secret_scan import scan_secrets
from wardbook.llm.sharding import shard_by_bytes

# The credential and email address are fake.
TEXT = f"{generate_text(0, 26)} MIT License token=madeup jo@example.org"
IDS, TEXTS = zip((None, TEXT), (1, TEXT), (1, TEXT), (2, None), (2, TEXT), (3, None))


def create_benchmark_df(docs):
    return docs.filter("doc_id = 1").withColumnRenamed("doc_id", "item_id")


def expected_per_row(if_text, if_empty):
    return [(doc_id, if_text if text else if_empty) for doc_id, text in zip(IDS, TEXTS)]


# Operator name -> (function, SQL expression to evaluate on its output, expected rows).
OPERATORS = {
    "secrets": (scan_secrets, "size(spans)", expected_per_row(1, 0)),
    "quality": (apply_quality_rules, "kept", expected_per_row(True, False)),
    "licenses": (scan_licenses, "size(licenses)", expected_per_row(1, 0)),
    "repeats": (remove_repeats, "text", [(None, TEXT), (1, TEXT), (2, ""), (3, "")]),
    "contamination": (
        lambda docs: flag_contaminated(docs, create_benchmark_df(docs)),
        "contaminated",
        [(doc_id, doc_id != 3) for doc_id in IDS],
    ),
    "scoring": (
        lambda docs: score_texts(docs, col("doc_id") > 1),
        "n_known",
        expected_per_row(31, 1),
    ),
    "personal data": (
        lambda docs: pii.detect_pii(
            docs, pii.fit_model(generate_synthetic_examples(docs, 500))
        ),
        "size(spans)",
        expected_per_row(1, 0),
    ),
    "sharding": (shard_by_bytes, "size", expected_per_row(len(TEXT.encode()) + 1, 1)),
    "near duplicates": (
        jaccard_components,
        "component_id",
        [(None, None), (1, 1), (2, 1), (3, 3)],
    ),
    "packing": (pack_for_training, "length > 1", expected_per_row(True, False)),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Run all operators concurrently, since query planning dominates the runtime of small jobs."""

    def run_operator(name, ids, texts):
        operator, check_expr, _ = OPERATORS[name]
        result = operator(
            with_conflicting_columns(create_documents_df(spark, texts, ids))
        )
        return result.withColumn("figure", expr(check_expr)).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: [
                pool.submit(run_operator, name, *inputs)
                for inputs in ((IDS, TEXTS), ([], []))
            ]
            for name in OPERATORS
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_null_and_duplicate_ids(outcomes, name):
    result = outcomes[name][0].result()
    assert to_sorted_tuples(result.select(["doc_id", "figure"])) == OPERATORS[name][2]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_columns(outcomes, name):
    non_empty, empty = (future.result() for future in outcomes[name])
    assert (len(empty), empty.column_names) == (0, non_empty.column_names)


@pytest.mark.parametrize(
    ("name", "replaced"),
    [
        ("secrets", {"spans"}),
        ("quality", {"kept"}),
        ("licenses", set()),
        ("repeats", {"removed"}),
        ("contamination", set()),
        ("personal data", {"spans"}),
        ("sharding", {"size", "slot"}),
    ],
)
def test_overwrites_only_output_columns(outcomes, name, replaced):
    row = outcomes[name][0].result().to_pylist()[0]
    assert {
        column for column in CONFLICTING_COLUMN_NAMES.split() if row[column] != "mine"
    } == replaced
