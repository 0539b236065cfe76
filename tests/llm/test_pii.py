"""Tests for PII detection. All addresses and numbers are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)
from tests.support import to_tuples
from wardbook.llm import pii, queries
from wardbook.llm.boosting import BoostedTrees
from wardbook.llm.pii_examples import generate_synthetic_examples
from wardbook.llm.spans import redact_spans
from wardbook.llm.tables import materialize


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_model(
        generate_synthetic_examples(
            create_documents_df(spark, [generate_text(n, 9) for n in range(50)])
        )
    )


def test_base_spans_match_brute_force(spark, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 a@b.c_d@e.f x@y a..b@-.- é@b.c q@r.s.",
        "1.2.3.4.5.6.7.8 256.1.1.1.1 0000000000000255.0.0.1 99999999999.1.1.1 1.2.3",
        "4111 1111-1111 1111, 4111111111111112, 4111111111111111 1, 000000000000, 00000000000",
        "+1 (555) 010-9999. +12345678 +123456789012345 +1234567890123456 +000000000000",
        "000000000000@1.2.3.4",
        "1 " * 20_000 + "a" * 3_000 + " a@b" + ".c" * 20_000,
    ]
    report_df = queries.personal_data(spark, data_dir(texts))
    actual = collect_by_doc_id(report_df, *report_df.columns[1:])
    assert {doc_id: values[:-1] for doc_id, values in actual.items()} == dict(
        enumerate(map(brute_force.personal_data, texts))
    )
    assert actual[len(texts) - 2][-1] == "email:0:20,card:0:12,ip:13:20"


def test_context_disambiguates_pii_from_similar_values(spark, model):
    expected = {
        "Please call 5550104477 today": "Please call [PHONE] today",
        "She was born on 1984-03-12, they say": "She was born on [BIRTH_DATE], they say",
        "Paid by card 4111 1111 1111 1112.": "Paid by card [CARD].",
        "SSN 000-12-3456": "SSN [NATIONAL_ID]",
        "mail jo [at] example [dot] org now": "mail [EMAIL] now",
        "from 2001:db8::8a2e:7334 only": "from [IP] only",
    }
    non_pii_texts = [
        "Your order 5550104477 left",
        "It rained on 1984-03-12",
        "at 12:30:45",
    ]
    expected |= {text: text for text in [*non_pii_texts, "ISBN 9780000000003"]}
    detected_df = pii.detect_pii(create_documents_df(spark, list(expected)), model)
    redacted_col = redact_spans(col("text"), col("spans")).alias("cleaned")
    assert dict(to_tuples(detected_df.select("text", redacted_col))) == expected


def test_exact_span_recall_and_precision_on_held_out_examples(spark, model):
    contexts_df = create_documents_df(
        spark, [generate_text(f"unseen {n}", 9) for n in range(50)]
    )
    held_out_df = materialize(
        generate_synthetic_examples(contexts_df, 7000)
        .offset(6000)
        .toDF("text", "truth")
    )
    predictions = to_tuples(pii.detect_pii(held_out_df, model).select("truth", "spans"))
    true_positives = sum(
        span in spans for truth, spans in predictions for span in truth
    )
    assert true_positives >= 0.97 * sum(len(truth) for truth, _ in predictions)
    assert true_positives >= 0.93 * sum(len(spans) for _, spans in predictions)


def test_calibrated_trees_learn_interaction_and_predict_identically_in_spark(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (6000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 1) & (features[:, 1] > 2), 0.9, 0.2)
    labels = rng.random(6000) < true_probs
    trees = BoostedTrees.fit(features[:4000], labels[:4000], 12, 2)
    trees = trees.calibrated(features[4000:], labels[4000:])
    assert np.abs(trees.predict(features) - true_probs).mean() < 0.03

    features_df = spark.createDataFrame(pa.table({"row": features[:50].tolist()}))
    spark_probs = to_tuples(
        features_df.select(trees.probability(col("row")).alias("probability"))
    )
    assert np.ravel(spark_probs) == pytest.approx(trees.predict(features[:50]))
