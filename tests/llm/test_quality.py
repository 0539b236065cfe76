"""Tests for per-document quality metrics and per-host boilerplate removal."""

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)
from wardbook.llm import queries
from wardbook.llm.quality import QUALITY_METRICS, QualityThresholds, apply_quality_rules


def test_quality_metrics_match_brute_force(spark, data_dir):
    repeated_phrase = f"{generate_text(0, 9)} {generate_text(0, 9)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, num_words) for num_words in (7, 8, 19, 20)),
        *(f"{repeated_phrase} {generate_text(2, num_words)}" for num_words in (41, 42)),
        *(generate_text(seed, 90, vocabulary=2) for seed in range(5)),
        "a\n\n \na\na \n\n \na\r\n#*$%&|<>!",
        "again " * 20_000,
    ]
    result_df = queries.quality_verdicts(spark, data_dir(texts))
    reference_metrics = map(brute_force.quality_measures, texts)
    expected = {
        doc_id: (*metrics, not metrics[-1])
        for doc_id, metrics in enumerate(reference_metrics)
    }
    assert (
        collect_by_doc_id(result_df, *QUALITY_METRICS, "base_failed", "kept")
        == expected
    )


def test_removes_lines_shared_by_enough_distinct_documents_per_host(spark, either_size):
    banner = generate_text("banner", 60)
    bodies = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([40, 40, 19, 25, 40, 40, 40])
    ]
    footers = [f"{banner} Page 1", f" {banner}\tpage  22 ", *[f"{banner} PAGE 3"] * 5]
    texts = [f"{body}\n\n{footer}" for body, footer in zip(bodies, footers)]
    docs_df = create_documents_df(
        spark, texts + texts[-1:] * 3, sources=[None] * 4 + ["other"] * 6
    )

    result = collect_by_doc_id(
        apply_quality_rules(docs_df, limits=QualityThresholds(line_documents=3)),
        "text",
        "kept",
    )
    stripped = [
        (f"{body}\n", is_kept)
        for body, is_kept in zip(bodies, [True, True, False, False])
    ]
    assert [result[n] for n in range(7)] == stripped + [
        (text, True) for text in texts[4:]
    ]


def test_line_removal_requires_minimum_fraction_of_host_documents(spark):
    texts = [
        f"{generate_text(n, 20)}\n{'menu' if n < 6 else 'note'}" for n in range(10)
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, texts), limits=QualityThresholds(3, line_share=0.4)
    )
    assert collect_by_doc_id(result_df, "n_removed_lines") == {
        n: (n < 6,) for n in range(10)
    }
