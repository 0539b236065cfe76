"""PII detection using strict rules plus a boosted-tree classifier over high-recall candidates.

Detection is a single projection of built-in functions, with no shuffle or Python on the executors.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from wardbook.llm.arrays import let, numeric_array_literal, prefix_scan
from wardbook.llm.boosting import BoostedTrees
from wardbook.llm.pii_candidates import KINDS, find_base_matches, generate_candidates
from wardbook.llm.spans import sort_distinct_spans
from wardbook.llm.tables import materialize, text_or_empty, expand_struct

BASE_KINDS = ("email", "ip", "card", "phone")


class PiiModel(NamedTuple):
    """Calibrated boosted trees and the probability threshold for redacting each kind of PII."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def accepts(self, candidate: Column) -> Column:
        """Return whether a ``(span, features)`` candidate should be redacted."""
        kind_index = array_position(lit(list(KINDS)), candidate.span.kind).cast("int")
        threshold = element_at(
            numeric_array_literal(self.thresholds, "double"), kind_index
        )
        return self.trees.probability(candidate.features) >= threshold


def fit_model(
    examples: DataFrame,
    max_candidates: int = 20_000,
    miss_cost: float = 3.0,
    n_trees: int = 50,
    depth: int = 5,
) -> PiiModel:
    """Train on up to ``max_candidates`` candidates sampled from texts with ground-truth ``spans``.

    Candidates from a quarter of the texts are held out to calibrate the probabilities and tune the
    thresholds, with one false negative costing as much as ``miss_cost`` false positives.
    """
    texts = materialize(examples.select(text_or_empty().alias("text"), "spans"))
    sample = (
        texts.select("*", inline(generate_candidates(col("text"))))
        .orderBy(xxhash64("text", "span"))
        .limit(max_candidates)
        .select(
            "features",
            coalesce(array_contains("spans", col("span")), lit(False)),
            "span.kind",
            xxhash64("text") % 4 == 0,
        )
        .collect()
    )
    if len({row[-1] for row in sample}) < 2:
        raise ValueError("the examples hold too few candidates to learn from")
    features, labels, kinds, is_holdout = map(np.array, zip(*sample))
    model = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout], n_trees, depth)
    features, labels, kinds = (
        features[is_holdout],
        labels[is_holdout],
        kinds[is_holdout],
    )
    model = model.calibrated(features, labels)

    # Break ties in favor of the threshold closest to the optimum for a perfectly calibrated model.
    grid = np.array(
        sorted(
            np.arange(1, 20) / 20,
            key=lambda threshold: abs(threshold - 1 / (1 + miss_cost)),
        )
    )
    predictions = model.predict(features)[:, None] >= grid
    costs = np.where(labels[:, None], miss_cost * ~predictions, predictions)
    return PiiModel(
        model, tuple(grid[costs[kinds == kind].sum(axis=0).argmin()] for kind in KINDS)
    )


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``base_spans`` (strict rule matches) and ``spans`` (rule matches plus model detections).

    Both are sorted by start, then kind. Model spans contained in another span are dropped. Use
    :func:`wardbook.llm.spans.redact_spans` to redact them.

    Rows are scanned independently and without truncation, so duplicate rows get identical results
    and empty input gives empty output. Null or empty text has no spans. Existing columns with the
    same names are overwritten; all other columns are preserved, including null values.
    """

    def build_result(base_spans: Column) -> Column:
        model_spans = F.filter(
            generate_candidates(text_or_empty()),
            lambda candidate: model.accepts(candidate),
        )["span"]
        return struct(
            sort_distinct_spans(base_spans, KINDS).alias("base_spans"),
            sort_distinct_spans(_merge_spans(base_spans, model_spans), KINDS).alias(
                "spans"
            ),
        )

    return expand_struct(
        docs, let(find_base_matches(text_or_empty())["span"], build_result)
    )


def _merge_spans(base_spans: Column, model_spans: Column) -> Column:
    """Return all base spans, plus the model spans that end after every preceding span."""

    def add_sort_keys(spans: Column, optional: bool) -> Column:
        optional_flag = lit(optional).alias("optional")
        return transform(
            spans, lambda s: struct(s.start, -s.end, optional_flag, s.alias("span"))
        )

    def drop_contained(entries: Column, max_ends: Column) -> Column:
        def should_keep(entry: Column, index: Column) -> Column:
            return ~entry.optional | (
                entry.span.end > coalesce(get(max_ends, index - 1), lit(0))
            )

        return F.filter(entries, should_keep)["span"]

    return let(
        sort_array(
            concat(add_sort_keys(base_spans, False), add_sort_keys(model_spans, True))
        ),
        lambda entries: let(
            prefix_scan(entries["span"]["end"], greatest),
            lambda ends: drop_contained(entries, ends),
        ),
    )
