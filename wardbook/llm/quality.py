"""Quality rules: per-document text metrics and per-host boilerplate removal.

Menus, footers and notices appear as lines shared by many documents from the same host. They are
detected by counting hashes of normalised lines, and mostly boilerplate documents are rejected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from wardbook.llm.arrays import let, with_pushdown_barrier, total
from wardbook.llm.tables import (
    materialize,
    unique_column_name,
    text_or_empty,
    join_document_attributes,
)
from wardbook.operators.joins import join_group_facts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAM_WORDS = 8
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class QualityThresholds(NamedTuple):
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it occurs in more than ``line_documents`` of a host's documents and in more
    than ``line_share`` of them. A document must have ``min_words`` words before and after removal,
    have at most ``max_repeat_percent`` of its words in repeated n-grams, and retain at least
    ``min_kept_share`` of its words.
    """

    line_documents: int = 5
    line_share: float = 0.005
    min_words: int = 20
    max_repeat_percent: int = 30
    min_kept_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and add the pass/fail flag ``kept``.

    Also adds the :data:`QUALITY_METRICS` of the original text, ``base_failed`` (too short or too
    repetitive before removal), ``n_removed_lines`` and ``n_removed_words``. Existing columns with
    these names are overwritten; other columns are passed through.

    Line comparison ignores case, spacing and numeric values. Identical texts count as one document,
    so that deduplication still has a copy to keep. Every row gets a result, including duplicate
    rows and null ids. Null hosts form their own group. A null or empty text has no words, is left
    unchanged and fails. Long texts are not truncated. Empty input produces empty output.
    """
    join_keys = {
        "doc_id": col("doc_id"),
        "page": xxhash64(xxhash64(host), text_or_empty()),
    }
    boilerplate_df = _find_boilerplate_lines(docs, host, join_keys, limits)
    metrics_col = unique_column_name(docs, "measured")
    removed_col = unique_column_name(docs, "removed")
    metric_exprs = {
        metrics_col: with_pushdown_barrier(_compute_metrics(text_or_empty()))
    }
    docs = join_document_attributes(
        docs,
        boilerplate_df,
        join_keys,
        removed_col,
        prepare=lambda df: df.withColumns(metric_exprs),
    )

    metrics = col(metrics_col)
    line_numbers = coalesce(col(removed_col).line_numbers, array())
    removed_words = total(transform(line_numbers, lambda i: metrics.line_words[i]))
    base_failed = (metrics.n_words < limits.min_words) | (
        100 * metrics.n_repeat_words > limits.max_repeat_percent * metrics.n_words
    )
    required_words = greatest(
        lit(limits.min_words), limits.min_kept_share * metrics.n_words
    )
    return docs.withColumns(
        {
            "text": _remove_lines(col("text"), line_numbers),
            **{name: metrics[name].cast("long") for name in QUALITY_METRICS},
            "base_failed": base_failed,
            "kept": ~base_failed & (metrics.n_words - removed_words >= required_words),
            "n_removed_lines": size(line_numbers).cast("long"),
            "n_removed_words": removed_words,
        }
    ).drop(metrics_col, removed_col)


def _find_boilerplate_lines(
    docs: DataFrame, host: str, join_keys: dict[str, Column], limits: QualityThresholds
) -> DataFrame:
    """Return the ``line_numbers`` to remove for each affected document. Only hashes are shuffled."""
    pages_df = materialize(
        docs.select(
            *(key.alias(name) for name, key in join_keys.items()),
            xxhash64(host).alias("host"),
            _hash_lines(text_or_empty()).alias("lines"),
        )
    )
    lines_df = pages_df.select(
        *join_keys, "host", posexplode("lines").alias("number", "line")
    )
    lines_df = lines_df.filter(col("line").isNotNull())
    host_counts_df = pages_df.groupBy("host").agg(
        count_distinct("page").alias("host_pages")
    )
    candidates_df = (
        lines_df.groupBy("host", "line")
        .agg(count_distinct("page").alias("pages"))
        .filter(col("pages") > limits.line_documents)
    )
    boilerplate_df = (
        join_group_facts(materialize(candidates_df), host_counts_df, ["host"])
        .filter(col("pages") > limits.line_share * col("host_pages"))
        .select("host", "line")
    )
    return (
        join_group_facts(lines_df, boilerplate_df, ["host", "line"])
        .groupBy(*join_keys)
        .agg(collect_set("number").alias("line_numbers"))
    )


def _hash_lines(text: Column) -> Column:
    """Return the hash of each normalised line, or null for a blank line."""
    normalised = regexp_replace(
        lower(text), r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " "
    )
    lines = split(regexp_replace(normalised, "[0-9]+", "0"), "\n")
    return transform(lines, lambda line: when(trim(line) != "", xxhash64(trim(line))))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(
        size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


def _compute_metrics(text: Column) -> Column:
    """Return a struct of the :data:`QUALITY_METRICS` and ``line_words``, the word count per line."""

    def build_metrics_struct(
        lines: Column, words_by_line: Column, words: Column
    ) -> Column:
        non_blank_lines = F.filter(lines, lambda _, i: size(words_by_line[i]) > 0)
        return struct(
            size(words).cast("long").alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
            let(non_blank_lines, _count_duplicates).alias("n_dup_lines"),
            let(_build_ngrams(words), _count_repeated_ngram_words).alias(
                "n_repeat_words"
            ),
            transform(words_by_line, lambda line: size(line)).alias("line_words"),
        )

    def compute_from_lines(lines: Column) -> Column:
        return let(
            transform(
                lines, lambda line: regexp_extract_all(line, lit(WORD_PATTERN), 0)
            ),
            lambda words_by_line: let(
                flatten(words_by_line),
                lambda words: build_metrics_struct(lines, words_by_line, words),
            ),
        )

    return let(split(text, "\n"), compute_from_lines)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _build_ngrams(words: Column, n: int = NGRAM_WORDS) -> Column:
    """Build all word n-grams by recursively concatenating halves. ``n`` must be a power of two."""
    if n == 1:
        return words
    half = n // 2

    def concat_halves(halves: Column) -> Column:
        second_halves = F.slice(halves, half + 1, size(halves))
        return transform(
            second_halves, lambda suffix, i: concat(halves[i], lit(" "), suffix)
        )

    return let(_build_ngrams(words, half), concat_halves)


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes equal n-grams adjacent."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = lit(NGRAM_WORDS)
        return total(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, ngram_size)
            )
        )

    indexed_ngrams = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
    )
    word_count = let(
        let(sort_array(indexed_ngrams), find_repeated_starts), count_covered_words
    )
    return when(_count_duplicates(ngrams) > 0, word_count).otherwise(0)
