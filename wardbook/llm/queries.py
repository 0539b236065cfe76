"""Queries that run each corpus operator on a data directory's ``documents`` and return a flat report."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from wardbook.llm import (
    decontamination,
    licenses,
    near_duplicates,
    packing,
    pii,
    quality,
    repeats,
    scoring,
    secret_scan,
    sharding,
)
from wardbook.llm.arrays import total
from wardbook.llm.license_templates import PHRASES
from wardbook.llm.pii_examples import generate_synthetic_examples
from wardbook.llm.spans import format_spans
from wardbook.llm.tables import read_benchmark, read_documents, text_or_empty

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    scanned_df = secret_scan.scan_secrets(read_documents(spark, data_dir))
    return _build_span_report(
        scanned_df, "spans", [rule.kind for rule in secret_scan.BASE_RULES]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes after boilerplate removal."""
    return quality.apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *quality.QUALITY_METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document mentions or grants; ``score`` is the fraction of words matched."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    phrase_matches = F.filter("licenses", lambda match: match.template < len(PHRASES))
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        col("license_share").alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the removal of substrings of 50 bytes or more that also occur in an earlier document."""
    span_lengths = transform("removed", lambda span: span.end - span.start)
    return repeats.remove_repeats(read_documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        total(span_lengths).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    docs = read_documents(spark, data_dir)
    benchmark_df = read_benchmark(spark, data_dir)
    flagged_df = decontamination.flag_contaminated(docs, benchmark_df)
    return flagged_df.select("doc_id", "contaminated", "containment", "item_ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on an 80% split of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return scoring.score_texts(read_documents(spark, data_dir), held_out)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document."""
    docs = read_documents(spark, data_dir)
    pii_df = pii.detect_pii(docs, pii.fit_model(generate_synthetic_examples(docs)))
    return _build_span_report(pii_df, "base_spans", pii.BASE_KINDS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by byte size."""
    return sharding.shard_by_bytes(read_documents(spark, data_dir), shards=8).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and its number of links."""
    return near_duplicates.jaccard_components(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    chunks_df = pack_for_training(read_documents(spark, data_dir))
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences using the standard tokenizer in ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack_documents(docs, tokenizer_file, END_OF_DOCUMENT_ID)


def _build_span_report(
    docs: DataFrame, base_spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Report counts and a digest of the ``base_kinds`` spans in ``base_spans_col``, and list all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(base_spans_col, lambda span: span.kind.isin(*kinds))

    return docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
