"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
return the ``documents`` schema and ignore extra columns; ``n_chars`` is recomputed when the text
changes. See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wardbook.llm.decontamination import flag_contaminated
from wardbook.llm.near_duplicates import drop_near_duplicates
from wardbook.llm.quality import apply_quality_rules
from wardbook.llm.queries import pack_for_training
from wardbook.llm.secret_scan import scan_secrets
from wardbook.llm.spans import redact_spans
from wardbook.llm.tables import (
    DOCUMENT_COLUMNS,
    read_benchmark,
    read_documents,
    materialize,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop null, short, repetitive or heavily stripped texts."""
    return _recompute_n_chars(
        apply_quality_rules(docs.select(DOCUMENT_COLUMNS)).filter("kept")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster and drop duplicate rows."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = flag_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with its type in brackets. All rows are kept and null texts stay null."""
    scanned_df = scan_secrets(docs.select(DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        scanned_df.withColumn("text", redact_spans(col("text"), col("spans")))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its pieces, packed into sequences of at most 2048 tokens."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )
