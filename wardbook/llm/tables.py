"""Corpus readers, materialization helpers, and joins that preserve the caller's columns."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, log2, struct

from wardbook.llm.arrays import with_pushdown_barrier
from wardbook.operators.joins import (
    is_broadcastable,
    join_group_facts,
    join_null_safe,
    split_by_bloom_filter,
)
from wardbook.workspace import materialized

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# All threads share a session's stack, so the last context to exit restores the original setting.
_saved_settings: dict[SparkSession, list[str]] = defaultdict(list)
_settings_lock = Lock()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, ``(item_id, text)``, that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each write's shuffle files as soon as it completes."""
    with _settings_lock:
        _saved_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _saved_settings[spark].pop())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialized(df)


def top_k_by_count(df: DataFrame, count_col: str, k: int) -> DataFrame:
    """Return at most ``k`` rows with the highest ``count_col``, without sorting ``df``.

    ``df`` should already be materialized.
    """
    bucket = floor(4 * log2(count_col))
    num_rows = 0
    for bucket_id, size in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        if (num_rows := num_rows + size) > k:
            return df.filter(bucket > bucket_id)
    return df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def split_join_candidates(
    docs: DataFrame, attributes: DataFrame, keys: Mapping[str, Column]
) -> list[DataFrame]:
    """Split ``docs`` into those that may match ``attributes`` and those that can skip the join.

    ``attributes`` should already be materialized.
    """
    splits = split_by_bloom_filter(_with_join_keys(docs, keys), attributes, list(keys))
    return [df.select("row.*") for df in splits]


def join_document_attributes(
    docs: DataFrame,
    attributes: DataFrame,
    keys: Mapping[str, Column],
    output_col: str,
    shared: bool = False,
    prepare: Callable[[DataFrame], DataFrame] = lambda docs: docs,
) -> DataFrame:
    """Left-join ``attributes`` to ``docs`` as the struct ``output_col``, null when unmatched.

    ``keys`` maps each join key column of ``attributes`` to the expression over ``docs`` that it
    must equal. The join is null-safe. Set ``shared`` when many documents have the same key; this
    costs an extra pass over the documents to detect hot keys.

    A small ``attributes`` table is broadcast. Otherwise the documents are prefiltered with
    :func:`split_join_candidates` and only the candidates are shuffled. That scans them twice, so
    add expensive columns in ``prepare``, which runs once per document, before the shuffle.
    """
    values = struct(*(column for column in attributes.columns if column not in keys))
    attributes = materialize(attributes.select(*keys, values.alias("facts")))

    def join_attributes(
        left: DataFrame, join_fn: Callable, right: DataFrame
    ) -> DataFrame:
        joined = join_fn(
            _with_join_keys(prepare(left), keys), right, list(keys), "left"
        )
        return joined.select("row.*", col("facts").alias(output_col))

    if is_broadcastable(attributes):
        return join_attributes(docs, join_null_safe, broadcast(attributes))
    candidates, unmatched = split_join_candidates(docs, attributes, keys)
    candidates = join_attributes(
        candidates, join_group_facts if shared else join_null_safe, attributes
    )
    return candidates.union(prepare(unmatched).select("*", lit(None).alias(output_col)))


def expand_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once and overwriting columns of the same name."""
    temp_col = unique_column_name(docs, "fields")
    docs = docs.withColumn(temp_col, with_pushdown_barrier(struct_col))
    field_names = docs.schema[temp_col].dataType.names
    return docs.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``. Rows with a null id are all kept.

    The initial check for duplicates shuffles only the ids.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_row = F.max(struct("text", struct("*").alias("row"))).alias("greatest")
    deduplicated = docs_with_id.groupBy("doc_id").agg(max_row).select("greatest.row.*")
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _with_join_keys(docs: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    return docs.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
