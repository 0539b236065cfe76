"""Primary key checks. Parquet has no key constraints, so these run before data is published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from wardbook.operators.joins import KeySet, join_group_facts
from wardbook.operators.turns import find_rejected_batches
from wardbook.schema import PRIMARY_KEY, VALUE_COLUMNS
from wardbook.workspace import checkpointed


def find_key_violations(stays: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the pending ids that violate the primary key: null, duplicated or already stored.

    An empty result means that all pending rows can be safely appended.
    """
    id_counts = checkpointed(
        pending.groupBy(PRIMARY_KEY).agg(
            count("*").alias("pending_rows"),
            count_distinct("batch_id").alias("batches"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )
    stored_ids = (
        KeySet(id_counts, PRIMARY_KEY)
        .matching(stays)
        .select(PRIMARY_KEY, lit(True).alias("already_stored"))
    )
    return (
        id_counts.join(stored_ids, PRIMARY_KEY, "left")
        .fillna({"already_stored": False})
        .filter(isnull(PRIMARY_KEY) | (col("pending_rows") > 1) | col("already_stored"))
    )


def validate_batch_keys(
    df: DataFrame, batch_col: str, stored_df: DataFrame | None = None
) -> DataFrame:
    """Determine which batches can be appended, as if loaded in ascending ``batch_col`` order.

    Returns one row per batch with ``batch_rows``, ``null_ids``, ``repeated_ids``, ``stored_ids``
    and ``accepted``. An id counts as stored if it is in ``stored_df`` or an earlier accepted batch.
    All batches are validated together, and only conflicting ids are resolved in batch order.
    """
    batch_keys = df.select(col(batch_col).alias("batch"), col(PRIMARY_KEY).alias("key"))
    conflicts = checkpointed(
        _find_key_conflicts(batch_keys.dropna(subset="key"), stored_df)
    )
    duplicate_counts = conflicts.groupBy("batch").agg(
        count_if(col("count") > 1).alias("repeated_ids")
    )
    batch_stats = checkpointed(
        batch_keys.groupBy("batch")
        .agg(count("*").alias("batch_rows"), count_if(isnull("key")).alias("null_ids"))
        .join(duplicate_counts, "batch", "left")
        .fillna({"repeated_ids": 0})
    )
    has_invalid_ids = (col("null_ids") > 0) | (col("repeated_ids") > 0)

    invalid_batches = (
        batch_stats.filter(has_invalid_ids)
        .select("batch")
        .union(conflicts.filter("is_stored").select("batch"))
    )
    candidates = _exclude_batches(conflicts, invalid_batches.distinct())
    accepted_keys = _exclude_batches(
        candidates, find_rejected_batches(candidates)
    ).select("key", col("batch").alias("holder"))
    stored_id_counts = (
        join_group_facts(conflicts, accepted_keys, ["key"], "left")
        .filter(col("is_stored") | (col("holder") < col("batch")))
        .groupBy("batch")
        .agg(count("*").alias("stored_ids"))
    )
    return (
        batch_stats.join(stored_id_counts, "batch", "left")
        .fillna({"stored_ids": 0})
        .withColumn("accepted", ~has_invalid_ids & (col("stored_ids") == 0))
        .withColumnRenamed("batch", batch_col)
    )


def diff_resent_rows(stays: DataFrame, pending: DataFrame) -> DataFrame:
    """Compare each pending row with the stored stay of the same id, column by column.

    Labels are compared exactly. An exact duplicate has an empty ``changed_columns``.
    """
    matched_stays = KeySet(pending, PRIMARY_KEY).matching(stays)
    stored_values = matched_stays.select(
        PRIMARY_KEY, struct(*VALUE_COLUMNS).alias("stored")
    )
    is_changed = {
        name: ~col(name).eqNullSafe(col(f"stored.{name}")) for name in VALUE_COLUMNS
    }
    changed_names = (when(condition, name) for name, condition in is_changed.items())
    billing_diff = col("billing_amount").cast("long") - col("stored.billing_amount")
    return join_group_facts(pending, stored_values, [PRIMARY_KEY]).select(
        "batch_id",
        PRIMARY_KEY,
        concat_ws(",", *changed_names).alias("changed_columns"),
        sum(condition.cast("long") for condition in is_changed.values()).alias(
            "changed_count"
        ),
        billing_diff.alias("billing_difference"),
    )


def _find_key_conflicts(
    batch_keys: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    """Count, per ``batch``, each ``key`` that occurs more than once overall or ``is_stored``."""
    all_keys = batch_keys.select("key", lit(False).alias("is_stored"))
    if stored_df is not None:
        stored_ids = KeySet(batch_keys, "key").matching(
            stored_df.select(col(PRIMARY_KEY).alias("key"))
        )
        all_keys = all_keys.unionByName(stored_ids.withColumn("is_stored", lit(True)))
    conflicting_keys = (
        all_keys.groupBy("key")
        .agg(count("*").alias("holders"), bool_or("is_stored").alias("is_stored"))
        .filter(col("holders") > 1)
    )
    return (
        join_group_facts(batch_keys, conflicting_keys, ["key"])
        .groupBy("batch", "key", "is_stored")
        .count()
    )


def _exclude_batches(conflicts: DataFrame, batches: DataFrame) -> DataFrame:
    return join_group_facts(conflicts, batches, ["batch"], "left_anti")
