"""Append batches to the stays table, enforcing its primary key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wardbook.ingest.canonical import build_canonical_mapping, canonicalize_labels
from wardbook.ingest.keys import validate_batch_keys
from wardbook.operators.joins import join_group_facts
from wardbook.operators.ordering import with_running_totals
from wardbook.schema import PRIMARY_KEY, STAY_SCHEMA, STAYS_TABLE
from wardbook.sources.database import Database
from wardbook.workspace import checkpointed

APPEND_LOG = "append_log"
LABEL_SPELLINGS = "label_spellings"
CANONICAL_PENDING = "canonical_pending"


def append_batches(pending: DataFrame, database: Database) -> DataFrame:
    """Append batches that pass primary key validation, in ``batch_id`` order; return the full log.

    ``append_log`` has one row per batch: why it was accepted or rejected, and ``table_rows``, the
    row count after processing it. Rows and log are published atomically and logged batches are
    skipped, so reruns are idempotent.
    """
    with database.next_release() as draft:
        draft.create(STAYS_TABLE, STAY_SCHEMA, PRIMARY_KEY)
        if APPEND_LOG in draft:
            logged_batch_ids = draft.read_around(APPEND_LOG, pending).select("batch_id")
            pending = join_group_facts(
                pending, logged_batch_ids, ["batch_id"], "left_anti"
            )

        existing_stays = draft.read_around(STAYS_TABLE, pending)
        added_count = when(col("accepted"), col("batch_rows")).otherwise(0)
        batch_results = validate_batch_keys(
            pending, "batch_id", existing_stays
        ).withColumn("added", added_count)
        log = checkpointed(
            with_running_totals(
                batch_results, [], ["batch_id"], {"table_rows": "added"}
            )
            .withColumn(
                "table_rows", col("table_rows") + draft.read(STAYS_TABLE).count()
            )
            .drop("added")
        )
        draft.create(APPEND_LOG, log.schema, "batch_id")
        draft.append(APPEND_LOG, log)
        accepted_rows = join_group_facts(
            pending, log.filter("accepted").select("batch_id"), ["batch_id"]
        )
        draft.append(STAYS_TABLE, accepted_rows.drop("batch_id"))
        return draft.read(APPEND_LOG)


def unify_labels(stays: DataFrame, pending: DataFrame, database: Database) -> DataFrame:
    """Publish the pending rows with canonical labels as ``canonical_pending``; return the mapping."""
    with database.next_release() as draft:
        label_mapping = draft.replace(
            LABEL_SPELLINGS, build_canonical_mapping(stays, pending)
        )
        draft.replace(CANONICAL_PENDING, canonicalize_labels(pending, label_mapping))
        return label_mapping
