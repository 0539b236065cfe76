"""Shared steps for jobs that incrementally update stored tables from a batch of changes.

Job state is stored in tables and published atomically with the results, so the two stay
consistent. Nothing is recomputed: each batch reads only the partitions that contain its keys.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from wardbook.operators.changes import (
    CHANGE_HEADING,
    CHANGE_ORDER,
    STORED,
    is_void,
    latest_changes,
)
from wardbook.operators.spellings import with_label_keys, with_display_labels
from wardbook.schema import CHANGE_SCHEMA, PRIMARY_KEY
from wardbook.sources.database import Draft
from wardbook.workspace import checkpointed


class ChangeSet(NamedTuple):
    """The new changes in a batch and the ledger entries they supersede."""

    changes: DataFrame
    superseded: DataFrame


def upsert_latest_changes(
    draft: Draft, ledger: str, batch: DataFrame, columns: Sequence[str], remember: bool
) -> ChangeSet:
    """Upsert each patient's latest change into ``ledger``, if it is newer than the stored entry.

    Returns the applied changes and the entries they supersede. Voids are kept as tombstones so
    that an older change cannot restore a deleted stay. If ``remember`` is true, the ledger also
    stores the values of ``columns``.
    """
    changes = checkpointed(latest_changes(batch, columns))
    excluded_columns = () if remember else columns
    draft.create(ledger, changes.drop(*excluded_columns).schema, PRIMARY_KEY)
    if draft.is_empty(ledger):
        superseded = draft.read(ledger)
    else:
        existing = draft.look_up(ledger, changes).select(
            PRIMARY_KEY, struct("*").alias("known")
        )
        existing_order = struct(*(f"known.{name}" for name in CHANGE_ORDER))
        newer = checkpointed(
            changes.join(existing, PRIMARY_KEY, "left").filter(
                struct(*CHANGE_ORDER) > existing_order
            )
        )
        changes = newer.drop("known")
        superseded = newer.dropna(subset="known").select("known.*")

    draft.upsert(ledger, changes.drop(*excluded_columns), withdrawn=changes)
    return ChangeSet(changes, superseded)


def init_ledger(
    draft: Draft, ledger: str, stays: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Seed a ledger with ``columns`` of the initial stays, and return those rows with ``sign`` 1.

    Subsequent runs depend only on the ledger, even if ``stays`` changes.
    """
    draft.create(
        ledger,
        StructType([CHANGE_SCHEMA[c] for c in (*CHANGE_HEADING, *columns)]),
        PRIMARY_KEY,
    )
    metadata_cols = {
        "change_type": lit(STORED),
        **dict.fromkeys(CHANGE_ORDER, lit(None)),
    }
    draft.append(ledger, stays.select(PRIMARY_KEY, *columns).withColumns(metadata_cols))
    return _to_signed_rows(draft.read(ledger), columns, 1)


def compute_signed_deltas(
    draft: Draft, ledger: str, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Update the ledger and return ``columns`` of the added (``sign`` 1) and retracted (-1) stays."""
    change_set = upsert_latest_changes(draft, ledger, batch, columns, remember=True)
    return _to_signed_rows(change_set.changes, columns, 1).union(
        _to_signed_rows(change_set.superseded, columns, -1)
    )


def append_new_changes(draft: Draft, table: str, changes: DataFrame) -> DataFrame:
    """Append and return the distinct changes whose ``change_id`` is not yet in the table."""
    draft.create(table, changes.schema, "change_id")
    changes = checkpointed(changes.distinct())
    if not draft.is_empty(table):
        existing = draft.look_up(table, changes)
        changes = checkpointed(changes.join(existing, "change_id", "left_anti"))
    draft.append(table, changes)
    return changes


def record_spellings(
    draft: Draft, table: str, df: DataFrame, label_col: str
) -> DataFrame:
    """Add the distinct spellings of a label column to ``table``, and return all seen so far."""
    draft.create(table, df.select(label_col).schema)
    return draft.replace(
        table, draft.read(table).union(df.select(label_col)).distinct()
    )


def add_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union two DataFrames with the same columns, and sum the non-key columns by ``keys``."""
    sums = (F.sum(name).alias(name) for name in totals.columns if name not in keys)
    return totals.unionByName(increments).groupBy(*keys).agg(*sums)


def add_label_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str], spellings: DataFrame
) -> DataFrame:
    """Like :func:`add_totals`, where one key is a label tracked by :func:`record_spellings`."""
    (label_col,) = spellings.columns
    combined = add_totals(
        with_label_keys(totals, label_col), with_label_keys(increments, label_col), keys
    )
    return with_display_labels(combined, spellings, label_col)


def _to_signed_rows(entries: DataFrame, columns: Sequence[str], sign: int) -> DataFrame:
    return entries.filter(~is_void()).select(*columns, lit(sign).alias("sign"))
