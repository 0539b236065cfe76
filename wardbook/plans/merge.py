"""Apply the change feed to the current stays table and build its version history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from wardbook.functions.dates import timestamp_ntz_literal
from wardbook.operators.changes import (
    CHANGE_HEADING,
    CHANGE_ORDER,
    STORED,
    is_void,
    latest_changes,
)
from wardbook.operators.joins import KeySet, broadcast_if_small
from wardbook.operators.ordering import with_row_numbers
from wardbook.plans.incremental import upsert_latest_changes
from wardbook.schema import (
    PRIMARY_KEY,
    STAY_COLUMNS,
    STAY_SCHEMA,
    STAYS_TABLE,
    VALUE_COLUMNS,
)
from wardbook.sources.database import Database
from wardbook.workspace import checkpointed

MERGED_CHANGES = "merged_changes"
STAY_HISTORY = "stay_history"


def merge_changes(changes: DataFrame, database: Database) -> DataFrame:
    """Apply each patient's latest change to the stored table, and return the table.

    A void deletes the stay; any other change is an upsert. ``merged_changes`` tracks the last
    change applied per patient, so duplicate and stale changes are ignored.
    """
    with database.next_release() as draft:
        draft.create(STAYS_TABLE, STAY_SCHEMA, PRIMARY_KEY)
        change_set = upsert_latest_changes(
            draft, MERGED_CHANGES, changes, VALUE_COLUMNS, remember=False
        )
        upserts = change_set.changes.filter(~is_void()).select(*STAY_COLUMNS)
        draft.upsert(STAYS_TABLE, upserts, withdrawn=change_set.changes)
        return draft.read(STAYS_TABLE)


def build_stay_versions(stays: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each stay, with validity ``[valid_from, valid_to)``.

    The stored row is version 0, and the patient's distinct changes are numbered from 1.
    """
    distinct_changes = changes.select(*CHANGE_HEADING, *VALUE_COLUMNS).distinct()
    change_versions = with_row_numbers(
        distinct_changes,
        [PRIMARY_KEY],
        CHANGE_ORDER,
        "version",
        {"valid_to": "changed_at"},
    )

    first_changes = checkpointed(
        changes.groupBy(PRIMARY_KEY).agg(F.min("changed_at").alias("valid_to"))
    )
    initial_versions = stays.join(
        broadcast_if_small(first_changes), PRIMARY_KEY, "left"
    ).withColumns({"version": lit(0), "change_type": lit(STORED)})
    return initial_versions.unionByName(
        change_versions, allowMissingColumns=True
    ).select(
        PRIMARY_KEY,
        "version",
        "change_type",
        col("changed_at").alias("valid_from"),
        "valid_to",
        (isnull("valid_to") & ~is_void()).alias("is_current"),
        *VALUE_COLUMNS,
    )


def stays_as_of(stays: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the stays, so that past reports can be reproduced.

    Only changes received before ``as_of`` are applied, regardless of when they were made.
    """
    received = changes.filter(col("received_at") < timestamp_ntz_literal(as_of))
    latest = checkpointed(latest_changes(received, VALUE_COLUMNS))
    upserts = latest.filter(~is_void()).select(*STAY_COLUMNS)
    return KeySet(latest, PRIMARY_KEY).others(stays).unionByName(upserts)


def publish_history(
    stays: DataFrame, changes: DataFrame, database: Database
) -> DataFrame:
    """Overwrite ``stay_history`` with the result of :func:`build_stay_versions`, and return it."""
    with database.next_release() as draft:
        return draft.replace(STAY_HISTORY, build_stay_versions(stays, changes))
