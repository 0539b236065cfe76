"""Streaming ingestion of stays from CSV exports or the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.cells import DATE_FORMATS
from wardbook.ingest.vetting import REPORT_SCHEMA, validate_exports
from wardbook.operators.changes import CHANGE_HEADING, is_void
from wardbook.plans.incremental import upsert_latest_changes
from wardbook.schema import PRIMARY_KEY, STAY_SCHEMA, STAYS_TABLE, VALUE_COLUMNS
from wardbook.sources.csv_folder import number_batch_files
from wardbook.sources.database import Database, Draft
from wardbook.streaming.deliveries import start_streaming_job

INTAKE_LOG = "intake_log"
CURRENT_STAYS = "current_stays"


def start_csv_intake(
    exports: DataFrame,
    database: Database,
    every: str | None = None,
    date_forms: Sequence[str] = DATE_FORMATS,
) -> StreamingQuery:
    """Append each new CSV file to ``stays``, all or nothing, and record it in ``intake_log``.

    ``exports`` is a stream from :func:`~wardbook.sources.csv_folder.watch_csv_folder`, or a stream
    of already numbered lines. Files must be placed in the folder atomically, e.g. by a rename.
    """

    def create_tables(draft: Draft) -> None:
        draft.create(STAYS_TABLE, STAY_SCHEMA, PRIMARY_KEY)
        draft.create(INTAKE_LOG, REPORT_SCHEMA, "file_id")

    def process_batch(draft: Draft, lines: DataFrame) -> None:
        if "line_no" not in lines.columns:
            lines = number_batch_files(lines, draft.read(INTAKE_LOG))
        validated = validate_exports(
            lines, date_forms, lambda df: draft.read_around(STAYS_TABLE, df)
        )
        draft.append(STAYS_TABLE, validated.stays)
        draft.append(INTAKE_LOG, validated.report)

    return start_streaming_job(
        exports, database, INTAKE_LOG, create_tables, process_batch, every
    )


def start_current_stays(
    changes: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain ``current_stays``, the latest change for each patient, excluding voided stays.

    A ledger table stores each patient's latest change, with voids as tombstones, so a late change
    can neither overwrite a newer one nor restore a voided stay. The stream itself is stateless.
    """
    columns = [PRIMARY_KEY, "change_id", "changed_at", *VALUE_COLUMNS]

    def create_tables(draft: Draft) -> None:
        draft.create(CURRENT_STAYS, changes.select(columns).schema, PRIMARY_KEY)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        upserted = upsert_latest_changes(
            draft, f"{CURRENT_STAYS}_ledger", batch_df, VALUE_COLUMNS, remember=False
        )
        non_voided_stays = upserted.changes.filter(~is_void()).select(columns)
        draft.upsert(CURRENT_STAYS, non_voided_stays, withdrawn=upserted.changes)

    projected_changes = changes.select(*CHANGE_HEADING, *VALUE_COLUMNS)
    return start_streaming_job(
        projected_changes, database, CURRENT_STAYS, create_tables, process_batch, every
    )
