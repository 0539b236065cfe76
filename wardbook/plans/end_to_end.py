"""Resumable end-to-end pipeline from CSV exports to the published dashboard."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, format_string, lit, xxhash64

from wardbook.functions.cells import DATE_FORMATS
from wardbook.plans.dashboard import PANELS, count_table_rows, write_dashboard
from wardbook.plans.load import LOAD_REPORT, write_exports
from wardbook.schema import STAYS_TABLE
from wardbook.sources.csv_folder import list_csv_folder, read_csv_folder
from wardbook.sources.database import Database, Release


def csv_to_dashboard(
    lines: DataFrame, database: Database, date_forms: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Validate and load the exports, then refresh the dashboard from the stored table.

    Each step records its input version in the release metadata and is skipped if that input is
    unchanged. Returns ``step, item, row_count`` rows: file counts by status, and row counts for
    the stays table and each panel.
    """
    return _run_pipeline(
        _compute_fingerprint(lines), lambda: lines, database, date_forms
    )


def csv_folder_to_dashboard(
    folder: str, database: Database, date_forms: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Run :func:`csv_to_dashboard` on a CSV folder, skipping the read if its listing is unchanged."""
    fingerprint = _compute_fingerprint(list_csv_folder(database.spark, folder))
    return _run_pipeline(
        fingerprint,
        lambda: read_csv_folder(database.spark, folder),
        database,
        date_forms,
    )


def _run_pipeline(
    fingerprint: str,
    read_lines: Callable[[], DataFrame],
    database: Database,
    date_forms: Sequence[str],
) -> DataFrame:
    input_signature = [fingerprint, *date_forms]
    with database.next_release() as draft:
        if draft.notes.get("loaded_from") != [
            input_signature,
            draft.parts.get(LOAD_REPORT),
        ]:
            write_exports(read_lines(), draft, date_forms)
            draft.notes["loaded_from"] = [input_signature, draft.parts[LOAD_REPORT]]

    with database.next_release() as draft:
        if draft.notes.get("dashboard_from") != draft.parts[STAYS_TABLE]:
            write_dashboard(draft.read(STAYS_TABLE), draft)
            draft.notes["dashboard_from"] = draft.parts[STAYS_TABLE]
        return _build_run_summary(draft)


def _compute_fingerprint(rows: DataFrame) -> str:
    """Return a digest of the rows that is independent of partitioning. Rows must be distinct."""
    digest = bit_xor(xxhash64(*rows.columns))
    return rows.agg(format_string("%d rows, %x", count("*"), digest)).first()[0]


def _build_run_summary(release: Release) -> DataFrame:
    file_counts = release.read(LOAD_REPORT).groupBy("status").count()
    return (
        file_counts.select(lit("vet_files"), "*")
        .union(
            count_table_rows(release, [STAYS_TABLE], "item").select(
                lit("load_table"), "*"
            )
        )
        .union(
            count_table_rows(release, PANELS, "item").select(lit("refresh_panel"), "*")
        )
        .toDF("step", "item", "row_count")
    )
