"""Full loads of stay data from typed rows, CSV exports or raw sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, isnotnull, when

from wardbook.functions.cells import DATE_FORMATS
from wardbook.ingest.conform import cast_stay_columns, nullify_missing_tokens
from wardbook.ingest.date_forms import build_date_format_report, parse_staged_dates
from wardbook.ingest.vetting import STATUS_LOADED, validate_exports
from wardbook.operators.joins import broadcast_if_small, join_group_facts
from wardbook.plans.append import APPEND_LOG
from wardbook.plans.merge import MERGED_CHANGES
from wardbook.schema import PRIMARY_KEY, STAY_COLUMNS, STAY_SCHEMA, STAYS_TABLE
from wardbook.sources.csv_folder import read_csv_folder, read_quarantined_stays
from wardbook.sources.database import Database, Draft
from wardbook.workspace import checkpointed, materialized

LOAD_REPORT = "load_report"
SOUND_ROWS = "sound_rows"
QUARANTINED_ROWS = "quarantined_rows"
DATED_ROWS = "dated_rows"


def store_stays(stays: DataFrame, database: Database) -> DataFrame:
    """Overwrite the stays table with rows that are already typed and keyed, and return it."""
    with database.next_release() as draft:
        return _replace_stays(draft, stays)


def load_csv_folder(
    folder: str, database: Database, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Like :func:`load_exports`, for a folder of CSV files with headers."""
    with database.next_release() as draft:
        return write_exports(
            read_csv_folder(database.spark, folder), draft, date_formats
        )


def restore_export(folder: str, database: Database) -> DataFrame:
    """Restore the stays table from a CSV export written by this library, all or nothing."""
    spark = database.spark
    with database.next_release() as draft:
        validated = validate_exports(read_csv_folder(spark, folder))
        if rejected := validated.report.filter(col("status") != STATUS_LOADED).first():
            raise ValueError(
                f"{folder} is damaged: {rejected.file_name}: {rejected.reason}"
            )
        quarantined = read_quarantined_stays(spark, folder).select(*STAY_COLUMNS)
        return _replace_stays(draft, validated.stays.union(quarantined))


def load_exports(
    lines: DataFrame, database: Database, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Overwrite the stays table with the records of all valid exports, and return it.

    ``load_report`` lists each file's status and any rejection reason. The previous table remains
    intact until both are published.
    """
    with database.next_release() as draft:
        return write_exports(lines, draft, date_formats)


def write_exports(
    lines: DataFrame, draft: Draft, date_formats: Sequence[str]
) -> DataFrame:
    """Write the tables of :func:`load_exports` to a draft that the caller publishes."""
    validated = validate_exports(lines, date_formats)
    stays = _replace_stays(draft, validated.stays)
    draft.replace(LOAD_REPORT, validated.report)
    return stays


def load_with_quarantine(staged: DataFrame, database: Database) -> DataFrame:
    """Split raw rows into typed ``sound_rows`` and ``quarantined_rows``, and return the former.

    Every row goes to exactly one of the two tables. Quarantined rows keep their raw values and get
    a ``reasons`` column. Valid rows are deduplicated by patient id, keeping the lowest ``row_id``.
    """
    typed = materialized(cast_stay_columns(nullify_missing_tokens(staged)))
    is_valid = (col("faults") == "") & isnotnull(PRIMARY_KEY)
    duplicate_ids = (
        typed.filter(is_valid)
        .groupBy(PRIMARY_KEY)
        .agg(F.min("row_id").alias("first_row"), count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    candidates = join_group_facts(
        typed.filter(is_valid), duplicate_ids, [PRIMARY_KEY], how="left"
    )
    is_first = col("row_id") == coalesce("first_row", "row_id")

    reason = when(col("faults") == "", f"{PRIMARY_KEY}: missing").otherwise(
        col("faults")
    )
    invalid = typed.filter(~is_valid).select("row_id", reason)
    duplicates = candidates.filter(~is_first).select(
        "row_id", format_string(f"{PRIMARY_KEY}: repeats row %d", "first_row")
    )
    rejections = checkpointed(invalid.union(duplicates).toDF("row_id", "reasons"))
    with database.next_release() as draft:
        draft.replace_all(
            {
                SOUND_ROWS: candidates.filter(is_first).select(*STAY_COLUMNS, "row_id"),
                QUARANTINED_ROWS: staged.join(broadcast_if_small(rejections), "row_id"),
            }
        )
        return draft.read(SOUND_ROWS)


def parse_sheet_dates(staged: DataFrame, database: Database) -> DataFrame:
    """Parse dates in each sheet's format, publish ``dated_rows``, and return the format report."""
    with database.next_release() as draft:
        return build_date_format_report(
            draft.replace(DATED_ROWS, parse_staged_dates(staged))
        )


def _replace_stays(draft: Draft, stays: DataFrame) -> DataFrame:
    """Recreate the stays table and drop its load, append and merge logs, which are now stale."""
    for table in (STAYS_TABLE, LOAD_REPORT, APPEND_LOG, MERGED_CHANGES):
        draft.drop(table)
    draft.create(STAYS_TABLE, STAY_SCHEMA, PRIMARY_KEY)
    draft.append(STAYS_TABLE, stays)
    return draft.read(STAYS_TABLE)
