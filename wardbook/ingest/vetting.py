"""Pre-load validation of CSV exports. Each file is loaded in full or rejected."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from wardbook.functions.cells import DATE_FORMATS
from wardbook.ingest.conform import cast_stay_columns
from wardbook.ingest.date_forms import AUTO_DETECT, with_detected_formats
from wardbook.ingest.exports import build_header_checks, read_headers, parse_records
from wardbook.ingest.keys import validate_batch_keys
from wardbook.operators.joins import join_group_facts
from wardbook.schema import STAY_COLUMNS
from wardbook.workspace import checkpointed, materialized

STATUS_LOADED = "loaded"
REPORT_SCHEMA = (
    "file_id bigint, file_name string, records bigint, status string, reason string"
)


class ExportValidationResult(NamedTuple):
    """A report with each file's status and rejection reason, plus the rows of the loaded files."""

    report: DataFrame
    stays: DataFrame


def validate_exports(
    lines: DataFrame,
    date_formats: Sequence[str] = DATE_FORMATS,
    lookup_stored_stays: Callable[[DataFrame], DataFrame] | None = None,
) -> ExportValidationResult:
    """Validate numbered CSV lines, as if the files were loaded in ascending ``file_id`` order.

    A file's status is the first of these that applies:

    - ``bad_header``: its header does not name exactly the table's columns;
    - ``bad_line``: a record has malformed quoting or extra fields;
    - ``bad_value``: a value is invalid for its column;
    - ``bad_key``: an id is missing, duplicated, already stored, or in an earlier loaded file;
    - ``loaded``.

    Dates are parsed with ``date_formats``; pass ``[AUTO_DETECT]`` to detect the format per file.
    ``lookup_stored_stays`` returns the stored stays that might share an id with the given rows.
    The CSV text is parsed once, and later steps read only the typed columns they need.
    """
    headers = checkpointed(
        read_headers(lines).withColumn("header_fault", _header_error())
    )
    raw_records = parse_records(lines, headers.filter(isnull("header_fault")))
    if AUTO_DETECT in date_formats:
        raw_records = with_detected_formats(raw_records, "file_id", "line_no")
    records = materialized(cast_stay_columns(raw_records, date_formats))
    files = checkpointed(
        headers.join(_find_record_errors(records), "file_id", "left").select(
            "file_id",
            "file_name",
            "records",
            coalesce("header_fault", "fault").alias("fault"),
        )
    )

    valid_records = _filter_by_files(records, files.filter(isnull("fault")))
    stored_df = lookup_stored_stays(valid_records) if lookup_stored_stays else None
    error = coalesce("fault", _key_error())
    report = checkpointed(
        files.join(
            validate_batch_keys(valid_records, "file_id", stored_df), "file_id", "left"
        ).select(
            "file_id",
            "file_name",
            "records",
            coalesce(error["status"], lit(STATUS_LOADED)).alias("status"),
            error["reason"].alias("reason"),
        )
    )
    loaded_records = _filter_by_files(
        records, report.filter(col("status") == STATUS_LOADED)
    )
    return ExportValidationResult(report, loaded_records.select(*STAY_COLUMNS))


def _filter_by_files(records: DataFrame, files: DataFrame) -> DataFrame:
    return join_group_facts(records, files.select("file_id"), ["file_id"])


def _error_struct(status: str, reason: Column) -> Column:
    return struct(lit(status).alias("status"), reason.alias("reason"))


def _header_error() -> Column:
    checks = build_header_checks()
    column_lists = (
        checks[f"{kind}_columns"] for kind in ("missing", "unknown", "repeated")
    )
    reason = format_string(
        "columns missing: [%s], unknown: [%s], repeated: [%s]", *column_lists
    )
    return when(~checks["header_ok"], _error_struct("bad_header", reason))


def _find_record_errors(records: DataFrame) -> DataFrame:
    """Return each file's ``fault``: its first malformed line, or else its first invalid value."""
    is_malformed = col("malformed")
    error = when(
        is_malformed,
        _error_struct(
            "bad_line",
            format_string("line %d: broken quoting or surplus fields", "line_no"),
        ),
    ).otherwise(
        _error_struct("bad_value", format_string("line %d: %s", "line_no", "faults"))
    )
    return (
        records.filter(is_malformed | (col("faults") != ""))
        .groupBy("file_id")
        .agg(min_by(error, struct(~is_malformed, "line_no")).alias("fault"))
    )


def _key_error() -> Column:
    count_cols = ["null_ids", "repeated_ids", "stored_ids"]
    reason = format_string(
        "patient ids missing: %d, repeated: %d, already loaded: %d", *count_cols
    )
    return when(~col("accepted"), _error_struct("bad_key", reason))
