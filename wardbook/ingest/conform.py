"""Cast raw string columns to the table schema and report validation errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, length, lit, struct, when

from wardbook.functions.cells import (
    DATE_FORMATS,
    DECIMAL_PATTERN,
    cell_text,
    parse_date,
    parse_number,
)
from wardbook.ingest.date_forms import AUTO_DETECT, parse_with_detected_format
from wardbook.operators.joins import join_group_facts
from wardbook.schema import DATE_COLUMNS, MAX_LABEL_LENGTHS, STAY_COLUMNS, STAY_SCHEMA

# Admission and discharge dates must parse; an unparseable follow-up date means "no follow-up".
STRICT_DATE_COLUMNS = ("admit_date", "discharge_date")
LENIENT_DATE_COLUMN = "followup_date"


class MalformedDateError(ValueError):
    """Raised when an admission or discharge date cannot be parsed."""


def nullify_missing_tokens(records: DataFrame) -> DataFrame:
    """Replace missing-value tokens in the stay columns with nulls."""
    return records.withColumns({name: cell_text(col(name)) for name in STAY_COLUMNS})


def cast_stay_columns(
    records: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Cast the stay columns and list each row's errors in ``faults`` (empty for valid rows).

    Missing values must already be null. Errors are formatted as ``column: problem``. Other columns
    pass through. If ``date_formats`` is ``[AUTO_DETECT]``, ``records`` must include the detected
    format columns.
    """
    text_cols = {name: col(f"{name}_text") for name in STAY_COLUMNS}
    errors = (
        _cell_error(name, text_cols[name], col(name), prefix=f"{name}: ")
        for name in STAY_COLUMNS
        if name != LENIENT_DATE_COLUMN
    )
    return (
        records.withColumns({f"{name}_text": col(name) for name in STAY_COLUMNS})
        .withColumns(
            {
                name: _cast_cell(name, text_cols[name], date_formats)
                for name in STAY_COLUMNS
            }
        )
        .select(*records.columns, concat_ws("; ", *errors).alias("faults"))
    )


def find_invalid_cells(staged: DataFrame) -> DataFrame:
    """Return one row per numeric or label cell that violates the schema, with its ``problem``."""
    checks = []
    for name in (name for name in STAY_COLUMNS if name not in DATE_COLUMNS):
        text = cell_text(col(name))
        error = _cell_error(name, text, _cast_cell(name, text))
        checks.append(
            struct(text.alias("cell_text"), error.alias("problem")).alias(name)
        )
    return (
        staged.select("row_id", *checks)
        .unpivot("row_id", None, "column_name", "check")
        .select("row_id", "column_name", "check.*")
        .filter(col("problem").isNotNull())
    )


def parse_stay_dates(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Parse admission and discharge dates, flagging all rows of any sheet with a malformed date.

    With ``strict``, a malformed date raises :class:`MalformedDateError` instead.
    """
    admit, discharge = (cell_text(col(name)) for name in STRICT_DATE_COLUMNS)
    parsed_rows = staged.select(
        "row_id",
        "sheet_id",
        parse_date(admit).alias("admit_date"),
        parse_date(discharge).alias("discharge_date"),
        (admit.isNotNull() & parse_date(admit).isNull()).alias("admit_malformed"),
        (discharge.isNotNull() & parse_date(discharge).isNull()).alias(
            "discharge_malformed"
        ),
    )
    is_malformed = col("admit_malformed") | col("discharge_malformed")
    if strict:
        if row := parsed_rows.filter(is_malformed).first():
            column = "admit_date" if row.admit_malformed else "discharge_date"
            raise MalformedDateError(
                f"sheet {row.sheet_id}, row {row.row_id}: malformed {column}"
            )
        return parsed_rows.withColumn("sheet_refused", lit(False))

    sheet_flags = parsed_rows.groupBy("sheet_id").agg(
        bool_or(is_malformed).alias("sheet_refused")
    )
    return join_group_facts(parsed_rows, sheet_flags, ["sheet_id"])


def parse_followup_dates(staged: DataFrame) -> DataFrame:
    """Parse follow-up dates, distinguishing ``missing`` from unparseable (``coerced``) values."""
    text = cell_text(col(LENIENT_DATE_COLUMN))
    parsed = parse_date(text)
    outcome = (
        when(text.isNull(), "missing")
        .when(parsed.isNull(), "coerced")
        .otherwise("parsed")
    )
    return staged.select(
        "row_id", parsed.alias(LENIENT_DATE_COLUMN), outcome.alias("outcome")
    )


def _cast_cell(
    name: str, text: Column, date_formats: Sequence[str] = DATE_FORMATS
) -> Column:
    if name in MAX_LABEL_LENGTHS:
        return text
    if name in DATE_COLUMNS:
        return (
            parse_with_detected_format(name, text)
            if AUTO_DETECT in date_formats
            else parse_date(text, date_formats)
        )
    return parse_number(text, STAY_SCHEMA[name].dataType)


def _cell_error(name: str, text: Column, value: Column, prefix: str = "") -> Column:
    if name in MAX_LABEL_LENGTHS:
        return when(length(text) > MAX_LABEL_LENGTHS[name], f"{prefix}too_long")
    cast_failed = text.isNotNull() & value.isNull()
    if name in DATE_COLUMNS:
        return when(cast_failed, f"{prefix}malformed_date")
    range_error = when(text.rlike(DECIMAL_PATTERN), f"{prefix}out_of_range")
    return when(cast_failed, range_error.otherwise(f"{prefix}not_a_number"))
