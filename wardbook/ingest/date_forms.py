"""Detect each sheet's date formats, so that exports in non-default formats can be loaded.

For each date column of a sheet, the format is inferred from the first value that matches any known
format, in priority order. An ambiguous first value such as ``1/2/2023`` is therefore parsed month
first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from wardbook.functions.cells import cell_text, parse_date
from wardbook.operators.joins import join_group_facts
from wardbook.schema import DATE_COLUMNS

# Candidate formats, in priority order.
KNOWN_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M/d/yyyy H:mm",
    "d/M/yyyy H:mm",
    "M-d-yyyy",
    "d-M-yyyy",
    "M.d.yyyy",
    "d.M.yyyy",
)

# Sentinel passed in place of explicit date formats to enable per-file detection.
AUTO_DETECT = "detect"


def with_detected_formats(
    records: DataFrame, sheet_col: str, order_col: str
) -> DataFrame:
    """Add ``<column>_form`` for each date column: the format detected for the sheet, or null."""
    format_indices = records.select(
        sheet_col,
        order_col,
        *(_first_matching_format(col(name)).alias(name) for name in DATE_COLUMNS),
    )

    def detect_format(name: str) -> Column:
        format_index = min_by(name, when(isnotnull(name), col(order_col)))
        return get(lit(list(KNOWN_DATE_FORMATS)), format_index).alias(f"{name}_form")

    return join_group_facts(
        records,
        format_indices.groupBy(sheet_col).agg(*map(detect_format, DATE_COLUMNS)),
        [sheet_col],
    )


def parse_with_detected_format(name: str, text: Column) -> Column:
    """Parse the text with the format detected for column ``name``; return null on failure."""
    detected_format = col(f"{name}_form")
    return coalesce(
        *(
            when(detected_format == fmt, parse_date(text, [fmt]))
            for fmt in KNOWN_DATE_FORMATS
        )
    )


def parse_staged_dates(staged: DataFrame) -> DataFrame:
    """Parse the date columns, adding each one's detected ``_form`` and original ``_text``."""
    text_cols = {f"{name}_text": cell_text(col(name)) for name in DATE_COLUMNS}
    date_cols = {
        name: parse_with_detected_format(name, col(f"{name}_text"))
        for name in DATE_COLUMNS
    }
    return (
        with_detected_formats(staged, "sheet_id", "row_id")
        .withColumns(text_cols)
        .withColumns(date_cols)
    )


def build_date_format_report(parsed_rows: DataFrame) -> DataFrame:
    """Summarize :func:`parse_staged_dates` per sheet and date column: format, counts and range."""
    date_structs = [
        struct(
            lit(name).alias("column_name"),
            col(f"{name}_form").alias("date_format"),
            col(f"{name}_text").alias("text"),
            col(name).alias("day"),
        )
        for name in DATE_COLUMNS
    ]
    return (
        parsed_rows.select("sheet_id", inline(array(*date_structs)))
        .groupBy("sheet_id", "column_name", "date_format")
        .agg(
            count("day").alias("parsed"),
            (count("text") - count("day")).alias("unparsed"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )


def _first_matching_format(text: Column) -> Column:
    matches = (parse_date(text, [fmt]).isNotNull() for fmt in KNOWN_DATE_FORMATS)
    return coalesce(*(when(is_match, index) for index, is_match in enumerate(matches)))
