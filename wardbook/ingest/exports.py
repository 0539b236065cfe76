"""Parse the lines of CSV exports into string columns named after the table schema.

Input is ``file_id, line_no, line_text``, with one record per line. A file's first line is its
header, and column order and spelling may differ between files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    isnull,
    lit,
    lower,
    regexp_replace,
    sort_array,
    transform,
    translate,
    when,
)

from wardbook.functions.csv_fields import split_fields
from wardbook.ingest.conform import nullify_missing_tokens
from wardbook.operators.joins import join_group_facts
from wardbook.schema import STAY_COLUMNS
from wardbook.workspace import checkpointed

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header ``names`` and its number of ``records``.

    Names are lower-cased with spaces replaced by underscores; ``names`` is null if the quoting is
    malformed. Any extra columns in ``lines`` are treated as file metadata and preserved.
    """
    file_cols = [name for name in lines.columns if name not in ("line_no", "line_text")]
    file_window = Window.partitionBy("file_id")
    line_counts = (
        lines.groupBy(
            *file_cols, when(col("line_no") == 1, col("line_text")).alias("header")
        )
        .agg(
            F.min("line_no").alias("header_line"),
            count_if(col("line_text") != "").alias("filled_lines"),
        )
        .withColumn("filled_lines", F.sum("filled_lines").over(file_window))
        .withColumn(
            "is_lowest", col("header_line") == F.min("header_line").over(file_window)
        )
    )
    files = checkpointed(line_counts.filter("is_lowest"))

    # Line 1 is captured as a grouping key, so only files that start later need a second scan.
    missing_headers = files.filter(isnull("header")).select(
        "file_id", col("header_line").alias("line_no")
    )
    if not missing_headers.isEmpty():
        header_lines = join_group_facts(lines, missing_headers, ["file_id", "line_no"])
        files = files.join(
            header_lines.select("file_id", "line_text"), "file_id", "left"
        )
        files = files.withColumn("header", coalesce("header", "line_text"))

    header_text = regexp_replace("header", f"^{BYTE_ORDER_MARK}", "")
    names = transform(split_fields(header_text), _normalize_column_name)
    return files.select(
        *file_cols,
        "header_line",
        when(header_text == "", array()).otherwise(names).alias("names"),
        (col("filled_lines") - (col("header") != "").cast("long")).alias("records"),
    )


def build_header_checks() -> dict[str, Column]:
    """Return validation expressions for the output of :func:`read_headers`, keyed by name."""
    names = coalesce("names", array())
    expected = lit(list(STAY_COLUMNS))
    duplicates = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )

    def format_names(column_names: Column) -> Column:
        return array_join(sort_array(array_distinct(column_names)), ",")

    return {
        "column_names": array_join(names, ","),
        "missing_columns": format_names(array_except(expected, names)),
        "unknown_columns": format_names(array_except(names, expected)),
        "repeated_columns": format_names(duplicates),
        "header_ok": sort_array(names) == sort_array(expected),
    }


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each file's header columns, along with any missing, unknown or duplicate ones."""
    checks = (check.alias(name) for name, check in build_header_checks().items())
    return read_headers(lines).select("file_id", *checks)


def parse_records(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse each record into string columns. Missing-value tokens and absent fields become null.

    A record is flagged ``malformed``, with all stay columns null, if it has more fields than its
    header or either has invalid quoting. If ``headers`` is given, only those files are parsed.
    """
    if headers is None:
        headers = read_headers(lines)
    column_positions = headers.select(
        "file_id",
        "header_line",
        array_size("names").alias("width"),
        *(
            (array_position("names", name) - 1).cast("int").alias(name)
            for name in STAY_COLUMNS
        ),
    )
    non_empty_lines = lines.filter(col("line_text") != "").select(
        "file_id", "line_no", "line_text"
    )
    is_valid = coalesce(array_size("fields") <= col("width"), lit(False))
    parsed_lines = (
        join_group_facts(non_empty_lines, column_positions, ["file_id"])
        .filter(col("line_no") > col("header_line"))
        .withColumn("fields", split_fields(col("line_text")))
        .withColumns(
            {name: when(is_valid, get("fields", col(name))) for name in STAY_COLUMNS}
        )
    )
    records = parsed_lines.select(
        "file_id", "line_no", *STAY_COLUMNS, (~is_valid).alias("malformed")
    )
    return nullify_missing_tokens(records)


def _normalize_column_name(field: Column) -> Column:
    return translate(lower(field), " ", "_")
