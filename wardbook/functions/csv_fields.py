"""Split a CSV line into RFC 4180 fields.

Spark's CSV reader silently repairs malformed quoting and assumes that all files in a folder share
one column order. Exports with malformed quoting must be rejected, and column order varies by file,
so these expressions are used instead. The patterns never backtrack, regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
VALID_LINE_PATTERN = rf"^(?>{FIELD_PATTERN})(?:,(?>{FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split the line into an array of unquoted fields; return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(VALID_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
