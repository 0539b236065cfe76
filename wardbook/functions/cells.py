"""Parse raw cell text. Values are not trimmed, and invalid input never raises an error."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, regexp_replace, when
from pyspark.sql.types import DataType, FloatType

# Tokens that spreadsheets and pandas use for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Patterns end in \z because $ would also accept a trailing newline.
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]++(?:\.[0-9]++)?\z"

DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# Regex per date format token. Single-letter tokens match one or two digits; year 0 is invalid.
_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)(?<y>[0-9]{4})",
    "MM": "(?<M>[0-9]{2})",
    "M": "(?<M>[0-9]{1,2})",
    "dd": "(?<d>[0-9]{2})",
    "d": "(?<d>[0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def cell_text(cell: Column) -> Column:
    """Return the cell's text, or null if it is a missing-value token."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def parse_date(text: Column, forms: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the text with the first format that yields a valid date; return null if none does.

    A format consists of ``yyyy``, ``MM`` or ``M``, ``dd`` or ``d``, literal characters, and
    optional time fields (``HH`` or ``H``, ``mm`` and ``ss``), which are discarded.
    """

    def parse_with_format(fmt: str) -> Column:
        tokens = re.findall("y+|M+|d+|H+|m+|s+|.", fmt)
        regex = "".join(
            _DATE_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
        )
        if sorted(re.findall(r"\(\?<(.)>", regex)) != ["M", "d", "y"]:
            raise ValueError(
                f"the date form {fmt!r} must have a year, a month and a day"
            )
        pattern = rf"^{regex}\z"
        ymd_text = when(
            text.rlike(pattern), regexp_replace(text, pattern, "${y}-${M}-${d}")
        )
        return ymd_text.try_cast("date")

    return coalesce(*map(parse_with_format, forms))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal as ``data_type``; return null for other text or on overflow.

    Integer types are rounded to the nearest integer, with ties away from zero.
    """
    numeric_text = when(text.rlike(DECIMAL_PATTERN), text)
    if isinstance(data_type, FloatType):
        return finite_or_null(numeric_text.try_cast(data_type))
    return numeric_text.try_cast("decimal(20,0)").try_cast(data_type)


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return when(F.abs(number) < float("inf"), number)
