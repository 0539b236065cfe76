"""Test column expressions against hand-computed values and Python reference implementations.

Malformed inputs are synthetic.
"""

import csv
import io
import itertools
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import FloatType, IntegerType, LongType

from tests.support import to_tuples
from wardbook.functions.cells import MISSING_TOKENS, cell_text, parse_date, parse_number
from wardbook.functions.csv_fields import split_fields
from wardbook.functions.exact import rounded_percent, rounded_ratio
from wardbook.functions.labels import (
    label_key,
    register_label_key,
    normalize_label_text,
)


@pytest.fixture
def readings(spark):
    def evaluate(column_fn, texts):
        df = spark.createDataFrame(pa.table({"text": list(texts)}))
        return dict(to_tuples(df.select("text", column_fn(col("text")))))

    return evaluate


def test_label_key_only_lowercases_and_strips_diacritics(spark, readings):
    expected = {
        "CT Scan": "ct scan",
        " Flu ": " flu ",
        "ÉDEMA": "edema",
        "E\u0301dema": "edema",
        "Ёлка Й": "елка и",
        "İệ": "ie",
        "Straße Øł": "straße øł",
        "한글": "한글",
        "": "",
    }
    register_label_key(spark)
    assert readings(label_key, expected) == expected
    assert readings(lambda text: expr("label_key(text)"), expected) == expected
    assert {text: normalize_label_text(text) for text in expected} == expected


def test_label_key_matches_unicode_decomposition(readings):
    letters = [
        chr(code_point)
        for code_point in range(0xC0, 0x2000)
        if chr(code_point).isalpha()
    ]
    for letter, key in readings(label_key, map(str.lower, letters)).items():
        decomposed = unicodedata.normalize("NFD", letter)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        assert unicodedata.normalize("NFD", key) == unaccented


def test_ratio_and_percent_use_exact_half_up_rounding(spark):
    pairs = [
        *itertools.product(range(-203, 204, 2), [-200, -8, 3, 8, 160, 200]),
        (5 * 10**15 - 1, 10**18),
        (5 * 10**15, 10**18),
        (2**63 - 1, 2**62),
    ]
    df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["n", "d"]))
    result_df = df.select("*", rounded_ratio("n", "d"), rounded_percent("n", "d"))
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        for n, d, ratio, percent in to_tuples(result_df):
            assert ratio == float((Decimal(n) / d).quantize(Decimal("0.01")))
            assert percent == float((Decimal(100 * n) / d).quantize(Decimal("0.01")))


def test_rounded_ratio_returns_null_for_zero_denominator(spark):
    assert to_tuples(spark.range(1).select(rounded_ratio(lit(5), "id"))) == [(None,)]


def test_cell_text_returns_null_only_for_exact_missing_tokens(readings):
    near_misses = ["na", " NA", "NONE", "-", " "]
    assert set(readings(cell_text, MISSING_TOKENS).values()) == {None}
    assert readings(cell_text, near_misses) == {text: text for text in near_misses}


def test_parse_date_accepts_only_valid_iso_or_us_dates(readings):
    invalid_dates = [
        "2023-02-29",
        "2023-1-5",
        "13/1/2023",
        "1/2/23",
        "0000-01-01",
        "2023-01-05\n",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "1/2/2023": date(2023, 1, 2),
        "12/31/2023": date(2023, 12, 31),
        **dict.fromkeys(invalid_dates),
    }
    assert readings(parse_date, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            IntegerType(),
            {"900.7": 901, "-2.5": -3, "+007": 7, "0.4" + "9" * 60: 0, "0" * 60: 0},
        ),
        (
            IntegerType(),
            {"2147483647.4": 2**31 - 1, "2147483647.5": None, "9" * 45: None},
        ),
        (IntegerType(), dict.fromkeys(["1e3", "1.", ".5", " 1", "1,200", "١٢"])),
        (
            LongType(),
            {"-9223372036854775808.4": -(2**63), "9223372036854775807.5": None},
        ),
        (FloatType(), {"4.5": 4.5, "9" * 39: None, "Infinity": None, "4.5f": None}),
    ],
)
def test_parse_number_accepts_only_plain_decimals_in_type_range(
    readings, data_type, expected
):
    assert readings(lambda text: parse_number(text, data_type), expected) == expected


def test_split_fields_round_trips_csv_writer_output(readings):
    expected = {}
    for fields in itertools.product(["", "a", '"', ",", ' "b", ', "\\"], repeat=3):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
            expected[buffer.getvalue()] = list(fields)
    assert readings(split_fields, expected) == expected


def test_split_fields_returns_null_for_malformed_quoting(readings):
    malformed_lines = ['"open', 'a"b', '"a"b', '"a" ,b', ' "a"', 'a,"b""']
    assert readings(split_fields, malformed_lines) == dict.fromkeys(malformed_lines)


def parse_csv_line_reference(line):
    """Parse an RFC 4180 line with a state machine, returning None for malformed quoting."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_on_all_short_lines(readings):
    lines = [
        "".join(chars)
        for size in range(9)
        for chars in itertools.product('a,"', repeat=size)
    ]
    assert readings(split_fields, lines) == {
        line: parse_csv_line_reference(line) for line in lines
    }


def test_split_fields_handles_very_long_lines(readings):
    line = '"' + 'a""' * 50_000 + '"' + ",b" * 50_000
    assert readings(split_fields, [line])[line] == ['a"' * 50_000, *["b"] * 50_000]
