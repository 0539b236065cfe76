"""Case- and accent-insensitive label comparison.

Labels are stored as entered. Two spellings match when their normalized *keys* are equal: the text
lower-cased and stripped of combining marks. Spaces and all other characters are significant. Keys
are plain strings rather than collated ones, which keeps hash aggregation and hash joins available.
"""

import unicodedata
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    when,
)

COMBINING_MARK_PATTERN = r"\p{M}"
END_OF_ALPHABETIC_PLANES = 0x20000


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character).startswith("M")


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return all precomposed lower-case letters and their base letters, as parallel strings."""
    base_letters = {}
    for letter in filter(
        unicodedata.decomposition, map(chr, range(END_OF_ALPHABETIC_PLANES))
    ):
        base, *marks = unicodedata.normalize("NFD", letter)
        if (
            marks
            and all(map(_is_combining_mark, marks))
            and not _is_combining_mark(base)
            and letter == letter.lower()
        ):
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())


def label_key(label: Column | str) -> Column:
    """Return the label's normalized key. ASCII text skips accent stripping."""
    lowered = lower(label)
    unaccented = translate(lowered, *_build_accent_translation())
    is_ascii = octet_length(label) == length(label)
    return when(is_ascii, lowered).otherwise(
        regexp_replace(unaccented, COMBINING_MARK_PATTERN, "")
    )


def normalize_label_text(label: str) -> str:
    """Compute :func:`label_key` for a Python string, without running a Spark job."""
    unaccented = label.lower().translate(str.maketrans(*_build_accent_translation()))
    return "".join(
        character for character in unaccented if not _is_combining_mark(character)
    )


def register_label_key(spark: SparkSession) -> None:
    """Make ``label_key(text)`` available to the session's SQL."""
    accented, unaccented = _build_accent_translation()
    translate_expr = f"translate(lower(label), '{accented}', '{unaccented}')"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION label_key(label STRING) RETURNS STRING
        RETURN CASE WHEN octet_length(label) = length(label) THEN lower(label)
                    ELSE regexp_replace({translate_expr}, r'{COMBINING_MARK_PATTERN}', '') END
        """)
