"""Where personal data may lie: strict rules, loose generators, and the features of a candidate."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from wardbook.llm.arrays import let, total
from wardbook.llm.spans import matches, span

# Possessive quantifiers and lookbehinds keep matching linear-time on very long runs of characters.
EMAIL_PATTERN = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# (kind, pattern) pairs that deliberately favor recall over precision.
CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)\w++)++",
    ),
    ("ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}"),
    ("card", r"[0-9]{12,}"),
    ("card", r"[0-9]{4}(?:[ .-][0-9]{4,6}){2,3}"),
    ("phone", r"\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2}"),
    ("phone", r"\(?[0-9]{3,5}\)?[ ./-]{0,2}[0-9]{3,4}[ .-]?[0-9]{3,}"),
    ("phone", r"0[0-9](?:[ .][0-9]{2}){4}"),
    ("national_id", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4,}"),
    ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
    ("birth_date", r"[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}"),
)
KINDS = tuple(dict.fromkeys(kind for kind, _ in CANDIDATE_PATTERNS))

# Format patterns are counted within a candidate; context patterns match the lowercased text around it.
FORMAT_FEATURE_PATTERNS = (
    "[0-9]",
    "[A-Za-z]",
    " ",
    "-",
    r"\.",
    ":",
    "[(+]",
    "^0",
    "^[3-6]",
)
LEFT_CONTEXT_PATTERNS = (
    r"\b(?:card|visa|amex|carte|karte|tarjeta)\b",
    r"\b(?:call|phone|tel|mobile|fax|telefon|téléphone|teléfono)\b",
    r"\b(?:ssn|social security|tax id|passport)\b",
    r"\b(?:born|birth|dob|geboren|naissance|nacimiento)\b",
    r"\b(?:order|invoice|isbn|sku|serial|tracking|ticket|version|timestamp|part|total)\b",
    r"\w\z",
    r"[0-9][).:/-]?[ .:/-]\z",
    r"[$€£#=]\s?\z",
)
RIGHT_CONTEXT_PATTERNS = (
    r"^\w",
    r"^[.:/-][0-9]",
    r"^ [0-9]",
    r"^ ?(?:bytes|ms|km|usd|eur|units)\b",
)


def find_base_matches(text: Column) -> Column:
    """Return ``(span, match)`` for each email, IP, card or phone number passing its strict rule."""

    def find_valid(
        kind: str, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        return _tag_matches(
            kind, F.filter(matches(text, pattern), lambda match: is_valid(match.value))
        )

    numeric_matches = concat(
        find_valid("ip", IP_PATTERN, _is_ipv4_address),
        find_valid(
            "card", CARD_PATTERN, lambda value: let(_digits(value), _is_card_number)
        ),
        find_valid(
            "phone", PHONE_PATTERN, lambda value: length(_digits(value)).between(9, 15)
        ),
    )
    emails = _tag_matches("email", matches(text, EMAIL_PATTERN))
    return concat(
        _matches_or_empty(text.contains("@"), emails),
        _matches_or_empty(text.rlike("[0-9]"), numeric_matches),
    )


def generate_candidates(text: Column) -> Column:
    """Return ``(span, features)`` for every candidate pattern match, including overlapping ones."""
    obfuscated_emails, *numeric_matches = (
        _tag_matches(kind, matches(text, pattern))
        for kind, pattern in CANDIDATE_PATTERNS
    )
    candidates = concat(
        _matches_or_empty(
            text.contains("[at]") | text.contains("(at)"), obfuscated_emails
        ),
        _matches_or_empty(text.rlike("[0-9]"), concat(*numeric_matches)),
    )
    return transform(
        candidates,
        lambda c: struct(c.span.alias("span"), _extract_features(c).alias("features")),
    )


def _extract_features(candidate: Column) -> Column:
    match = candidate.match
    features = [
        *(candidate.span.kind == kind for kind in KINDS),
        length(match.value),
        *(
            regexp_count(match.value, lit(pattern))
            for pattern in FORMAT_FEATURE_PATTERNS
        ),
        let(_digits(match.value), _is_card_number),
        *(lower(match.before).rlike(pattern) for pattern in LEFT_CONTEXT_PATTERNS),
        *(lower(match.after).rlike(pattern) for pattern in RIGHT_CONTEXT_PATTERNS),
    ]
    return array(*(feature.cast("double") for feature in features))


def _tag_matches(kind: str, match_array: Column) -> Column:
    return transform(
        match_array,
        lambda m: struct(
            span(lit(kind), m.start, m.end).alias("span"), m.alias("match")
        ),
    )


def _matches_or_empty(condition: Column, match_array: Column) -> Column:
    return when(condition, match_array).otherwise(array())


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(digits: Column) -> Column:
    """Return whether ``digits`` is 12 to 19 digits long and passes the Luhn check."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    checksum = total(transform(split(reverse(digits), ""), apply_luhn_weight))
    return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)
