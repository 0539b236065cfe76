"""Spans of a text, found, listed and redacted with built-in functions alone.

A span is a struct ``(kind, start, end)`` that counts code points from 0, the end excluded.
"""

import codecs
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from wardbook.llm.arrays import let, prefix_scan

CONTEXT_CHARS = 32


def span(kind: Column, start: Column, end: Column) -> Column:
    """One span."""
    return struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, as ``(start, end, value, before, after)``.

    ``before`` and ``after`` are a little context, which stops at the neighbouring match. Places
    follow from the lengths of the matches and of the gaps, so the text is read twice at most. The
    pattern must not match the empty text.
    """

    def located(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return transform(
            prefix_scan(steps, operator.add),
            lambda end, at: struct(
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                right(gaps[at], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[at + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(size(values) == 0, array()).otherwise(
            let(split(text, pattern), lambda gaps: located(values, gaps))
        ),
    )


def sort_distinct_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Distinct spans by start, then by the place of their kind in ``kinds``."""
    ranked = transform(
        spans,
        lambda one: struct(
            one.start, array_position(lit(list(kinds)), one.kind), one.alias("span")
        ),
    )
    return let(
        sort_array(ranked)["span"],
        lambda ordered: F.filter(
            ordered, lambda one, at: ~one.eqNullSafe(get(ordered, at - 1))
        ),
    )


def format_spans(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each run of overlapping spans, which come by start."""

    def rebuilt(wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The decoder swallows one leading byte-order mark, which must not be the text's own.
            piece = substring(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

        def up_to(one: Column, at: Column) -> Column:
            done = coalesce(get(reach, at - 1), lit(0))
            mark = format_string("[%s]", upper(one.kind))
            return when(one.start >= done, concat(between(done, one.start), mark))

        rest = between(element_at(reach, -1), length(text))
        return concat(array_join(transform(spans, up_to), ""), rest)

    # With four bytes to each code point, a piece is cut out without walking the text before it.
    changed = let(
        encode(text, "UTF-32"),
        lambda wide: let(
            prefix_scan(spans["end"], greatest), lambda reach: rebuilt(wide, reach)
        ),
    )
    return when(size(spans) > 0, changed).otherwise(text)
