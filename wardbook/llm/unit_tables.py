"""Count text units, such as words, across a corpus and sum per-unit values for each document.

A unit table grows with the corpus, so only its most frequent rows are broadcast. These cover
nearly all occurrences; each document's rare units are resolved by joining against the table.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from wardbook.llm.batches import iter_text_chunks, segment_sums
from wardbook.llm.tables import top_k_by_count, materialize

MOST_BROADCAST_UNITS = 2**19
MAX_BROADCAST_UNIT_LENGTH = 64
_BATCH_BYTES = 4 * 2**20


class UnitExtractor(NamedTuple):
    """A unit's Spark type, and a function that maps texts to units and per-text offsets."""

    type: str
    of: Callable[[list[bytes]], tuple[pa.Array, np.ndarray]]


def hash_long_words(words: pa.Array) -> pa.Array:
    """Replace each word that is too long to broadcast with a space-prefixed SHA-256 digest.

    Otherwise a long URL repeated in every footer would become a hot key in the rare-unit join.
    """
    too_long = pc.greater(pc.binary_length(words), MAX_BROADCAST_UNIT_LENGTH)
    digests = [
        b" " + hashlib.sha256(word).digest()
        for word in words.filter(too_long).to_pylist()
    ]
    if not digests:
        return words
    return pc.replace_with_mask(words, too_long, pa.array(digests, words.type))


def count_units(docs: DataFrame, extractor: UnitExtractor) -> DataFrame:
    """Return ``(unit, seen, trained)``: counts over all ``docs`` and those not ``held_out``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held_out in (False, True):
                texts = batch["text"].filter(pc.equal(batch["held_out"], held_out))
                for _, chunk in iter_text_chunks(texts, _BATCH_BYTES):
                    unit, seen = pc.value_counts(extractor.of(chunk)[0]).flatten()
                    trained = pc.multiply(seen, int(not held_out))
                    yield pa.record_batch(
                        [unit, seen, trained], ["unit", "seen", "trained"]
                    )

    schema = f"unit {extractor.type}, seen long, trained long"
    partial_counts = docs.select("text", "held_out").mapInArrow(count_partition, schema)
    return materialize(
        partial_counts.groupBy("unit").agg(
            *(F.sum(c).alias(c) for c in ("seen", "trained"))
        )
    )


def sum_unit_values(
    docs: DataFrame, tables: Mapping[str, tuple[UnitExtractor, DataFrame]]
) -> DataFrame:
    """Replace the ``text`` column with one ``(units, known, total)`` struct per table.

    Each table is the output of :func:`count_units` plus a ``value`` column. ``known`` counts the
    document's units that occur in the training set, and ``total`` sums the values of all its units.
    """
    extractors = {name: extractor for name, (extractor, _) in tables.items()}
    frequent_units_bc = docs.sparkSession.sparkContext.broadcast(
        {name: _collect_frequent_units(table) for name, (_, table) in tables.items()}
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"], _BATCH_BYTES):
                result = batch[rows].drop_columns("text")
                for name, extractor in extractors.items():
                    sums = _sum_frequent_units(
                        *extractor.of(chunk), frequent_units_bc.value[name]
                    )
                    result = result.append_column(name, sums)
                yield result

    schema = docs.drop("text").schema
    for name, extractor in extractors.items():
        fields = f"units long, known long, total double, rare array<{extractor.type}>"
        schema = schema.add(name, schema.fromDDL(fields))
    # The generated row ids are safe join keys because they are materialized before any read.
    with_row_ids = docs.mapInArrow(sum_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    sums = partial_sums = materialize(with_row_ids)
    frequent_units_bc.unpersist()
    for name, (_, table) in tables.items():
        rare_sums = (
            partial_sums.select("row", explode(f"{name}.rare").alias("unit"))
            .join(table, "unit")
            .groupBy("row")
            .agg(
                count_if(col("trained") > 0).alias("known"),
                F.sum("value").alias("total"),
            )
        )
        merged_fields = [
            (col(name)[c] + zeroifnull(c)).alias(c) for c in ("known", "total")
        ]
        merged = struct(f"{name}.units", *merged_fields)
        sums = (
            sums.join(rare_sums, "row", "left")
            .withColumn(name, merged)
            .drop("known", "total")
        )
    return sums.drop("row")


def _collect_frequent_units(table: DataFrame) -> pa.Table:
    if dict(table.dtypes)["unit"] == "binary":
        table = table.filter(length("unit") <= MAX_BROADCAST_UNIT_LENGTH)
    frequent = top_k_by_count(table, "seen", MOST_BROADCAST_UNITS)
    return frequent.select(
        "unit", (col("trained") > 0).alias("known"), "value"
    ).toArrow()


def _sum_frequent_units(
    units: pa.Array, doc_offsets: np.ndarray, frequent: pa.Table
) -> pa.Array:
    indices = (
        pc.index_in(units, frequent["unit"].combine_chunks()).fill_null(-1).to_numpy()
    )
    known, total = (
        segment_sums(np.append(frequent[name].to_numpy(), 0)[indices], doc_offsets)
        for name in ("known", "value")
    )
    misses = np.flatnonzero(indices < 0)
    rare = pa.ListArray.from_arrays(
        np.searchsorted(misses, doc_offsets), units.take(misses)
    )
    return pa.StructArray.from_arrays(
        [np.diff(doc_offsets), known, total, rare], ["units", "known", "total", "rare"]
    )
