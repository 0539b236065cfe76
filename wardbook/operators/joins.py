"""Skew-aware joins that check a DataFrame's actual size before broadcasting it.

Spark cannot know the size of an aggregate until it has run, and by then it has also shuffled the
other side of the join. The small side is therefore materialised and counted first, and is broadcast
if it is within the session's ``spark.sql.autoBroadcastJoinThreshold``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wardbook.workspace import checkpointed

# Maximum number of keys treated as hot. Any other key holds a negligible share of the rows.
MOST_HOT_GROUPS = 50_000

# A key is hot when it appears at least 20 times in a 0.1% sample: about 20,000 rows or more.
PROBE_FRACTION = 0.001
PROBE_HITS = 20

# The Bloom filter uses one 64-bit word per few keys, capped at 8 MB including the word indices.
KEYS_PER_WORD = 4
MOST_FILTER_WORDS = 500_000

# Fixed size of each value in a broadcast, excluding the contents of strings and arrays.
SLOT_BYTES = 8
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, StructType)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to stored or checkpointed ``rows`` if they fit within the threshold."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def join_group_facts(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group ``facts`` onto ``rows`` without shuffling a hot key into a single task.

    ``facts`` has at most one row per key, and ``how`` is ``inner``, ``left`` or ``left_anti``.
    The join is null-safe. If ``facts`` is small, it is broadcast whole. Otherwise only the facts
    for hot keys are broadcast, so their rows are never shuffled, and other keys use a shuffle join.
    Hot keys are detected by random sampling, which affects the join strategy but not the result.
    """
    facts = checkpointed(facts)
    if is_broadcastable(facts):
        return join_null_safe(rows, broadcast(facts), keys, how)

    hot_keys = find_hot_keys(
        rows.select(*keys).sample(PROBE_FRACTION, seed=0), keys, PROBE_HITS
    )
    if hot_keys.isEmpty():
        return join_null_safe(rows, facts, keys, how)
    hot_rows, other_rows = split_by_hot_keys(rows, hot_keys, keys)
    hot_facts, _ = split_by_hot_keys(facts, hot_keys, keys)
    return join_null_safe(hot_rows, broadcast(hot_facts), keys, how).unionByName(
        join_null_safe(other_rows, facts, keys, how)
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return the most frequent keys with at least ``min_rows`` rows, counted in ``hot_rows``."""
    counts = rows.groupBy(*keys).agg(F.count("*").alias("hot_rows"))
    largest_first = counts.filter(col("hot_rows") >= min_rows).orderBy(
        desc("hot_rows"), *keys
    )
    return checkpointed(largest_first.limit(MOST_HOT_GROUPS))


def split_by_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Split ``rows`` into those with a hot key (see :func:`find_hot_keys`) and the rest."""
    return [
        join_null_safe(rows, broadcast(hot_keys), keys, how)
        for how in ("left_semi", "left_anti")
    ]


def split_by_bloom_filter(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Split ``rows`` into those that may match stored ``facts`` on ``keys`` and those that cannot.

    Only a bounded-size Bloom filter is broadcast, and ``rows`` is not shuffled. The first result
    holds every match plus false positives, at a rate of about 1% that rises as the filter
    exceeds its capacity.
    """
    num_words = min(facts.count() // KEYS_PER_WORD + 1, MOST_FILTER_WORDS)
    # Cast to a common type, because equal numbers of different types hash differently.
    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    word_idx = pmod(shiftright(key_hash, 18), lit(num_words))
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (call_function("shiftleft", one, position) for position in positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom = checkpointed(
        facts.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = rows.join(broadcast(bloom), word_idx == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return [
        probed.filter(cond).drop(*bloom.columns) for cond in (might_match, ~might_match)
    ]


class KeySet:
    """The integer keys of an input batch, used to filter tables. Statistics are computed once.

    The ``in_range`` predicate is pushed down to the table scan, and a small set is broadcast to
    avoid shuffling the table. ``rows`` is read several times and should be stored or checkpointed.
    Keys should be unique in the filtered tables; for skewed keys, use :func:`join_group_facts`.
    """

    def __init__(self, rows: DataFrame, key: str):
        keys = rows.select(key).dropna()
        count, min_key, max_key = keys.agg(F.count("*"), F.min(key), F.max(key)).first()
        self.key = key
        self.in_range = col(key).between(min_key, max_key) if count else lit(False)
        can_broadcast = count * SLOT_BYTES <= _get_broadcast_threshold(
            rows.sparkSession
        )
        self._keys = broadcast(keys) if can_broadcast else keys.distinct()

    def matching(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in the set."""
        return table.filter(self.in_range).join(self._keys, self.key, "left_semi")

    def others(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in the set."""
        return table.join(self._keys, self.key, "left_anti")


def build_matrix_grid(row_headers: DataFrame, column_headers: DataFrame) -> DataFrame:
    """Cross join row headers and column headers to build the cells of a matrix report.

    Both sides are aggregates. Column headers are hashed into one bucket per shuffle partition and
    row headers are replicated to every bucket, so neither side needs to fit in one executor.
    """
    num_buckets = int(row_headers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_buckets = sequence(lit(0), lit(num_buckets - 1))
    bucket = pmod(F.hash(*column_headers.columns), lit(num_buckets))
    return (
        row_headers.withColumn("_block", explode(all_buckets))
        .join(column_headers.withColumn("_block", bucket), "_block")
        .drop("_block")
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the broadcast threshold.

    The size in bytes is estimated only when the row count alone is inconclusive.
    """
    threshold = _get_broadcast_threshold(rows.sparkSession)
    if rows.select().offset(threshold // (SLOT_BYTES * len(rows.columns))).take(1):
        return False
    if not any(
        isinstance(field.dataType, _VARIABLE_LENGTH_TYPES) for field in rows.schema
    ):
        return True
    row_bytes = _estimate_bytes(struct("*"), rows.schema)
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _get_broadcast_threshold(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if threshold.startswith("-"):
        return 0
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        threshold
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    slot = lit(SLOT_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value, slot, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
        return coalesce(array_bytes, slot)
    if isinstance(data_type, (StringType, BinaryType)):
        return slot + coalesce(octet_length(value), lit(0))
    return slot
