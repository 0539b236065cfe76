"""First-come, first-served conflict resolution: each batch claims all of its keys or none.

A batch is rejected when an earlier *accepted* batch holds one of its keys. A rejected batch holds
no keys, so one decision can depend on a chain of earlier ones. Claims are first reduced to
conflicts between batches. Joins then reject any number of batches that conflict with a batch that
is the earliest for all its keys. Each connected component of the remaining conflicts is resolved
sequentially on an executor.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, xxhash64

from wardbook.operators.components import find_component_roots
from wardbook.operators.joins import join_group_facts
from wardbook.workspace import checkpointed


def find_rejected_batches(claims: DataFrame) -> DataFrame:
    """Return the rejected ``batch`` numbers, given distinct claims as ``(batch, key)`` rows."""
    conflicts = checkpointed(_find_conflicts(claims))
    if conflicts.isEmpty():
        return conflicts.select("batch")
    rejected = checkpointed(_find_directly_rejected(conflicts))
    unresolved = checkpointed(
        _find_conflicts(join_group_facts(conflicts, rejected, ["batch"], "left_anti"))
    )
    return (
        rejected
        if unresolved.isEmpty()
        else rejected.union(_refused_in_turn(unresolved))
    )


def _find_directly_rejected(conflicts: DataFrame) -> DataFrame:
    """Return batches blocked by a batch that has no earlier conflict and is therefore accepted."""
    blocked = conflicts.filter(col("first") < col("batch"))
    undecided = blocked.select(col("batch").alias("first")).distinct()
    return (
        join_group_facts(blocked, undecided, ["first"], "left_anti")
        .select("batch")
        .distinct()
    )


def _refused_in_turn(conflicts: DataFrame) -> DataFrame:
    """Find rejected batches by streaming each connected component through one task, in order."""
    roots = find_component_roots(conflicts.select("batch", "first")).toDF(
        "batch", "root"
    )

    def resolve_conflicts(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for arrow_batch in arrow_batches for row in arrow_batch.to_pylist())
        for _, component in groupby(rows, lambda row: row["group"]):
            claimed_keys, rejected = set(), []
            for batch, batch_claims in groupby(component, lambda row: row["batch"]):
                keys = {row["key"] for row in batch_claims}
                if claimed_keys.isdisjoint(keys):
                    claimed_keys |= keys
                else:
                    rejected.append(batch)
            yield pa.record_batch([pa.array(rejected, pa.int64())], ["batch"])

    return (
        join_group_facts(conflicts, roots, ["batch"], "left")
        .select(coalesce("root", "batch").alias("group"), "batch", "key")
        .repartition("group")
        .sortWithinPartitions("group", "batch")
        .mapInArrow(resolve_conflicts, "batch long")
    )


def _find_conflicts(claims: DataFrame) -> DataFrame:
    """Return ``(batch, key, first)`` rows, keeping one key per set of conflicting batches."""
    digests = {f"digest_{n}": bit_xor(xxhash64(lit(n), "batch")) for n in range(2)}
    key_stats = claims.groupBy("key").agg(
        F.min("batch").alias("first"),
        count("*").alias("batches"),
        *(digest.alias(name) for name, digest in digests.items()),
    )
    by_batch_set = key_stats.filter(col("batches") > 1).groupBy(
        "first", "batches", *digests
    )
    representative_keys = by_batch_set.agg(F.min("key").alias("key")).select(
        "key", "first"
    )
    return join_group_facts(claims.select("batch", "key"), representative_keys, ["key"])
