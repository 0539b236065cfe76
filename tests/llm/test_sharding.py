"""Tests for histogram-sort sharding: shard balance, sort order and contiguous slots."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpus import collect_by_doc_id, create_documents_df, generate_text
from tests.support import to_sorted_tuples
from wardbook.llm import queries
from wardbook.llm.sharding import shard_by_bytes, write_shards


def get_shard_sizes(assignments):
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    shards = defaultdict(list)
    for shard, slot, size in sorted(assignments):
        assert slot == len(shards[shard])
        shards[shard].append(size)
    return [sum(sizes) for sizes in shards.values()]


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, data_dir):
    texts = [None, "", *(generate_text(n % 1500, n % 1500 % 9) for n in range(2000))]
    assignments = collect_by_doc_id(
        queries.balanced_shards(spark, data_dir(texts)), "shard", "slot", "size"
    )
    sizes = [len((text or "").encode()) + 1 for text in texts]
    assert [assignments[n][2] for n in range(len(texts))] == sizes
    assert get_shard_sizes(assignments.values()) == pytest.approx(
        [sum(sizes) / 8] * 8, abs=4 * max(sizes)
    )
    assert len({(text, assignments[n][0]) for n, text in enumerate(texts)}) == len(
        set(texts)
    )


def test_skewed_text_is_spread_across_shards_and_partitions(spark):
    docs_df = create_documents_df(
        spark, [generate_text(n if n % 3 else 0, 5) for n in range(3000)]
    )
    sharded_df = shard_by_bytes(docs_df, range_bytes=5000)
    assignments = collect_by_doc_id(sharded_df, "shard", "slot", "size").values()
    assert get_shard_sizes(assignments) == pytest.approx(
        [sum(row[2] for row in assignments) / 8] * 8, rel=0.01
    )
    assert (
        max(
            row[1] for row in sharded_df.groupBy(spark_partition_id()).count().collect()
        )
        < 220
    )


def test_written_shards_are_sorted_and_balanced_for_non_uniform_keys(spark, tmp_path):
    doc_ids = [
        None,
        -(2**63) + 1,
        *range(-20, 20),
        *(2**n for n in range(6, 63)),
        2**63 - 1,
    ]
    docs_df = create_documents_df(spark, ["x"] * len(doc_ids), doc_ids[::-1])
    write_shards(
        shard_by_bytes(docs_df, 4, col("doc_id"), range_bytes=20), str(tmp_path / "out")
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert [
        n for file in files for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == doc_ids
    written_df = spark.read.parquet(str(tmp_path / "out")).select(
        "shard", "slot", "size"
    )
    assert get_shard_sizes(to_sorted_tuples(written_df)) == [50] * 4


def test_handles_document_larger_than_several_shards(spark):
    sharded_df = shard_by_bytes(
        create_documents_df(spark, ["a", "b" * 100_000, "c"]), range_bytes=1000
    )
    assert (
        sum(
            get_shard_sizes(
                collect_by_doc_id(sharded_df, "shard", "slot", "size").values()
            )
        )
        == 100_005
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicate_rows_are_spread_across_shards_and_partitions(spark, doc_id):
    seeds = [n if n % 3 else 0 for n in range(3000)]
    docs_df = create_documents_df(
        spark, [generate_text(n, 5) for n in seeds], [n or doc_id for n in seeds]
    )
    sharded_df = shard_by_bytes(docs_df, range_bytes=5000)
    rows = to_sorted_tuples(
        sharded_df.select("shard", "slot", "size", "doc_id", spark_partition_id())
    )
    sizes = get_shard_sizes(row[:3] for row in rows)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)
    assert Counter(row[3] for row in rows) == Counter(n or doc_id for n in seeds)
    assert max(Counter(row[4] for row in rows).values()) < 220
