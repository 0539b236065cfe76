"""Tests for atomic table publishing with immutable data files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import to_sorted_tuples
from wardbook import workspace
from wardbook.operators import key_ranges
from wardbook.sources import catalog
from wardbook.sources.database import Database


def ids(df):
    return [row_id for row_id, in to_sorted_tuples(df.select("id"))]


def publish(database, table, df):
    with database.next_release() as txn:
        txn.replace(table, df)


def populate_table(database, table, df):
    with database.next_release() as txn:
        txn.create(table, df.schema, key="id")
        txn.append(table, df)


@pytest.fixture
def ranges_of_ten(monkeypatch):
    monkeypatch.setattr(key_ranges, "LEAST_RANGE_ROWS", 10)
    monkeypatch.setattr(key_ranges, "RANGE_ROWS_PER_RANGE", 0)


def test_interrupted_transaction_commits_nothing(spark, database):
    populate_table(database, "one", spark.range(2))
    with pytest.raises(InterruptedError), database.next_release() as txn:
        txn.append("one", spark.range(2, 4))
        txn.replace("two", spark.range(1))
        assert ids(txn.read("one")) == [0, 1, 2, 3]
        assert ids(database.read("one")) == [0, 1]
        raise InterruptedError
    assert (
        ids(database.read("one")) == ids(spark.table(f"{database.name}.one")) == [0, 1]
    )
    assert "two" not in database.current()


def test_readers_have_snapshot_isolation(spark, database):
    publish(database, "one", spark.range(2))
    snapshot_df = database.read("one")
    publish(database, "one", spark.range(5, 6))
    assert (ids(snapshot_df), ids(database.read("one"))) == ([0, 1], [5])


def test_second_concurrent_commit_fails(spark, database):
    with pytest.raises(FileExistsError), database.next_release() as stale_txn:
        stale_txn.replace("one", spark.range(1))
        publish(database, "one", spark.range(7, 8))
    assert ids(database.read("one")) == [7]


def test_append_matches_columns_by_name(spark, database):
    with database.next_release() as txn:
        txn.create("pairs", "id bigint, name string", key="id")
        txn.append("pairs", spark.sql("SELECT 'a' AS name, 1 AS id"))
        with pytest.raises(ValueError, match="has the columns"):
            txn.append("pairs", spark.range(1))
    assert to_sorted_tuples(database.read("pairs")) == [(1, "a")]


def test_lookup_and_upsert_touch_only_affected_partitions(
    spark, database, ranges_of_ten
):
    populate_table(database, "one", spark.range(100).withColumn("mark", lit("old")))
    expected = dict.fromkeys(range(100), "old")
    for low, high in ((2, 95), (14, 75), (3, 55)):
        partitions_before = set(database.current().parts["one"].values())
        keys_df = spark.range(low, high + 1, high - low)
        with database.next_release() as txn:
            assert len(txn.look_up("one", keys_df).inputFiles()) == 2
            updates_df = spark.range(low, low + 1).withColumn("mark", lit("new"))
            txn.upsert("one", updates_df, withdrawn=keys_df)
        expected[low] = "new"
        del expected[high]
        assert (
            len(partitions_before),
            len(partitions_before - set(database.current().parts["one"].values())),
        ) == (10, 2)
        assert to_sorted_tuples(spark.table(f"{database.name}.one")) == sorted(
            expected.items()
        )
    assert to_sorted_tuples(database.read("one")) == sorted(expected.items())


def test_range_partition_is_split_on_growth_and_dropped_when_empty(
    spark, database, ranges_of_ten
):
    populate_table(database, "one", spark.range(5))
    populate_table(database, "one", spark.range(5, 40))
    assert len(database.current().parts["one"]) == 4
    with database.next_release() as txn:
        txn.upsert("one", spark.range(0), withdrawn=spark.range(25))
    assert len(database.current().parts["one"]) == 2
    populate_table(database, "one", spark.range(-(2**63), -(2**63) + 1))
    assert ids(spark.table(f"{database.name}.one")) == [-(2**63), *range(25, 40)]
    assert ids(database.current().read_up_to("one", 26)) == [-(2**63), 25, 26]


def test_catalog_reflects_schema_changes_and_dropped_tables(spark, database):
    table = f"{database.name}.one"
    populate_table(database, "one", spark.range(1))
    assert spark.table(table).columns == ["id"]
    publish(database, "one", spark.range(1))
    publish(database, "one", spark.range(1).withColumn("more", lit(1)))
    assert spark.table(table).columns == ["id", "more"]
    with database.next_release() as txn:
        txn.drop("one")
    assert not [
        entry for entry in spark.catalog.listTables(database.name) if entry.namespace
    ]


def test_folder_can_be_registered_under_another_database_name(spark, database):
    publish(database, "one", spark.range(2))
    Database(spark, database.folder, f"{database.name}_again").register()
    assert ids(spark.table(f"{database.name}_again.one")) == [0, 1]


def test_unregister_does_not_drop_managed_table(spark, database):
    database.register()
    spark.range(3).write.saveAsTable(f"{database.name}.theirs")
    with pytest.raises(ValueError, match="not as an external table"):
        catalog.unregister_table(spark, f"{database.name}.theirs")
    assert ids(spark.table(f"{database.name}.theirs")) == [0, 1, 2]


def test_database_path_supports_spaces_and_quotes(spark, database, tmp_path):
    special_path_db = Database(
        spark, str(tmp_path / "St. Anne's ward 7"), database.name
    )
    populate_table(special_path_db, "one", spark.range(0, 4, numPartitions=2))
    with special_path_db.next_release() as txn:
        txn.upsert("one", spark.range(9, 10), withdrawn=spark.range(1))
    assert (
        ids(special_path_db.read("one"))
        == ids(spark.table(f"{special_path_db.name}.one"))
        == [1, 2, 3, 9]
    )


@pytest.mark.parametrize("name", ["../up", "a b", "x; DROP", "Upper", ""])
def test_rejects_unsafe_table_names(spark, database, name):
    with pytest.raises(ValueError, match="must be lower-case"):
        publish(database, name, spark.range(1))


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert workspace.new_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_its_own_intermediate_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = workspace.checkpointed(spark.range(2))
    files_before = set(checkpoint_dir.rglob("part-*"))
    with workspace.scratch_scope(spark):
        persist_fns = [workspace.checkpointed, workspace.materialized]
        workspace.run_concurrently(
            spark, lambda persist_fn: persist_fn(spark.range(2)), persist_fns
        )
        assert set(checkpoint_dir.rglob("part-*")) > files_before
    assert set(checkpoint_dir.rglob("part-*")) == files_before
    assert ids(existing_df) == [0, 1]


def test_checkpoints_use_directory_from_session_config(
    spark, settings, monkeypatch, tmp_path
):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.wardbook.shared")
    settings("spark.wardbook.shared", str(tmp_path))
    assert ids(workspace.checkpointed(spark.range(2))) == [0, 1]
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.wardbook.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(spark)
