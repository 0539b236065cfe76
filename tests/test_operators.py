"""Compare the skew-resistant operators with naive reference implementations."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, spark_partition_id

from tests.support import assert_same_rows, to_sorted_tuples, to_tuples
from wardbook.operators import turns
from wardbook.operators.components import find_component_roots
from wardbook.operators.joins import KeySet, build_matrix_grid, join_group_facts
from wardbook.operators.ordering import with_running_totals
from wardbook.operators.quantiles import exact_percentiles
from wardbook.operators.turns import find_rejected_batches


@pytest.fixture
def skewed(spark):
    """Return 300 rows skewed toward the "hot" and null group keys, with a tail of rare keys."""
    rng = random.Random(3)
    rows = [
        {
            "id": row_id,
            "group": rng.choice(["hot", "hot", "hot", None, f"rare {row_id % 40}"]),
            "amount": rng.randrange(-5, 20),
            "note": rng.choice([None, f"note {row_id}"]),
        }
        for row_id in rng.sample(range(300), 300)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def create_pairs_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(zip(*rows)), columns))


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("groups", [["group"], []])
def test_running_totals_match_native_window(skewed, groups):
    window = Window.partitionBy(*groups).orderBy("id")
    expected = skewed.select(
        "*",
        F.sum("amount").over(window).alias("total"),
        lead("note").over(window).alias("next"),
    )
    result = with_running_totals(
        skewed, groups, ["id"], {"total": "amount"}, {"next": "note"}
    )
    assert_same_rows(result, expected)


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_split_hot_key_across_partitions(skewed):
    result = with_running_totals(skewed, ["group"], ["id"], {"total": "amount"})
    rows = to_tuples(result.select("group", "total", spark_partition_id()))
    assert len({partition_id for group, _, partition_id in rows if group == "hot"}) > 1


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_group_facts_matches_every_row_in_group(spark, skewed, how):
    facts = {None: 1, "rare 1": 2, "rare 2": 3, "rare 3": 4, "absent": 5}
    joined = join_group_facts(
        skewed, create_pairs_df(spark, facts.items(), "group", "fact"), ["group"], how
    )
    expected = [
        (row_id, facts.get(group))
        for row_id, group in to_tuples(skewed.select("id", "group"))
        if how == "left" or group in facts
    ]
    assert to_sorted_tuples(joined.select("id", "fact")) == sorted(expected)


@pytest.mark.usefixtures("either_size")
def test_key_set_splits_matched_and_unmatched_rows(spark):
    keys = KeySet(spark.createDataFrame(pa.table({"id": [3, 3, None, 5, 99]})), "id")
    assert to_sorted_tuples(keys.matching(spark.range(7))) == [(3,), (5,)]
    assert to_sorted_tuples(keys.others(spark.range(7))) == [
        (0,),
        (1,),
        (2,),
        (4,),
        (6,),
    ]


def test_matrix_grid_is_cartesian_product(spark):
    grid = build_matrix_grid(spark.range(3).toDF("row"), spark.range(40).toDF("column"))
    assert to_sorted_tuples(grid) == [
        (row, column) for row in range(3) for column in range(40)
    ]


def test_percentiles_use_nearest_rank(skewed):
    amounts_by_group = {}
    for group, amount in to_sorted_tuples(skewed.select("group", "amount")):
        amounts_by_group.setdefault(group, []).append(amount)
    result = exact_percentiles(skewed, ["group"], "amount", {"p25": 25, "p100": 100})
    assert set(to_tuples(result)) == {
        (group, len(values), values[(len(values) - 1) // 4], values[-1])
        for group, values in amounts_by_group.items()
    }


def test_connected_components_handle_long_shuffled_chains(spark):
    nodes = random.Random(5).sample(range(400), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(nodes[0], nodes[0]), (nodes[9], nodes[8]), (nodes[300], nodes[397])]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert to_sorted_tuples(
        find_component_roots(create_pairs_df(spark, edges, "a", "b"))
    ) == sorted(expected)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("shape", ["chain", "resends", "tangle"])
def test_rejected_batches_match_sequential_processing(spark, shape):
    rng = random.Random(11)
    generate_keys = {
        "chain": lambda batch: {batch, batch + 1},
        "resends": lambda batch: set(range(batch // 4 * 10, batch // 4 * 10 + 8)),
        "tangle": lambda batch: set(rng.sample(range(20), 3)),
    }[shape]
    batches = {batch: generate_keys(batch) for batch in range(14)}
    accepted_keys, rejected = set(), []
    for batch, keys in batches.items():
        if accepted_keys & keys:
            rejected.append((batch,))
        else:
            accepted_keys |= keys
    batch_keys = [(batch, key) for batch, keys in batches.items() for key in keys]
    assert (
        to_sorted_tuples(
            find_rejected_batches(create_pairs_df(spark, batch_keys, "batch", "key"))
        )
        == rejected
    )


@pytest.mark.usefixtures("either_size")
def test_hot_key_conflicts_avoid_sequential_fallback(spark, monkeypatch):
    monkeypatch.delattr(turns, "_refused_in_turn")
    batch_keys = [(batch, 0) for batch in range(200)] + [(199, 1), (200, 1)]
    rejected_df = find_rejected_batches(
        create_pairs_df(spark, batch_keys, "batch", "key")
    )
    assert to_sorted_tuples(rejected_df) == [(batch,) for batch in range(1, 200)]
