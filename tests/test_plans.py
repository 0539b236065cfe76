"""Tests for physical plans: column pruning, pushdown, scan counts, broadcasts and codegen size."""

import re

import pytest
from pyspark.sql.functions import lit, udf

from wardbook.analyses import panels
from wardbook.ingest import exports
from wardbook.ingest.conform import cast_stay_columns
from wardbook.ingest.exports import parse_records
from wardbook.operators.joins import broadcast_if_small
from wardbook.plans.dashboard import PANELS, refresh_dashboard
from wardbook.registry import QUERIES
from wardbook.sources.inputs import read_exports, read_stays

# Methods above this bytecode size are interpreted, not JIT-compiled, and run several times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PANELS)
def test_panel_uses_single_scan_with_column_pruning(spark, sample_dir, plan_of, name):
    plan = plan_of(getattr(panels, name)(read_stays(spark, sample_dir)))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) <= 3
    assert not re.search("Python|Join|SinglePartition", plan)


@pytest.mark.parametrize("name", PANELS)
def test_panel_avoids_sort_aggregate(spark, sample_dir, plan_of, name):
    assert "SortAggregate" not in plan_of(
        getattr(panels, name)(read_stays(spark, sample_dir))
    )


@pytest.fixture
def counted_stays(spark, awkward_dir):
    """Return the stays DataFrame and a function that reports its scan count."""
    stays = read_stays(spark, awkward_dir)
    rows_scanned = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda _: rows_scanned.add(1) or True, "boolean")
    return (
        stays.filter(counting_udf("patient_id")),
        lambda: rows_scanned.value / stays.count(),
    )


def test_dashboard_scans_stays_three_times(counted_stays, database):
    stays, get_scan_count = counted_stays
    refresh_dashboard(stays, database)
    assert get_scan_count() == 3


def test_exceeding_pivot_limit_raises_after_one_scan(counted_stays, database, settings):
    stays, get_scan_count = counted_stays
    settings("spark.sql.pivotMaxValues", 1)
    with pytest.raises(ValueError, match="more than 1 bed types"):
        refresh_dashboard(stays, database)
    assert get_scan_count() == 1


def test_read_headers_avoids_sort_aggregate(spark, sample_dir, plan_of, monkeypatch):
    monkeypatch.setattr(exports, "checkpointed", lambda df: df)
    assert "SortAggregate" not in plan_of(
        exports.read_headers(read_exports(spark, sample_dir))
    )


def test_broadcast_size_estimate_includes_string_lengths(spark, settings, plan_of):
    settings("spark.sql.autoBroadcastJoinThreshold", "1kb")
    small_df, large_df = (
        spark.range(2).select(lit("x" * size).alias("text")) for size in (500, 510)
    )
    assert "broadcast" in plan_of(broadcast_if_small(small_df), "extended")
    assert "broadcast" not in plan_of(broadcast_if_small(large_df), "extended")


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    def get_pushed_filters(name):
        return str(
            re.findall(r"PushedFilters: .*", plan_of(QUERIES[name](spark, sample_dir)))
        )

    assert "GreaterThanOrEqual(admit_date,2023-01-01)" in get_pushed_filters(
        "sql_query"
    )


@pytest.mark.parametrize(
    ("threshold", "hinted"), [("1kb", True), ("799b", False), ("-1", False)]
)
def test_broadcast_hint_respects_session_threshold(
    spark, settings, plan_of, threshold, hinted
):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert (
        "broadcast" in plan_of(broadcast_if_small(spark.range(100)), "extended")
    ) == hinted


def test_parsing_stays_under_jit_limit_and_avoids_shuffle(
    spark, settings, sample_dir, plan_of
):
    settings("spark.sql.adaptive.enabled", False)
    plan = plan_of(
        cast_stay_columns(parse_records(read_exports(spark, sample_dir))), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < HUGE_METHOD_LIMIT
    )
    assert "Exchange hashpartitioning" not in plan
