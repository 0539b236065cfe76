"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook import schema
from wardbook.definitions import load_sql_definitions
from wardbook.operators import joins, key_ranges, ordering

SCHEMAS = {
    "stays": schema.STAY_SCHEMA,
    "stay_changes": schema.CHANGE_SCHEMA,
    "pending_stays": schema.PENDING_SCHEMA,
    "staged_rows": schema.STAGED_SCHEMA,
    "export_lines": schema.EXPORT_LINE_SCHEMA,
}

CSV_HEADER = ",".join(schema.STAY_COLUMNS)


@contextmanager
def tiny_size_limits(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so that a few rows exercise the code paths for very large inputs."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "16b",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, ExitStack() as exit_stack:
        patch.setattr(joins, "MOST_HOT_GROUPS", 2)
        patch.setattr(joins, "PROBE_FRACTION", 1.0)
        patch.setattr(joins, "PROBE_HITS", 3)
        patch.setattr(ordering, "LARGE_GROUP_ROWS", 3)
        patch.setattr(key_ranges, "LEAST_RANGE_ROWS", 60)
        patch.setattr(key_ranges, "RANGE_ROWS_PER_RANGE", 1)
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
            exit_stack.callback(spark.conf.unset, name)
        yield


def stay(patient_id: int | None, **values) -> dict:
    """Build a stay record. Dates may be ISO strings; omitted columns are treated as null."""
    parsed_dates = {
        name: date.fromisoformat(value)
        for name, value in values.items()
        if name.endswith("_date") and isinstance(value, str)
    }
    return {"patient_id": patient_id, **values, **parsed_dates}


def change(
    change_id: int, change_type: str, timestamp: str, patient_id: int, **values
) -> dict:
    """Build a change record. ``received_at`` defaults to ``timestamp`` unless set in ``values``."""
    event_time = datetime.fromisoformat(timestamp)
    return {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": event_time,
        "received_at": event_time,
        **stay(patient_id, **values),
    }


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table from the rows, using the schema of the named input table."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from the rows, using the schema of the named input table."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet; tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files from a mapping of file name to lines."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def shown(label: str) -> str:
    """Return a DuckDB select expression that maps a label column to its canonical spelling."""
    return f"min({label}) OVER (PARTITION BY strip_accents(lower({label}))) AS {label}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name, table_schema in SCHEMAS.items():
            relation = connection.read_parquet(f"{data_dir}/{name}.parquet")
            relation.project(", ".join(table_schema.names)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL definition in DuckDB."""
    return run_sql(load_sql_definitions()[query_name], data_dir)


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(data).columns)))


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first. Floats may be inexact, so they only break ties."""

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=lambda i: is_float[i])
        return [(row[i] is not None, row[i]) for i in column_order]

    table = _to_arrow(data)
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(to_tuples(table), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def measure_shuffle(df: DataFrame, metric: str) -> int:
    """Execute the DataFrame and sum a metric over its shuffle exchanges. AQE must be disabled."""

    def sum_metric(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    assert plan.nodeName() != "AdaptiveSparkPlan"
    return sum_metric(plan)


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected
