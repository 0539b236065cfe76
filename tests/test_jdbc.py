"""Tests for publishing tables over JDBC, using an embedded Derby database."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, change, create_df, stay
from wardbook.sources import jdbc
from wardbook.sources.jdbc import JdbcDatabase


@pytest.fixture
def target(spark):
    return JdbcDatabase.embedded(spark)


@pytest.fixture
def table():
    return f"stays_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def double_writes(monkeypatch):
    """Return a function that makes the next N JDBC writes commit twice, simulating task retries."""

    def inject_duplicate_writes(num_writes):
        original_write = DataFrameWriter.jdbc
        remaining = iter(range(num_writes))

        def write_with_duplicates(writer, url, table_name, properties):
            original_write(writer, url, table_name, properties=properties)
            if next(remaining, None) is not None:
                original_write(
                    writer, url, table_name, mode="append", properties=properties
                )

        monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)

    return inject_duplicate_writes


def test_publish_overwrites_existing_table(spark, target, table):
    target.publish(create_df(spark, "stays", [stay(1), stay(2)]), table)
    stays_df = create_df(
        spark, "stays", [stay(n, doctor=" Ёж ") for n in (-(2**63), 2, 3, 2**63 - 1)]
    )
    target.publish(stays_df, table)
    assert_same_rows(target.read(table), stays_df)


def test_task_retry_does_not_duplicate_rows(spark, target, table, double_writes):
    stays_df = create_df(spark, "stays", [stay(1), stay(2)])
    double_writes(1)
    target.publish(stays_df, table)
    assert_same_rows(target.read(table), stays_df)


def test_failed_publish_preserves_existing_table(spark, target, table, double_writes):
    existing_df = create_df(spark, "stays", [stay(1)])
    target.publish(existing_df, table)
    double_writes(jdbc.MAX_STAGING_ATTEMPTS)
    with pytest.raises(RuntimeError, match="was not replaced"):
        target.publish(create_df(spark, "stays", [stay(2)]), table)
    assert_same_rows(target.read(table), existing_df)


@pytest.mark.parametrize("row", [stay(1), stay(None), stay(2, bed_occupancy="x" * 21)])
def test_database_enforces_primary_key_and_length_constraints(
    spark, target, table, row
):
    existing_df = create_df(spark, "stays", [stay(9)])
    target.publish(existing_df, table)
    with pytest.raises(
        Py4JJavaError, match="SQLIntegrityConstraintViolation|SQLDataException"
    ):
        target.publish(create_df(spark, "stays", [stay(1), row]), table)
    assert_same_rows(target.read(table), existing_df)


def test_reads_connection_settings_from_session_config(spark, settings, target, table):
    assert JdbcDatabase.from_settings(spark) is None
    # The credentials are fake. Derby uses a separate default schema for each user.
    for name, value in {
        "url": target.url,
        "user": "clerk",
        "password": "made-up",
    }.items():
        settings(jdbc.JDBC_CONF_PREFIX + name, value)
    settings(jdbc.JDBC_CONF_PREFIX + "connections", 20)
    assert JdbcDatabase.from_settings(spark).connections == 20
    stays_df = create_df(spark, "stays", [stay(1)])
    JdbcDatabase.from_settings(spark).publish(stays_df, table)
    assert_same_rows(spark.read.jdbc(target.url, f"clerk.{table}"), stays_df)
