"""Check that the dashboard and analyst script publish the same rows as the standalone queries."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, create_df, to_sorted_tuples, stay, to_tuples
from wardbook.analyses.highlights import build_highlights
from wardbook.plans import ad_hoc, dashboard
from wardbook.sources.database import Database
from wardbook.sources.inputs import read_stays


@pytest.fixture(scope="module")
def published(spark, awkward_dir):
    """Return a database whose dashboard has been overwritten by a second refresh."""
    database = Database.scratch(spark, "published")
    dashboard.refresh_dashboard(
        create_df(spark, "stays", [stay(1, bed_occupancy="Cot")]), database
    )
    dashboard.refresh_dashboard(read_stays(spark, awkward_dir), database)
    return database


@pytest.fixture(scope="module")
def report(spark, awkward_dir):
    """Return the results database after running the analyst report twice."""
    results_db = Database.scratch(spark, "report")
    for stays in (create_df(spark, "stays", [stay(1)]), read_stays(spark, awkward_dir)):
        ad_hoc.run_script(ad_hoc.ANALYST_REPORT, {"stays": stays}, results_db)
    return results_db


def test_derived_table_and_slices_match_source_panels(published):
    workload = published.read("doctor_workload")
    assert_same_rows(
        published.read(dashboard.BED_TABLE), published.read("bed_occupancy")
    )
    assert_same_rows(
        published.read("doctor_workload_2023"), workload.filter("Years = 2023")
    )
    assert_same_rows(
        published.read("doctor_workload_2022_2024"),
        workload.filter("Years IN (2022, 2024)"),
    )


def test_script_rebuilds_bed_table(spark, report):
    rebuilt_df = spark.table(f"{report.name}_work.bed_occupancy_analysis")
    assert_same_rows(rebuilt_df, report.read("bed_occupancy"))


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "SELECT 'a;\\';', \"b;\" AS `c;`",
        "-- it's; fine\nSELECT /* ; */ r'\\'",
        "SELECT '--'",
    ]
    assert (
        ad_hoc.split_statements(";\n".join([*statements, "", "-- the end"]))
        == statements
    )


def test_script_results_are_materialized_in_statement_order(database, tmp_path):
    script = tmp_path / "script.sql"
    script.write_text("""
        CREATE TABLE marks USING parquet AS SELECT 1 AS mark;
        SELECT * FROM marks;
        INSERT INTO marks VALUES (2);
        -- result: later
        WITH doubled AS (SELECT mark * 2 AS mark FROM marks) SELECT * FROM doubled;
        DROP TABLE marks
        """)
    assert ad_hoc.run_script(script, {}, database) == ["result_1", "later"]
    assert to_tuples(database.read("result_1")) == [(1,)]
    assert to_sorted_tuples(database.read("later")) == [(2,), (4,)]


def test_failed_script_publishes_nothing(spark, database, tmp_path):
    script = tmp_path / "script.sql"
    script.write_text("SELECT 1 AS one; DROP TABLE nowhere")
    with pytest.raises(AnalysisException):
        ad_hoc.run_script(script, {}, database)
    assert database.current().number == 0
    assert spark.catalog.currentDatabase() == "default"


def test_parameter_binding_prevents_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    stays = create_df(spark, "stays", [stay(1, doctor=payload), stay(2, doctor="x")])
    query = "SELECT patient_id FROM stays WHERE doctor = :name"
    assert to_tuples(
        ad_hoc.run_sql(spark, query, {"stays": stays}, {"name": payload})
    ) == [(1,)]
