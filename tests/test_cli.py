"""End-to-end tests for the CLI. All records are synthetic."""

from pathlib import Path

import pytest

from tests.support import (
    CSV_HEADER,
    change,
    create_df,
    to_sorted_tuples,
    stay,
    write_data_folder,
    write_files,
)
from wardbook.cli import main
from wardbook.registry import QUERIES
from wardbook.sources.jdbc import JdbcDatabase


@pytest.fixture
def wardbook(database, capsys):
    def run_cli(*args):
        main(["--database", database.folder, "--name", database.name, *map(str, args)])
        return capsys.readouterr().out

    return run_cli


def test_load_update_and_export(wardbook, database, tmp_path):
    csv_files = {
        "good.csv": [CSV_HEADER, "1,5.1.2023,9.1.2023,Flu", "2"],
        "bad.csv": [CSV_HEADER, "x"],
    }
    write_data_folder(
        tmp_path,
        pending_stays=[{"batch_id": 1, **stay(3)}, {"batch_id": 77, **stay(1)}],
        stay_changes=[change(1, "void", "2025-04-01", 2)],
    )
    load_output = wardbook(
        "load", write_files(tmp_path / "in", csv_files), "--date-format", "d.M.yyyy"
    )
    assert "patient_id: not_a_number" in load_output
    assert "|77 " in wardbook("append", tmp_path / "pending_stays.parquet")
    wardbook("merge", tmp_path / "stay_changes.parquet")
    assert to_sorted_tuples(database.read("stays").select("patient_id")) == [(1,), (3,)]

    assert "Winter" in wardbook("captions")
    assert "health_insurance_amount" in wardbook("describe", "stays")
    lookup_sql = "SELECT diagnosis FROM stays WHERE patient_id = :id"
    assert "Flu" in wardbook("sql", lookup_sql, "--parameters", '{"id": 1}')
    wardbook("fit", "length_of_stay", tmp_path / "model", "2024-01-01")
    assert "predicted_days" in wardbook("score", "length_of_stay", tmp_path / "model")
    wardbook("export-csv", tmp_path / "out")
    assert any(
        "2023-01-05" in file.read_text() for file in (tmp_path / "out").glob("*.csv")
    )


def test_query_and_stream(wardbook, database, tmp_path, awkward_dir):
    assert "Net_Revenue" in wardbook("query", "net_revenue", awkward_dir)
    feed_dir = write_files(tmp_path / "feed", {})
    with pytest.raises(SystemExit, match="needs --stays"):
        wardbook("stream", "net_revenue", feed_dir)
    wardbook(
        "stream", "net_revenue", feed_dir, "--stays", f"{awkward_dir}/stays.parquet"
    )
    yearly, monthly = (
        database.read(name).groupBy() for name in ("net_revenue", "monthly_revenue")
    )
    assert yearly.sum("net_revenue").first() == monthly.sum("net_revenue").first()


def test_profile_before_loading(wardbook, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["Feedback,Doctor", "4.5,NA", "4,Oak"]}
    )
    rows = [
        line.replace(" ", "") for line in wardbook("profile", input_dir).splitlines()
    ]
    assert {
        "|1|feedback|2|2|decimal|",
        "|1|doctor|2|1|text|",
        "|1|test|2|0|empty|",
    } < set(rows)


def test_jdbc_import_export_and_sync(spark, settings, wardbook, tmp_path):
    with pytest.raises(SystemExit, match="jdbc.url"):
        wardbook("import-jdbc", "legacy")
    jdbc_db = JdbcDatabase.embedded(spark)
    stays_df = create_df(spark, "stays", [stay(1, doctor="Oak")])
    jdbc_db.publish(stays_df, "legacy")
    settings("spark.wardbook.jdbc.url", jdbc_db.url)
    assert "Oak" in wardbook("import-jdbc", "legacy")
    wardbook("export-jdbc", "mirror")
    assert to_sorted_tuples(jdbc_db.read("mirror")) == to_sorted_tuples(stays_df)
    write_data_folder(tmp_path, stay_changes=[change(1, "void", "2025-04-01", 1)])
    assert "deleted" in wardbook(
        "sync-jdbc", "mirror", tmp_path / "stay_changes.parquet"
    )
    assert jdbc_db.read("mirror").isEmpty()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
