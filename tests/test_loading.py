"""Tests for loading CSV files and staged rows into the stays table. All records are synthetic."""

import gzip
import os
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    create_df,
    to_sorted_tuples,
    stay,
    to_tuples,
    write_files,
)
from wardbook.ingest.conform import MalformedDateError, parse_stay_dates
from wardbook.plans import end_to_end, load
from wardbook.sources.csv_folder import read_csv_folder, write_csv_folder
from wardbook.sources.inputs import read_exports, read_staged


def get_stored_ids(database):
    return [
        patient_id
        for patient_id, in to_sorted_tuples(database.read("stays").select("patient_id"))
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    files = {
        "b.csv": [CSV_HEADER, *(f"{i},,,Flu" * (i % 7 > 0) for i in range(400))],
        "a.csv": [CSV_HEADER],
        "notes.txt": ["not an export"],
    }
    folder = write_files(tmp_path / "exports", files)
    (tmp_path / "exports" / "c +%é.csv.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    files["c +%é.csv.gz"] = ["one", "two"]
    for name in files:
        os.utime(tmp_path / "exports" / name, (1_700_000_000,) * 2)
    settings("spark.sql.files.maxPartitionBytes", 300)
    lines_df = read_csv_folder(spark, folder)
    settings("spark.sql.files.maxPartitionBytes", 700)
    assert to_sorted_tuples(lines_df) == [
        (file_id, name, line_no, text)
        for file_id, name in enumerate(["a.csv", "b.csv", "c +%é.csv.gz"], start=1)
        for line_no, text in enumerate(files[name], start=1)
    ]


def test_read_exports_accepts_raw_csv_files(spark, tmp_path):
    write_files(tmp_path / "exports", {"a.csv": [CSV_HEADER]})
    assert to_tuples(read_exports(spark, str(tmp_path))) == [
        (1, "a.csv", 1, CSV_HEADER)
    ]


def test_folder_without_csv_files_raises_and_preserves_table(spark, database, tmp_path):
    load.store_stays(create_df(spark, "stays", [stay(9)]), database)
    with pytest.raises(FileNotFoundError, match="no CSV exports"):
        load.load_csv_folder(
            write_files(tmp_path / "in", {"notes.txt": ["hello"]}), database
        )
    assert get_stored_ids(database) == [9]


def test_load_report_lists_rejected_files_with_reasons(database, tmp_path):
    reversed_header = ",".join(
        reversed(CSV_HEADER.upper().replace("_", " ").split(","))
    )
    files = {
        "1.csv": [
            CSV_HEADER,
            '1,2023-01-05,1/9/2023,Flu,ICU,MRI,"Oak, ""Doc""",soon,4.5,900.5,NA',
        ],
        "2.csv": ["\ufeff" + reversed_header, ",,,,,,,,,,2", ""],
        "3.csv": [CSV_HEADER.replace("doctor", "test") + ",ward", "3"],
        "4.csv": [CSV_HEADER, "4,2023-02-30", '5,"open'],
        "5.csv": [CSV_HEADER, "6", "7,2023-02-30,,,,,,,,2147483648"],
        "6.csv": [CSV_HEADER, "8", "1.0"],
        "7.csv": [CSV_HEADER, "8"],
    }
    stays = load.load_csv_folder(write_files(tmp_path / "in", files), database)
    first_stay = stay(
        1, admit_date="2023-01-05", discharge_date="2023-01-09", diagnosis="Flu"
    )
    first_stay |= {"bed_occupancy": "ICU", "test": "MRI", "doctor": 'Oak, "Doc"'}
    first_stay |= {"feedback": 4.5, "billing_amount": 901}
    assert_same_rows(
        stays, create_df(database.spark, "stays", [first_stay, stay(2), stay(8)])
    )
    assert to_sorted_tuples(
        database.read(load.LOAD_REPORT).drop("file_id", "records")
    ) == [
        ("1.csv", "loaded", None),
        ("2.csv", "loaded", None),
        (
            "3.csv",
            "bad_header",
            "columns missing: [doctor], unknown: [ward], repeated: [test]",
        ),
        ("4.csv", "bad_line", "line 3: broken quoting or surplus fields"),
        (
            "5.csv",
            "bad_value",
            "line 3: admit_date: malformed_date; billing_amount: out_of_range",
        ),
        ("6.csv", "bad_key", "patient ids missing: 0, repeated: 0, already loaded: 1"),
        ("7.csv", "loaded", None),
    ]


def test_interrupted_load_preserves_table_and_rerun_overwrites_it(
    spark, database, tmp_path, stop_before_publishing
):
    load.store_stays(create_df(spark, "stays", [stay(9)]), database)
    folder = write_files(tmp_path / "in", {"a.csv": [CSV_HEADER, "1", "2"]})
    with stop_before_publishing():
        load.load_csv_folder(folder, database)
    assert get_stored_ids(database) == [9]
    load.load_csv_folder(folder, database)
    assert get_stored_ids(database) == [1, 2]


def test_pipeline_resumes_and_skips_completed_steps(
    spark, database, tmp_path, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    def run_pipeline():
        return to_tuples(end_to_end.csv_folder_to_dashboard(folder, database))

    folder = write_files(
        tmp_path / "in", {"a.csv": [CSV_HEADER, "1,2023-01-05"], "b.csv": ["?"]}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "write_dashboard", interrupt)
        run_pipeline()
    loaded_parts = database.current().parts["stays"]

    summary = run_pipeline()
    assert database.current().parts["stays"] == loaded_parts
    assert {("vet_files", "bad_header", 1), ("load_table", "stays", 1)} < set(summary)

    completed_version = database.current().number
    with monkeypatch.context() as patch:
        patch.setattr(end_to_end, "read_csv_folder", interrupt)
        assert sorted(run_pipeline()) == sorted(summary)
    assert database.current().number == completed_version

    write_files(tmp_path / "in", {"b.csv": [CSV_HEADER, "2,2023-02-05"]})
    run_pipeline()
    assert to_sorted_tuples(database.read("monthly_admissions")) == [
        ("2023-01", 1),
        ("2023-02", 1),
    ]


def test_ratings_of_any_magnitude_round_trip_through_csv(spark, database, tmp_path):
    ratings = [4.1, 1e-5, 1.4e-45, 3.4e38, -2e7, None]
    stays = create_df(
        spark, "stays", (stay(i, feedback=rating) for i, rating in enumerate(ratings))
    )
    write_csv_folder(stays, str(tmp_path / "out"))
    loaded_df = load.load_csv_folder(str(tmp_path / "out"), database)
    assert to_sorted_tuples(loaded_df) == to_sorted_tuples(stays)


def test_export_and_restore_are_lossless(spark, database, tmp_path):
    rows = [
        stay(1, doctor="None"),
        stay(2, test="a\nb"),
        stay(3),
        stay(4, doctor='Oak, "Doc"'),
    ]
    mistyped_date = when(col("patient_id") == 3, expr("make_date(20230, 1, 5)"))
    stays = create_df(spark, "stays", rows).withColumn("admit_date", mistyped_date)
    folder = tmp_path / "out"
    unwritable_df = write_csv_folder(stays, str(folder)).select(
        "patient_id", "unwritable"
    )
    assert to_sorted_tuples(unwritable_df) == [
        (1, "doctor"),
        (2, "test"),
        (3, "admit_date"),
    ]
    restored_df = load.restore_export(str(folder), database)
    assert restored_df.count() == restored_df.intersect(stays).count() == 4

    write_files(folder, {"damaged.csv": [CSV_HEADER, "x"]})
    with pytest.raises(ValueError, match="damaged.csv: line 2"):
        load.restore_export(str(folder), database)


@pytest.mark.parametrize(
    ("forms", "days"),
    [
        (["yyyy-MM-dd HH:mm:ss"], [date(2023, 1, 5)]),
        (["detect"], [date(2023, 1, 5), date(2023, 1, 25), date(2023, 2, 1)]),
    ],
)
def test_date_format_is_explicit_or_detected_per_file(database, tmp_path, forms, days):
    files = {
        "stamps.csv": [CSV_HEADER, "1,2023-01-05 00:00:00"],
        "day-first.csv": [CSV_HEADER, "2,25/1/2023", "3,1/2/2023"],
    }
    stays = load.load_csv_folder(write_files(tmp_path / "in", files), database, forms)
    assert to_sorted_tuples(stays.select("admit_date")) == [(day,) for day in days]


def test_every_staged_row_is_loaded_or_quarantined(spark, database, awkward_dir):
    staged_df = read_staged(spark, awkward_dir)
    load.load_with_quarantine(staged_df.limit(5), database)
    loaded_df = load.load_with_quarantine(staged_df, database)
    quarantined_df = database.read(load.QUARANTINED_ROWS).select(staged_df.columns)
    assert_same_rows(quarantined_df, staged_df.join(loaded_df, "row_id", "left_anti"))


def test_quarantined_rows_include_reasons(spark, database):
    records = [
        {"patient_id": "1", "feedback": "?"},
        {"patient_id": "01"},
        {"patient_id": "1.4"},
        {},
    ]
    rows = [
        {"row_id": row_id, "sheet_id": 1, **record}
        for row_id, record in enumerate(records)
    ]
    load.load_with_quarantine(create_df(spark, "staged_rows", rows), database)
    assert to_sorted_tuples(
        database.read(load.QUARANTINED_ROWS).select("row_id", "reasons")
    ) == [
        (0, "feedback: not_a_number"),
        (2, "patient_id: repeats row 1"),
        (3, "patient_id: missing"),
    ]


def test_strict_parsing_raises_on_malformed_dates_but_allows_missing_dates(spark):
    valid_row = {
        "row_id": 1,
        "sheet_id": 4,
        "admit_date": "NA",
        "discharge_date": "2023-02-28",
    }
    malformed_row = {**valid_row, "row_id": 2, "discharge_date": "2023-02-30"}
    assert (
        parse_stay_dates(
            create_df(spark, "staged_rows", [valid_row]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(
        MalformedDateError, match="sheet 4, row 2: malformed discharge_date"
    ):
        parse_stay_dates(
            create_df(spark, "staged_rows", [valid_row, malformed_row]), strict=True
        )
