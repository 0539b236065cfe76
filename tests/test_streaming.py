"""Tests that streaming output is the same regardless of batching, failures and restarts."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from tests.support import (
    CSV_HEADER,
    SCHEMAS,
    create_arrow_table,
    change,
    create_df,
    run_sql,
    to_sorted_tuples,
    stay,
    write_files,
)
from wardbook.plans import load
from wardbook.sources.csv_folder import watch_csv_folder
from wardbook.sources.database import Database
from wardbook.sources.inputs import stream_parquet
from wardbook.streaming import alerts, balances, counts, intake

# Query name -> (start function, output table, whether it is initialized from the stored stays).
STREAMS = {
    "stream_current_stays": (intake.start_current_stays, intake.CURRENT_STAYS, False),
    "stream_monthly_admissions": (
        counts.start_monthly_admissions,
        counts.ADMISSION_COUNTS,
        False,
    ),
    "stream_hourly_activity": (
        counts.start_hourly_activity,
        counts.HOURLY_ACTIVITY,
        False,
    ),
    "stream_rolling_test_demand": (
        counts.start_rolling_test_demand,
        counts.TEST_DEMAND,
        False,
    ),
    "stream_followup_alerts": (
        alerts.start_followup_alerts,
        alerts.FOLLOWUP_ALERTS,
        False,
    ),
    "stream_billing_alerts": (alerts.start_billing_alerts, alerts.BILLING_ALERTS, True),
    "stream_beds_in_use": (balances.start_beds_in_use, balances.BEDS_IN_USE, True),
    "stream_net_revenue": (balances.start_net_revenue, balances.MONTHLY_REVENUE, True),
}


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, folder, name="stay_changes"):
        self.folder, self.name = folder / "feed", name
        self.folder.mkdir()
        self.stream = stream_parquet(spark, str(self.folder), SCHEMAS[name])

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        temp_path = self.folder / ".incoming"
        pq.write_table(create_arrow_table(self.name, rows), temp_path)
        temp_path.rename(self.folder / f"{file_index}.parquet")


def delete_last_checkpoint_commit(database):
    """Simulate a crash after the output is published but before Spark commits the batch."""
    (commits_dir,) = Path(urlparse(database.folder).path).glob("_streams/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def run_with_restarts(
    run_query, write_batch, batches, database, stop_before_publishing
):
    """Process three batches, replaying the first and interrupting the second once."""
    first, second, third = batches
    write_batch(first)
    run_query()
    delete_last_checkpoint_commit(database)
    write_batch(second)
    with stop_before_publishing():
        run_query()
        run_query()
    write_batch(third)
    run_query()
    run_query()


def test_followup_alerts_fire_on_event_time_and_are_retracted_by_late_data(
    spark, database, tmp_path
):
    source = FileStreamSource(spark, tmp_path)

    def process_and_get_alerted_ids(*changes):
        source.deliver(changes)
        alerts.start_followup_alerts(source.stream, database).awaitTermination()
        return [
            row[0] for row in to_sorted_tuples(database.read(alerts.FOLLOWUP_ALERTS))
        ]

    discharges = [
        change(patient, "discharge", "2025-04-01", patient) for patient in (1, 2)
    ]
    assert (
        process_and_get_alerted_ids(*discharges, change(3, "admit", "2025-05-01", 9))
        == []
    )
    assert process_and_get_alerted_ids(
        change(4, "bill", "2025-05-01 00:00:00.000001", 9)
    ) == [1, 2]
    on_time_followup = change(5, "followup", "2025-05-01", 1)
    overdue_followup = change(6, "followup", "2025-05-02", 2)
    assert process_and_get_alerted_ids(on_time_followup, overdue_followup) == [2]


def test_beds_in_use_is_published_on_startup_and_after_each_batch(
    spark, database, tmp_path
):
    source = FileStreamSource(spark, tmp_path)
    in_icu = {"bed_occupancy": "icu", "admit_date": "2025-03-01"}
    stays = create_df(spark, "stays", [stay(1, **in_icu), stay(2, **in_icu)])

    def process_and_get_bed_counts():
        balances.start_beds_in_use(stays, source.stream, database).awaitTermination()
        return to_sorted_tuples(
            database.read(balances.BEDS_IN_USE).drop("earliest_admit_date")
        )

    assert process_and_get_bed_counts() == [("icu", 2)]
    source.deliver(
        [change(2, "correct", "2025-04-02", 1, **in_icu | {"bed_occupancy": "Ward"})]
    )
    assert process_and_get_bed_counts() == [("Ward", 1), ("icu", 1)]
    stale_change = change(1, "correct", "2025-04-01", 1, bed_occupancy="ICU")
    source.deliver([stale_change, change(3, "void", "2025-04-03", 1)])
    assert process_and_get_bed_counts() == [("ICU", 1)]


def test_files_are_ingested_in_arrival_order_regardless_of_batch_size(spark, tmp_path):
    files = {
        "2.csv": [CSV_HEADER, "1", "2"],
        "10.csv": [CSV_HEADER, "1", "10"],
        "cut-off.csv": [],
    }
    folder = write_files(tmp_path / "in", files)
    for mtime_offset, name in enumerate(files):
        os.utime(tmp_path / "in" / name, (1_700_000_000 + mtime_offset,) * 2)

    def run_ingestion(files_per_trigger):
        database = Database.scratch(spark, "arrival")
        if files_per_trigger:
            csv_stream = watch_csv_folder(spark, folder, files_per_trigger)
            intake.start_csv_intake(csv_stream, database).awaitTermination()
        else:
            load.load_csv_folder(folder, database)
        log = database.read(
            intake.INTAKE_LOG if files_per_trigger else load.LOAD_REPORT
        )
        stays = database.read("stays").select("patient_id")
        return to_sorted_tuples(stays), dict(
            to_sorted_tuples(log.select("file_name", "status"))
        )

    statuses = {"2.csv": "loaded", "10.csv": "bad_key", "cut-off.csv": "bad_header"}
    assert [run_ingestion(size) for size in (None, 1, 3)] == [
        ([(1,), (2,)], statuses)
    ] * 3


def test_running_stream_is_stateless_and_leaves_no_temp_files(
    spark, database, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    source = FileStreamSource(spark, tmp_path)
    query = intake.start_current_stays(
        source.stream, database, every="100 milliseconds"
    )

    def process_and_get_patient_ids(*changes):
        previous_version = database.current().number
        source.deliver(changes)
        while database.current().number == previous_version:
            query.processAllAvailable()
        return [row[0] for row in to_sorted_tuples(database.read(intake.CURRENT_STAYS))]

    try:
        admissions = [
            change(patient, "admit", "2025-04-01", patient) for patient in (1, 2)
        ]
        assert process_and_get_patient_ids(*admissions) == [1, 2]
        assert process_and_get_patient_ids(change(4, "void", "2025-04-03", 1)) == [2]
        assert process_and_get_patient_ids(change(3, "bill", "2025-04-02", 1)) == [2]
        assert query.lastProgress["stateOperators"] == []
    finally:
        query.stop()
    assert set(checkpoint_dir.rglob("part-*")) == files_before
