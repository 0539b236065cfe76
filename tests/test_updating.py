"""Tests for appends and merges that are interrupted, retried or split into batches."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, zeroifnull

from tests.support import (
    assert_same_rows,
    change,
    create_df,
    to_sorted_tuples,
    stay,
    to_tuples,
)
from wardbook.analyses.revenue import revenue_restatement
from wardbook.plans import append, bed_flow, load, merge
from wardbook.schema import LABEL_COLUMNS
from wardbook.sources.inputs import read_changes, read_pending, read_stays


def test_unify_labels_changes_only_label_columns(
    spark, database, awkward_dir, either_size
):
    pending = read_pending(spark, awkward_dir)
    spellings = append.unify_labels(read_stays(spark, awkward_dir), pending, database)
    canonical = {
        (column, spelling): display_label
        for column, spelling, display_label, *_ in to_tuples(spellings)
    }
    expected = [
        row | {label: canonical.get((label, row[label])) for label in LABEL_COLUMNS}
        for row in pending.toArrow().to_pylist()
    ]
    normalized = database.read(append.CANONICAL_PENDING)
    assert_same_rows(normalized, create_df(spark, "pending_stays", expected))


def split_into_batches(changes):
    """Split the changes into two batches by hash, followed by a full replay."""
    in_first_batch = F.hash("change_id") > 0
    return [changes.filter(in_first_batch), changes.filter(~in_first_batch), changes]


def test_merge_reapplies_changes_after_table_reload(spark, database):
    changes = create_df(
        spark, "stay_changes", [change(1, "void", "2025-04-01", patient_id=1)]
    )
    for _ in range(2):
        load.store_stays(create_df(spark, "stays", [stay(1)]), database)
        assert merge.merge_changes(changes, database).isEmpty()


def test_table_with_many_files_remains_in_catalog_after_merge(
    spark, settings, database
):
    settings("spark.sql.files.maxRecordsPerFile", 1)
    stays = load.store_stays(create_df(spark, "stays", map(stay, range(200))), database)
    assert len(stays.inputFiles()) == 200
    changes = create_df(spark, "stay_changes", [change(1, "void", "2025-04-01", 0)])
    merge.merge_changes(changes, database)
    remaining = create_df(spark, "stays", map(stay, range(1, 200)))
    assert_same_rows(spark.table(f"{database.name}.stays"), remaining)


def test_bed_flow_updates_incrementally_from_stored_state_without_stays(
    spark, database
):
    in_icu = {"bed_occupancy": "ICU", "admit_date": "2025-03-01"}
    stays = create_df(spark, "stays", [stay(1, **in_icu), stay(2, **in_icu)])
    changes = create_df(spark, "stay_changes", [change(1, "void", "2025-04-01", 1)])
    bed_flow.update_bed_flow(stays, changes.limit(0), database)
    totals = bed_flow.update_bed_flow(stays.limit(0), changes, database)
    assert to_tuples(totals) == [("2025-03", "ICU", 1, 0, -1, 0)]


def test_as_of_snapshot_includes_only_changes_received_before_cutoff(spark):
    changes = [
        change(1, "correct", "2025-04-01 09:00", 1, doctor="B"),
        change(
            2,
            "correct",
            "2025-04-01 09:00",
            1,
            doctor="C",
            received_at=datetime(2025, 4, 3),
        ),
        change(3, "void", "2025-04-04 09:00", 1),
        change(4, "admit", "2025-04-05 09:00", 1, doctor="D"),
    ]
    inputs = create_df(spark, "stays", [stay(1, doctor="A")]), create_df(
        spark, "stay_changes", changes
    )
    doctors = [
        "".join(
            row.doctor
            for row in merge.stays_as_of(*inputs, datetime(2025, 4, day)).collect()
        )
        for day in range(1, 7)
    ]
    assert doctors == ["A", "B", "B", "C", "", "D"]


def test_as_of_snapshot_matches_restatement_totals_at_close(spark, larger_dir):
    inputs = (
        read_stays(spark, larger_dir),
        read_changes(spark, larger_dir),
        datetime(2025, 5, 1),
    )
    by_month = merge.stays_as_of(*inputs).groupBy(date_format("admit_date", "yyyy-MM"))
    net_revenue = F.sum(
        col("billing_amount").cast("long") - col("health_insurance_amount")
    )
    totals_at_close = revenue_restatement(*inputs).select(
        "month", "patients_at_close", "net_at_close"
    )
    assert to_sorted_tuples(
        by_month.agg(count("*"), zeroifnull(net_revenue))
    ) == to_sorted_tuples(totals_at_close.filter("patients_at_close > 0"))
