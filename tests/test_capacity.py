"""Tests for the date bucketing used by the bed census and caseload reports."""

import random
from datetime import date, timedelta

import pytest

from tests.support import create_df, measure_shuffle, stay
from wardbook.analyses import capacity
from wardbook.analyses.queries import REPORT_DATE


@pytest.mark.parametrize(
    "report", [capacity.doctor_peak_caseload, capacity.daily_bed_census]
)
def test_hot_key_shuffles_far_fewer_rows_than_days(spark, settings, report):
    settings("spark.sql.adaptive.enabled", False)
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(600)]
    rows = [
        stay(
            patient_id,
            admit_date=start_date,
            discharge_date=end_date,
            doctor="Oak",
            bed_occupancy="ICU",
        )
        for patient_id, (start_date, end_date) in enumerate(zip(days, days[3:]))
    ]
    result_df = report(
        create_df(spark, "stays", rows).repartition(2).localCheckpoint(), REPORT_DATE
    )
    assert 0 < measure_shuffle(result_df, "shuffleRecordsWritten") < len(days) / 4
