"""Boundary-case tests for the reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from tests.support import change, create_df, to_sorted_tuples, stay
from wardbook.analyses import (
    capacity,
    combinations,
    doctors,
    durations,
    followups,
    highlights,
    quality,
    revenue,
    trends,
    typos,
)
from wardbook.ingest import date_forms, keys
from wardbook.plans import curation

REPORT_DATE = date(2025, 3, 31)


@pytest.fixture
def stays(spark):
    """Return a factory that builds a stays DataFrame with patient IDs starting at 1."""
    return lambda *rows: create_df(
        spark, "stays", (stay(n, **row) for n, row in enumerate(rows, 1))
    )


def lasting(days, start="2024-01-01", **values):
    end = None if days is None else date.fromisoformat(start) + timedelta(days)
    return {"admit_date": start, "discharge_date": end, **values}


def stay_with_net_amount(amount, **values):
    return {"billing_amount": amount, "health_insurance_amount": 0, **values}


def test_key_violations(spark, stays):
    batches = [(7, 1), (7, 2), (8, 2), (8, 3), (8, 3), (8, 4), (9, None)]
    pending = create_df(
        spark, "pending_stays", ({"batch_id": b, **stay(n)} for b, n in batches)
    )
    assert to_sorted_tuples(keys.find_key_violations(stays({}), pending)) == [
        (None, 1, 1, 9, False),
        (1, 1, 1, 7, True),
        (2, 2, 2, 7, False),
        (3, 2, 1, 8, False),
    ]


def test_diff_resent_rows(spark, stays):
    stored = {"doctor": "Oak", "billing_amount": -5}
    resent = [
        stay(1, **stored),
        stay(1, doctor="oak", billing_amount=2**31 - 1),
        stay(1),
        stay(2),
    ]
    pending = create_df(
        spark, "pending_stays", ({"batch_id": n, **r} for n, r in enumerate(resent))
    )
    assert to_sorted_tuples(keys.diff_resent_rows(stays(stored), pending)) == [
        (0, 1, "", 0, 0),
        (1, 1, "doctor,billing_amount", 2, 2**31 + 4),
        (2, 1, "doctor,billing_amount", 2, None),
    ]


def test_bed_census_ends_on_report_date(stays):
    rows = [
        lasting(None, "2025-03-30"),
        lasting(1, "2025-03-30"),
        lasting(5, "2025-03-31"),
    ]
    excluded = [
        lasting(0, "2025-03-29"),
        lasting(-1, "2025-03-29"),
        lasting(2, "2025-04-01"),
        {},
    ]
    assert to_sorted_tuples(
        capacity.daily_bed_census(stays(*rows, *excluded), REPORT_DATE)
    ) == [
        (date(2025, 3, 30), None, 2, 2),
        (date(2025, 3, 31), None, 2, 1),
    ]


def test_peak_caseload_uses_earliest_peak_and_resets_run_after_idle_day(stays):
    spans = [(2, "2025-03-01"), (1, "2025-03-02"), (1, "2025-03-03"), (1, "2025-03-05")]
    spans += [(None, "2025-03-31")] * 2
    stays_df = stays(*(lasting(*span, doctor="Oak") for span in spans), lasting(9))
    assert to_sorted_tuples(capacity.doctor_peak_caseload(stays_df, REPORT_DATE)) == [
        ("Oak", 2, date(2025, 3, 2), 5, 3)
    ]


def test_admission_trend_fills_missing_months(stays):
    days = ["2023-01-01"] * 2 + ["2024-01-31"] * 3 + ["2024-02-01"]
    rows = to_sorted_tuples(
        trends.admission_trend(stays(*({"admit_date": day} for day in days)))
    )
    assert len(rows) == 14
    assert rows[:2] + rows[-2:] == [
        (None, "2023-01", 2, None, 2, None),
        (None, "2023-02", 0, -2, 2, None),
        (None, "2024-01", 3, 3, 3, 50.0),
        (None, "2024-02", 1, -2, 4, None),
    ]


def test_seasonal_ranking_keeps_top_five_and_breaks_ties_by_code_point(stays):
    rows = [
        {"admit_date": "2023-01-05", "diagnosis": name}
        for name in ("a", *"BCDEz", None)
    ]
    rows += [{"admit_date": "2023-12-31", "diagnosis": "Z"}] * 2
    assert to_sorted_tuples(trends.top_diagnoses_by_season(stays(*rows))) == [
        (2023, "Winter", 1, "Z", 3, 37.5),
        *((2023, "Winter", rank, name, 1, 12.5) for rank, name in enumerate("BCDE", 2)),
    ]


def test_outbreak_alert_requires_more_than_two_and_a_half_times_baseline(stays):
    def make_cases(diagnosis, baseline_date, baseline_count, current_count):
        days = [baseline_date] * baseline_count + ["2024-03-03"] * current_count
        return [{"diagnosis": diagnosis, "admit_date": day} for day in days]

    rows = make_cases("exactly", "2024-01-01", 16, 5) + make_cases(
        "above", "2024-01-01", 15, 5
    )
    rows += make_cases("few", "2024-01-01", 1, 4) + make_cases(
        "nine weeks ago", "2023-12-31", 1, 5
    )
    assert to_sorted_tuples(trends.outbreak_alerts(stays(*rows))) == [
        ("above", date(2024, 2, 26), 5, 1.875, approx(8 / 3))
    ]


def test_stay_distribution_bucket_bounds_are_inclusive(stays):
    stays_df = stays(*map(lasting, [-1, None, 0, 1, 7, 8, 30, 31]))
    assert to_sorted_tuples(durations.stay_distribution(stays_df)) == [
        (None, 6, 7, 31, 31, 1, 2, 2, 1)
    ]


def test_survival_curve_censors_open_stays_at_report_date(stays):
    discharged = [lasting(1), lasting(2, "2025-03-29")]
    still_open = [lasting(2, "2025-03-30"), lasting(None, "2025-03-29")]
    stays_df = stays(*discharged, *still_open, lasting(-1), lasting(1, "2025-04-01"))
    assert to_sorted_tuples(
        durations.discharge_survival_curve(stays_df, REPORT_DATE)
    ) == [
        (None, 1, 4, 1, approx(0.75)),
        (None, 2, 2, 1, approx(0.375)),
    ]


def test_cube_distinguishes_null_labels_from_subtotals(stays):
    stays_df = stays(lasting(3, diagnosis="Flu", billing_amount=10), lasting(-2))
    cube = to_sorted_tuples(combinations.dashboard_filter_cube(stays_df))
    assert len(cube) == 24
    assert [row for row in cube if row[0] in (11, 15)] == [
        (11, None, None, None, None, 1, None, None, -2.0),
        (11, None, "Flu", None, None, 1, 10, None, 3.0),
        (15, None, None, None, None, 2, 10, None, 0.5),
    ]


def test_lift_includes_unobserved_pairs(stays):
    pairs = ["AX", "ax", "AY", "BY", ("C", None)]
    stays_df = stays(
        *({"diagnosis": diagnosis, "test": test} for diagnosis, test in pairs)
    )
    assert to_sorted_tuples(combinations.diagnosis_test_lift(stays_df)) == [
        ("A", "X", 2, 1.5, approx(4 / 3)),
        ("A", "Y", 1, 1.5, approx(2 / 3)),
        ("B", "X", 0, 0.5, 0.0),
        ("B", "Y", 1, 0.5, 2.0),
    ]


def test_frequent_patterns_merge_spellings_before_applying_min_support(stays):
    triples = ["axt", "axT", "bxt", "byt", ("A", "x", None)]
    stays_df = stays(
        *(dict(zip(("doctor", "diagnosis", "test"), triple)) for triple in triples)
    )
    assert to_sorted_tuples(combinations.frequent_care_patterns(stays_df, 2)) == [
        ("A", "x", "T", 2)
    ]


def test_scorecard_shares_tied_ranks_and_breaks_diagnosis_ties_by_name(stays):
    stays_df = stays(
        lasting(
            2,
            doctor="A",
            diagnosis="y",
            feedback=5,
            followup_date="2024-02-01",
            **stay_with_net_amount(7),
        ),
        lasting(-1, doctor="A", diagnosis="x", feedback=4.9, billing_amount=100),
        *[{"doctor": "B"}] * 2,
        {"doctor": "C"},
        *[{}] * 3,
    )
    assert to_sorted_tuples(doctors.doctor_scorecard(stays_df)) == [
        ("A", 2, 1, 0.5, 1, 50.0, 7, "x"),
        ("B", 2, 1, None, 0, 0.0, None, None),
        ("C", 1, 3, None, 0, 0.0, None, None),
    ]


def test_case_mix_baseline_includes_own_stays(stays):
    cases = [(1, "A", "x"), (3, "B", "X"), (-9, "B", "x"), (0, None, "y")]
    stays_df = stays(
        *(
            lasting(days, doctor=doctor, diagnosis=diagnosis)
            for days, doctor, diagnosis in cases
        )
    )
    assert to_sorted_tuples(doctors.case_mix_adjusted_stay(stays_df)) == [
        (None, 1, 0, 0.0, None),
        ("A", 1, 1, 2.0, 0.5),
        ("B", 1, 3, 2.0, 1.5),
    ]


def test_name_clusters_link_single_edits_transitively_but_not_transpositions(stays):
    names = ["Oak", "óaks", "óaks", "Oats", "Elm", "Eml", None]
    assert to_sorted_tuples(
        typos.doctor_name_clusters(stays(*({"doctor": n} for n in names)))
    ) == [
        ("Elm", 1, "Elm", 1, 1),
        ("Eml", 1, "Eml", 1, 1),
        ("Oak", 1, "óaks", 3, 4),
        ("Oats", 1, "óaks", 3, 4),
        ("óaks", 2, "óaks", 3, 4),
    ]


def test_label_correction_requires_ten_times_the_frequency(stays):
    names = ["Fever"] * 10 + ["Fevor", "Fev", "Fe", "Lever", "lever"]
    assert to_sorted_tuples(
        typos.label_corrections(stays(*({"test": n} for n in names)))
    ) == [
        ("test", "Fev", 1, "Fever", 10),
        ("test", "Fevor", 1, "Fever", 10),
    ]


def test_followup_is_overdue_after_thirty_days(stays):
    days = ["2025-03-01", "2025-02-27", "2025-02-28", "2025-02-28"]
    followed_up = {"discharge_date": "2025-01-01", "followup_date": "2024-01-01"}
    stays_df = stays(*({"discharge_date": day} for day in days), followed_up)
    assert to_sorted_tuples(followups.overdue_followups(stays_df, REPORT_DATE)) == [
        (2, None, date(2025, 2, 27), 2, 3),
        (3, None, date(2025, 2, 28), 1, 1),
        (4, None, date(2025, 2, 28), 1, 2),
    ]


def test_followup_cohort_upper_bounds_are_inclusive(stays):
    discharge_date = date(2024, 1, 31)
    visits = [
        None,
        *(
            discharge_date + timedelta(gap)
            for gap in (-1, 0, 7, 8, 14, 15, 30, 31, 60, 61)
        ),
    ]
    stays_df = stays(
        {},
        *({"discharge_date": discharge_date, "followup_date": day} for day in visits),
    )
    assert to_sorted_tuples(followups.followup_cohorts(stays_df)) == [
        ("2024-01", 11, 2, 4, 6, 8, 1, 1, 1)
    ]


def test_accrual_truncates_negative_bill_toward_zero_across_months(stays):
    stays_df = stays(
        lasting(3, "2024-01-31", billing_amount=-100),
        lasting(0, "2024-03-31", billing_amount=5),
        lasting(-1, billing_amount=9),
    )
    assert to_sorted_tuples(revenue.revenue_accrual(stays_df)) == [
        ("2024-01", None, 1, 1, -33),
        ("2024-02", None, 1, 2, -67),
        ("2024-03", None, 1, 1, 5),
    ]


def test_outliers_require_group_of_twenty_and_more_than_three_iqrs(stays):
    bills = [69, 70, 140, 141, *[100] * 8, *[110] * 8]
    min_size_group = [lasting(0, diagnosis="x", billing_amount=bill) for bill in bills]
    undersized_group = [row | {"diagnosis": "y"} for row in min_size_group[:-1]]
    assert to_sorted_tuples(
        revenue.billing_outliers(stays(*min_size_group, *undersized_group))
    ) == [
        (1, 69, 100, 110, "low"),
        (4, 141, 100, 110, "high"),
    ]


def test_revenue_concentration_splits_ties_across_buckets(stays):
    stays_df = stays(
        stay_with_net_amount(10), stay_with_net_amount(10), {"billing_amount": 99}
    )
    assert to_sorted_tuples(revenue.revenue_concentration(stays_df)) == [
        (1, 1, 10, 10, 10, 50.0),
        (51, 1, 10, 10, 10, 100.0),
    ]


def test_change_received_at_close_time_counts_as_restatement(spark, stays):
    close_time = datetime(2025, 5, 1)
    changes = [
        change(
            1,
            "bill",
            "2025-04-30 23:59",
            1,
            **stay_with_net_amount(15, admit_date="2025-01-01"),
        ),
        change(2, "void", "2025-04-01", 2, received_at=close_time),
        change(
            3,
            "correct",
            "2025-05-02",
            1,
            **stay_with_net_amount(17, admit_date="2025-02-01"),
        ),
    ]
    stored = stays(*[stay_with_net_amount(10, admit_date="2025-01-01")] * 2)
    restated = revenue.revenue_restatement(
        stored, create_df(spark, "stay_changes", changes), close_time
    )
    assert to_sorted_tuples(restated) == [
        ("2025-01", 2, 0, 25, 0, -25),
        ("2025-02", 0, 1, 0, 17, 17),
    ]


def test_quality_audit_counts_violations_and_flagged_stays(stays):
    labels = {"diagnosis": "x", "bed_occupancy": "y", "doctor": "z"}
    valid_row = lasting(
        0, followup_date="2024-01-01", feedback=1, **stay_with_net_amount(0), **labels
    )
    overrides = [
        {},
        {"feedback": 5},
        {"feedback": 5.1},
        {"doctor": None},
        {"billing_amount": -1},
    ]
    overrides += [
        {"billing_amount": None},
        {"followup_date": "2023-12-31"},
        lasting(-1),
    ]
    audit = quality.stay_quality_audit(
        stays(*(valid_row | override for override in overrides))
    )
    assert to_sorted_tuples(audit) == [("2024-01", 8, 1, 1, 1, 1, 1, 1, 1, 6)]


def test_duplicate_detection_ignores_case_but_not_whitespace_and_skips_nulls(stays):
    names = ["Oak", "OAK", "óak", "Oak ", "Elm", "elm", None, None]
    stays_df = stays(
        *(lasting(1, diagnosis="x", billing_amount=5, doctor=name) for name in names)
    )
    duplicates = to_sorted_tuples(quality.duplicate_stay_entries(stays_df))
    assert duplicates == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (6, 5, 2)]


def test_lost_changes_detects_values_without_matching_change_event(spark, stays):
    discharged = {"discharge_date": "2025-03-30"}
    changes = [
        change(1, "bill", "2025-04-01", 1, billing_amount=5, **discharged),
        change(2, "bill", "2025-04-02", 2, billing_amount=5, **discharged),
        change(3, "correct", "2025-04-03", 2, **discharged),
        change(4, "discharge", "2025-04-04", 3, **discharged),
    ]
    lost = quality.lost_changes(
        stays(discharged, {}), create_df(spark, "stay_changes", changes)
    )
    assert to_sorted_tuples(lost) == [
        (2, "discharge", datetime(2025, 4, 2)),
        (3, "admit", datetime(2025, 4, 4)),
    ]


def test_billing_effects_round_half_away_from_zero(stays):
    bills = [
        (2022, "x", 2),
        (2022, "x", 3),
        (2023, "x", 1),
        (2023, "y", 4),
        (2023, "y", 0),
    ]
    bills += [(2025, "x", 9), (2023, "z", None)]
    rows = (
        lasting(0, f"{year}-01-01", diagnosis=diagnosis, billing_amount=b)
        for year, diagnosis, b in bills
    )
    assert to_sorted_tuples(revenue.billing_change_breakdown(stays(*rows))) == [
        (2023, "x", 5, 1, 3, -2, -5),
        (2023, "y", 0, 4, 0, 0, 4),
    ]


def test_captions_break_ties_by_first_item(stays):
    stays_df = stays(
        lasting(0, diagnosis="b", billing_amount=5, test="mri"),
        lasting(0, diagnosis="a", billing_amount=5, test="Other"),
        lasting(0, "2024-06-01", diagnosis="a"),
        {"diagnosis": "A"},
    )
    assert to_sorted_tuples(highlights.yearly_captions(stays_df).drop("Years")) == [
        ("billing_by_diagnosis", "highest", "A", 5, 2),
        ("billing_by_diagnosis", "lowest", "A", 5, 2),
        ("lab_supply_by_year", "highest", "MRI", 1, 1),
        ("lab_supply_by_year", "lowest", "MRI", 1, 1),
        ("seasonal_admissions", "highest", "Winter", 2, 2),
        ("seasonal_admissions", "lowest", "Monsoon", 1, 1),
    ]


def test_date_format_is_inferred_from_first_parseable_value(spark):
    raw_dates = [
        "NA",
        "31/2/2023",
        "13/1/2023",
        "2/3/2023",
        "2023-01-05",
        "1/1/2023 24:00",
    ]
    rows = (
        {"row_id": n, "sheet_id": 1, "admit_date": value}
        for n, value in enumerate(raw_dates)
    )
    parsed = date_forms.parse_staged_dates(create_df(spark, "staged_rows", rows))
    assert to_sorted_tuples(date_forms.build_date_format_report(parsed))[:2] == [
        (1, "admit_date", "d/M/yyyy", 2, 3, date(2023, 1, 13), date(2023, 3, 2)),
        (1, "discharge_date", None, 0, 0, None, None),
    ]


def test_curation_records_quarantined_rows_and_label_changes(stays, database):
    base_row = lasting(1, diagnosis="Fever", doctor="Oak", billing_amount=5)
    dirty_rows = [
        base_row | {"feedback": 0},
        base_row | {"diagnosis": "Fevor"},
        base_row | {"doctor": "oak"},
    ]
    curated = curation.curate_stays(
        stays(*dirty_rows, *[{"diagnosis": "Fever"}] * 8), database
    )
    assert [row[0] for row in to_sorted_tuples(curated)] == [2, *range(4, 12)]
    quarantined = database.read(curation.SET_ASIDE_STAYS).select(
        "patient_id", "doctor", "reasons"
    )
    assert to_sorted_tuples(quarantined) == [
        (1, "Oak", "bad_feedback"),
        (3, "oak", "repeats patient 2"),
    ]
    assert to_sorted_tuples(database.read(curation.LABEL_CHANGES)) == [
        (2, "diagnosis", "Fevor", "Fever"),
        (3, "doctor", "oak", "Oak"),
    ]


def test_research_extract_generalizes_to_k_anonymity_of_five(stays, database):
    groups = [("2024-01", "x", 5), ("2024-02", "x", 4), ("2024-03", "X", 1)]
    groups += [("2024-01", "y", 4), ("2024-01", "z", 1), ("2023-01", "x", 4)]
    rows = [
        lasting(1, f"{month}-01", diagnosis=diagnosis)
        for month, diagnosis, n in groups
        for _ in range(n)
    ]
    extract = curation.publish_research_extract(stays(*rows), database)
    expected = [(1, "2024-01", "X"), (2, "2024", "X"), (3, "2024", None)]
    assert [row[:3] for row in to_sorted_tuples(extract)] == sorted(expected * 5)
    report = to_sorted_tuples(database.read(curation.EXTRACT_REPORT))
    assert report == [(None, 4), (1, 5), (2, 5), (3, 5)]
