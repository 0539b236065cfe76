"""Check panel values and row order against hand-computed results for eight stays."""

from datetime import date

import pytest

from tests.support import create_df, stay, to_tuples
from wardbook.analyses import charts, panels
from wardbook.schema import VALUE_COLUMNS

# Admission, discharge, diagnosis, bed, test, doctor, follow-up, feedback, billed, insured.
STAYS = [
    (
        "2022-12-30",
        "2023-01-02",
        "Flu",
        "Private",
        "Blood Test",
        "A",
        "2023-01-31",
        5,
        1000,
        900,
    ),
    (
        "2023-01-10",
        "2023-01-10",
        "flu",
        "Private",
        "CT Scan",
        "A",
        "2023-02-09",
        5,
        2000,
        1800,
    ),
    (
        "2023-12-01",
        "2024-01-15",
        "Flú",
        "ICU",
        "x-ray",
        "B",
        "2024-02-15",
        4.5,
        3000,
        None,
    ),
    (
        "2024-02-28",
        "2024-03-01",
        "Malaria",
        "General",
        "MRI",
        "A",
        "2024-02-29",
        5,
        0,
        0,
    ),
    ("2023-06-15", None, "Typhoid", "General", "ECG", "B", "2023-07-01", None, 160, 23),
    (None, "2023-09-05", None, "General", None, "C", None, 5, 500, 600),
    (
        "2023-03-01",
        "2023-03-04",
        "Fracture",
        None,
        "Ultrasound",
        None,
        None,
        3.5,
        2**31 - 1,
        -1,
    ),
    (
        "2023-10-31",
        "2023-10-30",
        "Pneumonia",
        "Private",
        "Blood Test",
        "B",
        None,
        4,
        800,
        720,
    ),
]

# Panels with a defined sort order: the full expected output, in order.
EXPECTED_ORDERED = {
    "monthly_admissions": [
        (month, 1)
        for month in (
            None,
            *"2022-12 2023-01 2023-03 2023-06 2023-10 2023-12 2024-02".split(),
        )
    ],
    "top_diagnoses": [
        ("Flu", 3),
        *(
            (diagnosis, 1)
            for diagnosis in ("Fracture", "Malaria", "Pneumonia", "Typhoid")
        ),
    ],
    "bed_occupancy": [
        (None, "General", 1, 0),
        (None, "General", 0, 1),
        ("2022-12", "Private", 1, 0),
        ("2023-01", "Private", 1, 2),
        ("2023-03", None, 1, 0),
        ("2023-03", None, 0, 1),
        ("2023-06", "General", 1, 0),
        ("2023-09", "General", 0, 1),
        ("2023-10", "Private", 1, 1),
        ("2023-12", "ICU", 1, 0),
        ("2024-01", "ICU", 0, 1),
        ("2024-02", "General", 1, 0),
        ("2024-03", "General", 0, 1),
    ],
    "tests_by_diagnosis": [
        ("Flu", 1, 0, 1, 1, 0, 3),
        (None, 0, 0, 0, 0, 0, 1),
        ("Fracture", 0, 0, 0, 0, 1, 1),
        ("Malaria", 0, 1, 0, 0, 0, 1),
        ("Pneumonia", 1, 0, 0, 0, 0, 1),
        ("Typhoid", 0, 0, 0, 0, 0, 1),
    ],
    "test_counts": [
        ("Blood Test", 2),
        *((test, 1) for test in (None, "CT Scan", "ECG", "MRI", "Ultrasound", "x-ray")),
    ],
    "billing_by_diagnosis": [
        (2023, "Fracture", 2**31 - 1, 1, 2**31 - 1),
        (2023, "Flu", 5000, 2, 2500),
        (2022, "Flu", 1000, 1, 1000),
        (2023, "Pneumonia", 800, 1, 800),
        (None, None, 500, 1, 500),
        (2023, "Typhoid", 160, 1, 160),
        (2024, "Malaria", 0, 1, 0),
    ],
    "insurance_coverage": [
        (None, 500, 600, 1, 120),
        ("Pneumonia", 800, 720, 1, 90),
        ("Flu", 6000, 2700, 3, 45),
        ("Typhoid", 160, 23, 1, 14.38),
        ("Fracture", 2**31 - 1, -1, 1, 0),
        ("Malaria", 0, 0, 1, None),
    ],
    "top_rated_doctors": [("A", "Flu,Malaria", 5, 3), ("C", None, 5, 1)],
    "doctor_workload": [
        (None, "C", 1, 5),
        (2022, "A", 1, 5),
        (2023, "B", 3, 4.25),
        (2023, None, 1, 3.5),
        (2023, "A", 1, 5),
        (2024, "A", 1, 5),
    ],
    "followup_timeline": [
        ("Flu", 30, 3, 1, 33.33, 33.33),
        ("Malaria", -1, 1, 0, 100, 0),
    ],
    "doctor_recovery_time": [
        ("B", 3, -1, 22, 45),
        (None, 1, 3, 3, 3),
        ("A", 3, 0, 1.67, 3),
        ("C", 1, None, None, None),
    ],
    "net_revenue": [
        (None, 1, -100, -100),
        (2022, 1, 100, 100),
        (2023, 5, 2147484065, 536871016.25),
        (2024, 1, 0, 0),
    ],
}

# Panels with no defined sort order: a subset of the expected rows.
EXPECTED_UNORDERED = {
    "length_of_stay": {("Flu", 16, 45), ("Pneumonia", -1, -1), ("Typhoid", None, None)},
    "seasonal_admissions": {(2022, "Winter", 1), (2023, "Winter", 2), (None, None, 1)},
    "followup_compliance": {
        ("Typhoid", "Followup present", 1),
        ("Fracture", "No Followup", 1),
    },
    "lab_supply_by_year": {(2023, 1, 0, 1, 1, 1, 5)},
}


@pytest.fixture
def stays(spark):
    rows = (stay(i, **dict(zip(VALUE_COLUMNS, row))) for i, row in enumerate(STAYS))
    return create_df(spark, "stays", rows)


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_ordered_panel(stays, name):
    assert to_tuples(getattr(panels, name)(stays)) == EXPECTED_ORDERED[name]


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_unordered_panel(stays, name):
    assert EXPECTED_UNORDERED[name] <= set(to_tuples(getattr(panels, name)(stays)))


def test_panels_accept_custom_parameters(stays):
    half_years = {"first": range(1, 7), "second": range(7, 13)}
    assert to_tuples(panels.top_diagnoses(stays, places=6))[-1] == (None, 0)
    assert to_tuples(panels.top_rated_doctors(stays, rating=4.5)) == [
        ("B", "Flu", 4.5, 1)
    ]
    assert to_tuples(panels.followup_timeline(stays, due_days=7))[0] == (
        "Flu",
        30,
        3,
        3,
        0,
        100,
    )
    assert (2023, "second", 2) in to_tuples(
        panels.seasonal_admissions(stays, half_years)
    )
    assert ("Typhoid", 1, 1) in to_tuples(
        panels.tests_by_diagnosis(stays, {"HEART": "écg"})
    )


def test_canonical_spelling_can_come_from_filtered_out_row(spark):
    rated = stay(1, doctor="dr. ash", diagnosis="flu", feedback=5)
    unrated = stay(2, doctor="DR. ASH", diagnosis="FLU")
    result = panels.top_rated_doctors(create_df(spark, "stays", [rated, unrated]))
    assert to_tuples(result) == [("DR. ASH", "FLU", 5, 1)]


def test_mean_rating_ignores_non_finite_values_and_does_not_overflow(spark):
    ratings = [
        ("A", 4.1),
        ("A", 4.15),
        ("A", float("nan")),
        ("A", float("inf")),
        ("B", 2.0**120),
    ]
    rows = [
        stay(i, doctor=doctor, feedback=rating)
        for i, (doctor, rating) in enumerate(ratings)
    ]
    workload = panels.doctor_workload(create_df(spark, "stays", rows))
    assert to_tuples(workload) == [(None, "A", 4, 4.13), (None, "B", 1, 2.0**120)]


def test_pivot_creates_unique_column_names_for_any_bed_type(spark):
    bed_types = ["ICU", "icu", "Month", "a.b `c`", "", "ıcu"]
    rows = [
        stay(
            i,
            bed_occupancy=bed,
            admit_date=date(2023, 1, 9),
            discharge_date=date(2023, 2, 1),
        )
        for i, bed in enumerate(bed_types)
    ]
    matrices = charts.pivot_bed_matrices(
        panels.bed_occupancy(create_df(spark, "stays", rows))
    )
    admissions = matrices["bed_admissions_matrix"]
    discharges = matrices["bed_discharges_matrix"]
    assert admissions.columns == ["month", "_", "ICU", "Month_", "a.b `c`", "ıcu_"]
    assert to_tuples(admissions) == [
        ("2023-01", 1, 2, 1, 1, 1),
        ("2023-02", 0, 0, 0, 0, 0),
    ]
    assert to_tuples(discharges) == [
        ("2023-01", 0, 0, 0, 0, 0),
        ("2023-02", 1, 2, 1, 1, 1),
    ]
