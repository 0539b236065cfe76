"""Generators for small edge-case datasets. All names and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta

from wardbook.schema import STAY_COLUMNS

INT_MAX = 2**31 - 1
HOT_PATIENT_ID = 7

LABELS = {
    "diagnosis": [
        *["Flu"] * 6,
        *[
            "flu",
            "FLU",
            "Flú",
            "Flu ",
            "Édema",
            "edema",
            "E\u0301DEMA",
            "Zoster",
            "ague, late",
        ],
        *[
            "Ёж",
            "еж",
            "None",
            "",
            "two\r\nlines\\",
            "\U0001d538 wide",
            "\uff21 wide",
            None,
        ],
    ],
    "bed_occupancy": [
        *["General"] * 6,
        *["general", "GENERAL", "ICU", "Icú", "month", "a.b `c`", "", " ICU", None],
    ],
    "test": [
        "Blood Test",
        "blóod test",
        "MRI",
        "mri ",
        "CT Scan",
        "x-ray",
        "Ultrasound",
        None,
    ],
    "doctor": [
        *["Dr. Ash"] * 4,
        *["dr. ash", "DR. ÁSH", "Dr. As", "Dr. Asp", "Dr. Wasp", "Dr. Wisp", "Dr. Sah"],
        *['Oak, "Doc"', "Др Юн", "Др Ян", "", "X", None],
    ],
}

NUMBER_TEXTS = [
    *[
        "+7",
        "007",
        "2.5",
        "-2.5",
        "0." + "4" + "9" * 50,
        "2147483647.4",
        "-2147483648.49",
        "NA",
    ],
    *[
        "2147483647.5",
        "9" * 45,
        "1e3",
        "1.",
        ".5",
        " 1",
        "1,200",
        "١٢",
        "abc",
        "-",
        "4.5f",
    ],
]
DATE_TEXTS = [
    *["2/29/2024", "01/02/2023", "1582-10-10", "0001-01-01", "9999-12-31", "null", ""],
    *[
        "2023-02-29",
        "13/1/2023",
        "2023-1-5",
        "1/2/23",
        "0000-01-01",
        "2023-01-05 ",
        "soon",
    ],
]
ID_TEXTS = [
    "9223372036854775807",
    "9223372036854775807.5",
    "0012",
    "12.4",
    "P-1",
    "NULL",
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    stays = [_generate_stay(rng, patient_id) for patient_id in [-3, 2**40, *range(400)]]
    stays += [{**rng.choice(stays[:20]), "patient_id": 1000 + i} for i in range(30)]
    return {
        "stays": stays,
        "stay_changes": _generate_changes(rng),
        "pending_stays": _generate_pending_stays(rng, stays),
        "staged_rows": _generate_staged_rows(rng),
        "export_lines": _generate_export_lines(rng),
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.12 else value


def _generate_stay(rng: random.Random, patient_id: int | None) -> dict:
    base_date = rng.choice(
        [date(2021, 11, 20), date(2022, 12, 10), date(2023, 2, 1), date(2025, 3, 5)]
    )
    admit_date = base_date + timedelta(rng.choice([rng.randrange(40), 27, 28]))
    discharge_date = admit_date + timedelta(
        rng.choice([-2, 0, 0, 1, 1, 3, 7, 8, 30, 31, 400])
    )
    billing_amount = rng.choice(
        [*range(900, 1100, 7), 0, 0, -101, INT_MAX, INT_MAX, -INT_MAX - 1]
    )
    return {
        "patient_id": patient_id,
        "admit_date": _maybe_null(rng, admit_date),
        "discharge_date": _maybe_null(rng, discharge_date),
        **{column: rng.choice(variants) for column, variants in LABELS.items()},
        "followup_date": rng.choice(
            [
                None,
                discharge_date
                + timedelta(rng.choice([-1, 0, 7, 14, 29, 30, 31, 60, 61])),
            ]
        ),
        "feedback": _maybe_null(
            rng, rng.choice([5, 5, 4.5, 4.1, 3.3333333, 1, 0, -1, 5.5])
        ),
        "billing_amount": _maybe_null(rng, billing_amount),
        "health_insurance_amount": _maybe_null(
            rng, rng.choice([0, 23, 800, 800, 1200, -1])
        ),
    }


def _generate_changes(rng: random.Random) -> list[dict]:
    """Generate change events with ties, duplicates, one hot key and timestamps in a DST gap."""
    change_types = [
        "admit",
        "discharge",
        "discharge",
        "bill",
        "followup",
        "correct",
        "void",
        "VOID",
    ]
    changes = []
    for change_id in range(500):
        patient_id = rng.choice(
            [HOT_PATIENT_ID, rng.randrange(340, 460), rng.randrange(340, 460)]
        )
        changed_at = datetime(2025, 3, 9, 2, 30) + timedelta(
            days=rng.choice([0, 15, 30, 45, 52, 60, 75])
        )
        delay = timedelta(hours=rng.choice([0, 21.5, 24, 24.001, 900]))
        changes.append(
            {
                "change_id": change_id,
                "change_type": rng.choice(change_types),
                "changed_at": changed_at,
                "received_at": changed_at + delay,
                **_generate_stay(rng, patient_id),
            }
        )
    changes += rng.choices(changes, k=60)
    rng.shuffle(changes)
    return changes


def _generate_pending_stays(rng: random.Random, stays: list[dict]) -> list[dict]:
    """Generate batches that each share a key with the previous one; some also have invalid rows."""
    rows = []
    for batch_idx in range(-2, 40):
        batch_rows = [_generate_stay(rng, 5000 + 3 * batch_idx + i) for i in range(4)]
        invalid_rows = [
            _generate_stay(rng, None),
            batch_rows[1],
            rng.choice(stays),
            _generate_stay(rng, 5),
            _generate_stay(rng, 9999),
        ]
        batch_rows += rng.choices(invalid_rows, k=rng.choice([0, 0, 0, 1, 2]))
        rows += [{"batch_id": batch_idx * 10, **row} for row in batch_rows]
    rng.shuffle(rows)
    return rows


def _generate_raw_cells(
    rng: random.Random, patient_id: int, oddness: float
) -> dict[str, str | None]:
    cells = {
        k: None if v is None else str(v)
        for k, v in _generate_stay(rng, patient_id).items()
    }
    edge_cases = {
        "patient_id": ID_TEXTS,
        **dict.fromkeys(["admit_date", "discharge_date", "followup_date"], DATE_TEXTS),
        **dict.fromkeys(
            ["feedback", "billing_amount", "health_insurance_amount"], NUMBER_TEXTS
        ),
        **dict.fromkeys(
            LABELS, ["\U0001f600" * 20, "é" * 21, "я" * 50, "x" * 51, "N/A", '"']
        ),
    }
    for column, values in edge_cases.items():
        if rng.random() < oddness:
            cells[column] = rng.choice(values)
    return cells


def _generate_staged_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "row_id": row_id,
            "sheet_id": row_id % 40,
            **_generate_raw_cells(rng, rng.randrange(300), row_id % 4 * 0.08),
        }
        for row_id in range(600)
    ]
    trailing_newline_cells = {
        "patient_id": "1\n",
        "admit_date": "2023-01-05\n",
        "followup_date": "1/2/2023\n",
    }
    return [*rows, {"row_id": 600, "sheet_id": 99, **trailing_newline_cells}]


def _format_csv_field(rng: random.Random, text: str | None) -> str:
    """Format text as a CSV field, replacing line breaks because records must be single-line."""
    text = (text or "").replace("\r\n", " ")
    if '"' in text or "," in text or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text


def _generate_csv_export(rng: random.Random, file_id: int) -> list[str]:
    columns = rng.sample(STAY_COLUMNS, len(STAY_COLUMNS))
    header_names = [
        rng.choice([name, name.upper(), name.replace("_", " ").title()])
        for name in columns
    ]
    header = rng.choice(["", "", "\ufeff"]) + ",".join(
        _format_csv_field(rng, name) for name in header_names
    )
    bad_headers = [
        "",
        "\ufeff",
        header + ",Test",
        header + ",Notes,",
        header + '"',
        "doctor,test",
    ]
    lines = [bad_headers[file_id // 9 % 6] if file_id % 9 == 0 else header]
    for i in range(rng.choice([0, 3, 4, 4, 4])):
        cells = _generate_raw_cells(rng, 3 * file_id + i, oddness=0.01)
        line = ",".join(_format_csv_field(rng, cells[name]) for name in columns)
        malformed_lines = [
            "",
            " ",
            line + ",",
            line[: len(line) // 2],
            line + 'a"b',
            '"a"b,' + line[:9],
        ]
        lines.append(rng.choice(malformed_lines) if rng.random() < 0.1 else line)
    return lines


def _generate_export_lines(rng: random.Random) -> list[dict]:
    """Generate CSV lines with gaps in line numbers. Consecutive files often share a patient ID."""
    return [
        {"file_id": file_id, "line_no": 2 * i + file_id % 3 + 1, "line_text": text}
        for file_id in range(70)
        for i, text in enumerate(_generate_csv_export(rng, file_id))
    ]
