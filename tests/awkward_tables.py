"""Small synthetic tables in which nearly every row is an edge case, including deliberately malformed data.

Values are drawn from small pools to produce duplicate keys and ties. The layers share processing dates, so existing
rows are pending on the same dates that are loaded.
"""

import math
import random
from datetime import date, datetime, timedelta

from rollbook.enrolment import EXTRACT_COLUMNS, EXTRACT_SCHEMA
from tests import by_hand
from tests.rows import HEADER, format_csv_line

_DATES = [
    "1/5/2023",
    "01/05/2023",
    "4/5/2023",
    "4/6/2023",
    "8/31/2023",
    "9/1/2023",
    "2/29/2024",
    "3/4/2024",
]
_BAD_DATES = [
    "",
    "2/30/2023",
    " 1/5/2023",
    "1/5/23",
    "2023-01-05",
    "001/5/2023",
    "1/5/2023 0:00",
    "0/0/0000",
]
_VALUE_POOLS = {
    "student_id": [
        None,
        "",
        "007",
        "7",
        "s1",
        "S1 ",
        "Ｓ",
        "\U0001d412",
        *["S1"] * 6,
        "S2",
        "S3",
        "S4",
        "#5",
    ],
    "course_id": [None, "", "c1", "C1", "C1", "C1", "C2", "C3", "C4", "C5", "C6"],
    "name": [
        None,
        "",
        " Ada ",
        "Lee, Kim",
        'Jo "Jay" Poe',
        "Zoë",
        "Zoe\u0308",
        "李明",
        "x, " * 3000,
    ],
    "enrollment_date": [None, *_DATES * 4, *_BAD_DATES],
    "completion_date": [*[None] * 10, *_DATES * 2, *_BAD_DATES, "12/31/9999"],
    "status": [
        None,
        "",
        "Completed",
        "Completed",
        "Completed",
        "completed",
        "Dropped",
        "Dropped",
        "In-progress",
    ],
    "final_grade": [None, "A", "B", "a"],
    "grade_level": [None, "Grade 12", "Grade 12 ", "Grade 9"],
    "assignment_scores": [
        None,
        "[]",
        "[71, 88]",
        "[40, 40, 40, 40, 40.5]",
        "[71,",
        "n/a",
        "",
    ],
    "age": [None, -1, 16, 16, 17],
    "preferred_learning_style": [
        None,
        "Visual",
        "Visual",
        "Visual",
        "visual",
        "Auditory",
        "Aural",
        "Reading",
        "",
    ],
    "language_proficiency": [None, "Basic", "Intermediate", "Advanced"],
    "string": [None, "", "Low", "High", "high"],
    "int": [None, 0, -3, 5, 2**31 - 1],
    "double": [None, math.nan, 0.0, -2.5, 40.0, 72.5, 100.0, 1500.0],
}
_BAD_NUMBERS = [
    "16.5",
    " 16",
    "+16",
    "007",
    "85%",
    "n/a",
    "1e2",
    "1d",
    "0x1F",
    "nan",
    "١",
    "9" * 11,
    "9" * 20,
]
_DAYS = [
    date(2024, 2, 26),
    date(2024, 2, 29),
    date(2024, 3, 4),
    date(2024, 3, 4),
    date(2024, 3, 5),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "landing_rows": _random_deliveries(rng, 400)
        + [_random_row(rng) | {"processing_date": date(2024, 3, 9), "course_id": None}],
        "bronze_data": _random_deliveries(rng, 150),
        "silver_data": _random_unique_rows(rng, 200, "student_id", "course_id"),
        "fact_enrolment": _random_unique_rows(rng, 400, "student_id", "course_id"),
        "dim_student": _random_unique_rows(rng, 45, "student_id"),
        "dim_course": _random_unique_rows(rng, 14, "course_id"),
        "events": [_random_event(rng) for _ in range(80)],
        **_random_drop_folder(rng),
    }


def _random_row(rng: random.Random) -> dict:
    pools = {
        field.name: _VALUE_POOLS.get(field.name)
        or _VALUE_POOLS[field.dataType.simpleString()]
        for field in EXTRACT_SCHEMA
    }
    return {name: rng.choice(pool) for name, pool in pools.items()} | {
        "processing_date": rng.choice(_DAYS)
    }


def _random_deliveries(rng: random.Random, count: int) -> list[dict]:
    """Generate rows, half of which duplicate an earlier row exactly or with one column changed."""
    rows = [_random_row(rng)]
    while len(rows) < count:
        changed_column = rng.choice([*EXTRACT_COLUMNS, *["processing_date"] * 10])
        rows += [
            _random_row(rng),
            rng.choice(rows) | {changed_column: _random_row(rng)[changed_column]},
        ]
    return rows


def _random_unique_rows(
    rng: random.Random, attempts: int, *key_columns: str
) -> list[dict]:
    valid_rows = filter(
        None, (by_hand.clean(_random_row(rng)) for _ in range(attempts))
    )
    return list({tuple(map(row.get, key_columns)): row for row in valid_rows}.values())


def _random_event(rng: random.Random) -> dict:
    return {
        "event_id": rng.randrange(3),
        "ts": rng.choice(
            [
                None,
                datetime(2024, 1, 1, 23, 59),
                datetime(2024, 1, 2),
                datetime(2024, 1, 2, 8),
            ]
        ),
        "user_id": rng.choice([None, 1, 2]),
        "event_type": rng.choice([None, "view", "View"]),
        "value": rng.choice([None, math.nan, 1.5]),
        "props": rng.choice([None, "{}", '{"k": 1}']),
    }


def _random_csv_line(rng: random.Random) -> str:
    row = {
        name: "NaN" if value != value else value
        for name, value in _random_row(rng).items()
    }
    if rng.random() < 0.4:
        row[rng.choice(["age", "forum_posts", "project_score"])] = rng.choice(
            _BAD_NUMBERS
        )
    line = format_csv_line(row)
    return rng.choice(
        [
            *[line] * 12,
            "",
            "  ",
            "\t",
            "# note",
            ",,,",
            'S2,"",15',
            line + ",extra",
            line + ",",
            HEADER,
        ]
    )


def _random_drop_folder(rng: random.Random) -> dict[str, list[dict]]:
    base_time = datetime(2024, 3, 12)
    redelivered_lines = [_random_csv_line(rng) for _ in range(20)]
    files = [
        (0, HEADER, redelivered_lines),
        (3, HEADER.upper(), [_random_csv_line(rng) for _ in range(60)]),
        (4, HEADER, []),
        (5, None, []),
        (6, HEADER + ",", ["S3,,,,,C9,,1/1/2024", " "]),
        (7, " ", ["S4,,,,,C9,,1/1/2024", "S4,,,,,C9,,1/1/2024"]),
        (
            22,
            ",".join(reversed(EXTRACT_COLUMNS)),
            [_random_csv_line(rng) for _ in range(10)],
        ),
        (
            26,
            HEADER.replace("age", '"age"', 1),
            [_random_csv_line(rng) for _ in range(30)],
        ),
        (
            40,
            HEADER.replace(",name", ", name"),
            [_random_csv_line(rng) for _ in range(30)],
        ),
        (50, "student_id,,age", [_random_csv_line(rng) for _ in range(30)]),
        (300, None, redelivered_lines[::-1]),
    ]
    lines = [
        (file_id, line)
        for file_id, (_, _, file_lines) in enumerate(files)
        for line in file_lines
    ] + [(99, _random_csv_line(rng))]
    return {
        "load_runs": [
            {"run_id": run_id, "started_at": base_time + timedelta(hours=hours)}
            for run_id, hours in [(4, 22), (3, 33), (2, 33), (1, 46)]
        ],
        "extract_files": [
            {
                "file_id": i,
                "file_name": "a.csv",
                "modified_at": base_time + timedelta(hours=hours),
                "header_line": header,
            }
            for i, (hours, header, _) in enumerate(files)
        ],
        "extract_lines": [
            {"line_id": i, "file_id": file_id, "line_text": text}
            for i, (file_id, text) in enumerate(lines)
        ],
    }
