"""Helpers for building small test inputs. All students, courses and values are synthetic."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.enrolment import EXTRACT_COLUMNS, LANDING, LOADED_TABLES
from rollbook.operators.frames import create_small_df
from rollbook.plans.loads.catalogue import EXTRACT_FILES, EXTRACT_LINES, LOAD_RUNS
from rollbook.plans.loads.feeds import EVENTS
from rollbook.table_spec import TableSpec
from tests import by_hand

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2024, 3, day) for day in (4, 5, 6, 7))
HEADER = ",".join(EXTRACT_COLUMNS)
ALL_TABLES = (LOAD_RUNS, EXTRACT_FILES, EXTRACT_LINES, LANDING, *LOADED_TABLES, EVENTS)


def make_landing_row(student_id="S1", course_id="C1", day=MONDAY, **values) -> dict:
    """Build a landing row, by default for a course completed in 40 days. Unspecified columns are null."""
    defaults = {
        "enrollment_date": "2/1/2023",
        "completion_date": "3/13/2023",
        "status": "Completed",
    }
    keys = {"student_id": student_id, "course_id": course_id, "processing_date": day}
    return dict.fromkeys(EXTRACT_COLUMNS) | defaults | keys | values


def cleaned(student_id="S1", course_id="C1", day=MONDAY, **values) -> dict:
    """Build a Silver row by cleaning a default landing row, then applying ``values``. Also usable as a Gold row."""
    return by_hand.clean(make_landing_row(student_id, course_id, day)) | values


def create_table_df(
    spark: SparkSession, table: TableSpec, rows: list[dict]
) -> DataFrame:
    return create_small_df(
        spark,
        ([row[name] for name in table.columns] for row in rows),
        table.schema.toNullable(),
    )


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    collected = map(tuple, rows.select(*columns or rows.columns).collect())
    return sorted(
        collected, key=lambda row: [by_hand.value_sort_key(value) for value in row]
    )


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every table as plain Parquet. A table is empty unless rows are passed under its name."""
    output_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = pa.Table.from_pylist(
            rows.get(table.name, []), to_arrow_schema(table.schema.toNullable())
        )
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


def format_csv_line(row: dict) -> str:
    fields = ["" if row[name] is None else str(row[name]) for name in EXTRACT_COLUMNS]
    return ",".join(
        '"' + field.replace('"', '\\"') + '"' if set(field) & set('",') else field
        for field in fields
    )


def write_extract_file(
    path: Path, modified_at: str, lines: list[dict | str], header: str | None = HEADER
) -> None:
    """Write row dicts or raw lines to a CSV extract and set its modification time to ``modified_at`` (UTC)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    csv_lines = [
        line if isinstance(line, str) else format_csv_line(line) for line in lines
    ]
    path.write_text(
        "".join(
            f"{line}\n" for line in ([] if header is None else [header]) + csv_lines
        ),
        encoding="utf-8",
    )
    mtime = datetime.fromisoformat(modified_at).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))
