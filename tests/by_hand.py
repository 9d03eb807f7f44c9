"""Pure-Python reference implementation of the daily load, run row by row and day by day to validate the Spark jobs."""

import re
from collections.abc import Iterable
from datetime import date

from rollbook.enrolment import (
    BRONZE,
    DEFAULTS,
    EXTRACT_COLUMNS,
    GOLD_TABLES,
    KEY_COLUMNS,
    SILVER,
)
from rollbook.table_spec import TableSpec

Tables = dict[str, list[dict]]


def value_sort_key(value) -> tuple:
    """Return a sort key that orders values ascending, then NaN, then null."""
    return (2,) if value is None else (1,) if value != value else (0, value)


def parse_date(text: str | None) -> date | None:
    if not re.fullmatch("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text or ""):
        return None
    month, day, year = map(int, text.split("/"))
    try:
        return date(year, month, day)
    except ValueError:
        return None


def clean(row: dict) -> dict | None:
    start = parse_date(row["enrollment_date"])
    end = parse_date(row["completion_date"])
    if None in (row["student_id"], row["course_id"], row["enrollment_date"]) or (
        end and (not start or end < start)
    ):
        return None
    row = row | {
        name: value
        for name, value in DEFAULTS.items()
        if row[name] is None or row[name] != row[name]
    }
    days = (end - start).days if end else None
    score = (
        0.2 * row["quiz_average_score"]
        + 0.2 * row["assignment_average_score"]
        + 0.1 * row["project_score"]
    )
    return row | {
        "enrollment_date": start,
        "completion_date": end,
        "completion_time_days": days,
        "performance_score": score,
        "course_completion_rate": (
            "In-Progress" if days is None else "On-Time" if days <= 90 else "Delayed"
        ),
    }


def load_day(tables: Tables, landing_rows: list[dict], day: date) -> Tables:
    tables = dict(tables)

    def filter_by_day(rows):
        return [row for row in rows if row["processing_date"] == day]

    _merge(
        tables,
        BRONZE,
        _deduplicate_by_key(
            KEY_COLUMNS, filter_by_day(landing_rows), _extract_columns_sort_key
        ),
    )
    _merge(
        tables,
        SILVER,
        list(
            filter(
                None,
                map(
                    clean,
                    _deduplicate_by_key(
                        KEY_COLUMNS,
                        filter_by_day(tables[BRONZE.name]),
                        _extract_columns_sort_key,
                    ),
                ),
            )
        ),
    )
    for table in GOLD_TABLES:
        _merge(
            tables,
            table,
            _deduplicate_by_key(
                table.key,
                filter_by_day(tables[SILVER.name]),
                _latest_enrolment_sort_key,
            ),
        )
    return tables


def load_days(
    tables: Tables, landing_rows: list[dict], days: Iterable[date] | None = None
) -> Tables:
    """Load the given days in date order, defaulting to every processing date in ``landing_rows``."""
    for day in sorted(days or {row["processing_date"] for row in landing_rows}):
        tables = load_day(tables, landing_rows, day)
    return tables


def apply_pending_records(tables: Tables) -> Tables:
    """Upsert all Silver rows and valid deduplicated Bronze rows in date order. Bronze takes precedence within a day."""
    tables = dict(tables)
    deduplicated_bronze = _deduplicate_by_key(
        (*KEY_COLUMNS, "processing_date"),
        tables[BRONZE.name],
        _extract_columns_sort_key,
    )
    versions = tables[SILVER.name] + list(filter(None, map(clean, deduplicated_bronze)))
    for day in sorted({row["processing_date"] for row in versions}):
        batch = list(
            {
                tuple(map(row.get, KEY_COLUMNS)): row
                for row in versions
                if row["processing_date"] == day
            }.values()
        )
        for table in (SILVER, *GOLD_TABLES):
            _merge(
                tables,
                table,
                _deduplicate_by_key(table.key, batch, _latest_enrolment_sort_key),
            )
    return tables


def _extract_columns_sort_key(row: dict) -> list:
    return [value_sort_key(row[name]) for name in EXTRACT_COLUMNS]


def _latest_enrolment_sort_key(row: dict) -> tuple:
    return (
        -(row["enrollment_date"] or date.min).toordinal(),
        row["student_id"],
        row["course_id"],
    )


def _deduplicate_by_key(key_columns, rows: list[dict], sort_key) -> list[dict]:
    return list(
        {
            tuple(map(row.get, key_columns)): row
            for row in sorted(rows, key=sort_key, reverse=True)
        }.values()
    )


def _merge(tables: Tables, table: TableSpec, batch: list[dict]) -> None:
    target_rows = tables.get(table.name, [])
    for row in batch:
        source_row = {name: row[name] for name in table.columns}
        matches = [
            all(target_row[name] == source_row[name] is not None for name in table.key)
            for target_row in target_rows
        ]
        target_rows = [
            source_row if match else target_row
            for target_row, match in zip(target_rows, matches, strict=True)
        ]
        if not any(matches):
            target_rows.append(source_row)
    tables[table.name] = target_rows
