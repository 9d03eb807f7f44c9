"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define each job's expected output and favour readability over scalability. They are used only
by the tests, which run them on the same tables as the jobs and compare the results.
"""

from collections.abc import Iterable

from rollbook.enrolment import (
    DEFAULTS,
    DIM_COURSE,
    DIM_STUDENT,
    EXTRACT_COLUMNS,
    EXTRACT_SCHEMA,
    FACT,
)
from rollbook.table_spec import TableSpec

IDS = "student_id, course_id"
HAS_IDS = "student_id IS NOT NULL AND course_id IS NOT NULL"
NEWEST_FIRST = f"processing_date DESC, enrollment_date DESC NULLS LAST, {IDS}"
SCORE = (
    "(0.2 * quiz_average_score + 0.2 * assignment_average_score + 0.1 * project_score)"
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def _parse_date(column: str) -> str:
    matches_format = f"regexp_full_match({column}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') AND {column} NOT LIKE '%/0000'"
    return f"(CASE WHEN {matches_format} THEN try_strptime({column}, '%m/%d/%Y')::DATE END)"


TIEBREAK_ORDER = format_each("{0} NULLS LAST", EXTRACT_COLUMNS)
ENROLLED = _parse_date("enrollment_date")
COMPLETED = _parse_date("completion_date")
HAS_REQUIRED = f"({HAS_IDS} AND enrollment_date IS NOT NULL)"
IS_VALID = f"coalesce({HAS_REQUIRED} AND ({COMPLETED} IS NULL OR {COMPLETED} >= {ENROLLED}), false)"
REJECTION_REASON = f"""CASE
    WHEN student_id IS NULL THEN 'missing_student_id'
    WHEN course_id IS NULL THEN 'missing_course_id'
    WHEN enrollment_date IS NULL THEN 'missing_enrollment_date'
    WHEN {ENROLLED} IS NULL AND {COMPLETED} IS NOT NULL THEN 'bad_enrollment_date'
    WHEN {COMPLETED} < {ENROLLED} THEN 'completion_before_enrollment'
END"""

STAR = """(
    SELECT * FROM fact_enrolment LEFT JOIN dim_student USING (student_id) LEFT JOIN dim_course USING (course_id)
)"""
AVERAGES = """avg(performance_score) AS average_score, avg(completion_time_days) AS average_completion_days,
    avg(quiz_average_score) AS average_quiz_score"""
MEASURES = f"count(DISTINCT student_id) AS total_students, count(DISTINCT course_id) AS total_courses, {AVERAGES}"


def first_row_per_key(relation: str, partition_by: str, order_by: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1)"


def choices(relation: str) -> str:
    """Build a subquery that deduplicates by key and processing date, keeping the first row in ``TIEBREAK_ORDER``."""
    return first_row_per_key(relation, f"processing_date, {IDS}", TIEBREAK_ORDER)


def on_day(relation: str, day: str) -> str:
    return f"(SELECT * FROM {relation} WHERE processing_date = DATE '{day}')"


def cleaned(relation: str) -> str:
    """Build a subquery that drops invalid rows and applies the Silver transformations."""
    fill_exprs = [
        (
            f"if(NOT isnan({name}), {name}, 0) AS {name}"
            if isinstance(default, float)
            else f"coalesce({name}, {default!r}) AS {name}"
        )
        for name, default in DEFAULTS.items()
    ]
    return f"""(
        SELECT * REPLACE (
            (completion_date - enrollment_date)::INTEGER AS completion_time_days,
            {SCORE} AS performance_score,
            CASE WHEN completion_date IS NULL THEN 'In-Progress'
                 WHEN completion_date - enrollment_date <= 90 THEN 'On-Time'
                 ELSE 'Delayed' END AS course_completion_rate
        )
        FROM (
            SELECT * REPLACE ({", ".join(fill_exprs)}, {ENROLLED} AS enrollment_date, {COMPLETED} AS completion_date)
            FROM (SELECT * FROM {relation} WHERE {IS_VALID})
        )
    )"""


def table_after_upsert(
    table: TableSpec, silver_rows: str, from_empty: bool = False
) -> str:
    """Build a subquery for ``table``, which has unique keys, after upserting the latest Silver row per key."""
    key = ", ".join(table.key)
    columns = ", ".join(table.columns)
    upserts = (
        f"SELECT {columns} FROM {first_row_per_key(silver_rows, key, NEWEST_FIRST)}"
    )
    unchanged = (
        f"SELECT {columns} FROM {table.name} ANTI JOIN {silver_rows} USING ({key})"
    )
    return f"({upserts})" if from_empty else f"({upserts} UNION ALL {unchanged})"


def star_after_load(silver_rows: str, from_empty: bool = False) -> str:
    """Build a query for the joined star schema after loading the given Silver rows into Gold."""
    fact, students, courses = (
        table_after_upsert(table, "arrived", from_empty)
        for table in (FACT, DIM_STUDENT, DIM_COURSE)
    )
    return f"""
        WITH arrived AS MATERIALIZED {silver_rows}
        SELECT * FROM {fact} LEFT JOIN {students} USING (student_id) LEFT JOIN {courses} USING (course_id)
    """


def bronze_after_upsert(batch: str) -> str:
    """Build a subquery for Bronze after upserting a batch with one row per key. Existing duplicate keys remain."""
    return f"""(
        WITH batch AS MATERIALIZED {batch}
        SELECT * FROM bronze_data ANTI JOIN batch USING ({IDS})
        UNION ALL SELECT batch.* FROM batch LEFT JOIN bronze_data USING ({IDS})
    )"""


def layer_output_rows(table: str, incoming_rows: str, processing_dates: str) -> str:
    """Build a subquery for the rows that a layer sends downstream on the given processing dates.

    These are the incoming rows plus the layer's existing rows for those dates, except any overwritten by an incoming
    row with the same key on the same or an earlier date.
    """
    return f"""(
        WITH into_{table} AS MATERIALIZED {incoming_rows}
        SELECT * FROM into_{table}
        UNION ALL
        SELECT * FROM {table} waiting
        WHERE processing_date IN ({processing_dates}) AND NOT EXISTS (
            SELECT 1 FROM into_{table} newer
            WHERE newer.student_id = waiting.student_id AND newer.course_id = waiting.course_id
              AND newer.processing_date <= waiting.processing_date
        )
    )"""


def gold_source_rows(landing_rows: str, processing_dates: str) -> str:
    """Build a subquery for the Silver rows loaded into Gold on the given processing dates."""
    return layer_output_rows(
        "silver_data",
        cleaned(
            choices(
                layer_output_rows(
                    "bronze_data", choices(landing_rows), processing_dates
                )
            )
        ),
        processing_dates,
    )


def parse_csv_fields(line: str) -> str:
    """Build an expression that parses a CSV line into a list of values, with null for empty fields."""
    return rf"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda raw: nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '\"', '"'), raw), '')
    )"""


INTEGER_SHAPE = "'[+-]?[0-9]+'"
DOUBLE_SHAPE = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *|NaN'"
_CONVERSIONS = {
    "string": "{0}",
    "int": f"CASE WHEN regexp_full_match({{0}}, {INTEGER_SHAPE}) THEN try_cast({{0}} AS INTEGER) END",
    "double": f"CASE WHEN regexp_full_match({{0}}, {DOUBLE_SHAPE}) THEN try_cast({{0}} AS DOUBLE) END",
}

DATA_LINES = f"(SELECT *, {parse_csv_fields('line_text')} AS fields FROM extract_lines WHERE trim(line_text, ' ') <> '')"
TEXT_FIELDS = ", ".join(
    f"fields[{position}] AS {name}"
    for position, name in enumerate(EXTRACT_COLUMNS, start=1)
)
TYPED_FIELDS = ", ".join(
    _CONVERSIONS[field.dataType.simpleString()].format(f"fields[{position}]")
    + f" AS {field.name}"
    for position, field in enumerate(EXTRACT_SCHEMA, start=1)
)
