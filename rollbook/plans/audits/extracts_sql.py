"""DuckDB SQL equivalents of the jobs in ``extracts``, using their default arguments."""

from rollbook.enrolment import EXTRACT_COLUMNS
from rollbook.plans.shared_sql import (
    COMPLETED,
    DATA_LINES,
    DOUBLE_SHAPE,
    ENROLLED,
    IDS,
    INTEGER_SHAPE,
    IS_VALID,
    TIEBREAK_ORDER,
    TEXT_FIELDS,
    TYPED_FIELDS,
    parse_csv_fields,
    first_row_per_key,
    format_each,
)

FILE_OUTCOMES = f"""
WITH seen AS (
    SELECT file_id, run_id, started_at FROM extract_files
    JOIN load_runs ON modified_at >= date_trunc('day', started_at) AND modified_at < started_at
), counted AS (
    SELECT file_id, file_name,
           (SELECT count(*) FROM {DATA_LINES} WHERE file_id = f.file_id) AS data_rows,
           (SELECT count(*) FROM seen WHERE file_id = f.file_id) AS runs_seen,
           (SELECT run_id FROM seen WHERE file_id = f.file_id ORDER BY started_at, run_id LIMIT 1) AS first_run_id
    FROM extract_files f
)
SELECT *,
       CASE WHEN runs_seen = 0 THEN 'missed' WHEN data_rows = 0 THEN 'empty' WHEN data_rows < 2 THEN 'too_short'
            WHEN runs_seen > 1 THEN 'landed_again' ELSE 'landed' END AS outcome,
       if(outcome LIKE 'landed%', data_rows * runs_seen, 0) AS landed_rows
FROM counted
"""

FILE_STRUCTURE = f"""
WITH headers AS (
    SELECT file_id, coalesce(trim(header_line, ' '), '') = '' AS absent, {EXTRACT_COLUMNS} AS expected,
           {parse_csv_fields("lower(header_line)")} AS names
    FROM extract_files
)
SELECT file_id,
       CASE WHEN absent THEN 'absent' WHEN names = expected THEN 'ok'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered' ELSE 'different' END AS header_state,
       CASE WHEN NOT absent THEN list_min(list_filter(
           generate_series(1, greatest(len(names), 34)), lambda i: i > 34 OR names[i] IS DISTINCT FROM expected[i]
       ))::INTEGER END AS first_bad_position,
       coalesce(data_rows, 0) AS data_rows, coalesce(short_rows, 0) AS short_rows, coalesce(long_rows, 0) AS long_rows
FROM headers LEFT JOIN (
    SELECT file_id, count(*) AS data_rows, count(*) FILTER (len(fields) < 34) AS short_rows,
           count(*) FILTER (len(fields) > 34) AS long_rows
    FROM {DATA_LINES} GROUP BY file_id
) USING (file_id)
"""

INFERRED_FIELD_TYPES = f"""
WITH headers AS (
    SELECT file_id, generate_subscripts(names, 1)::INTEGER AS field_position, unnest(names) AS column_name
    FROM (SELECT file_id, {parse_csv_fields("header_line")} AS names FROM extract_files WHERE trim(header_line, ' ') <> '')
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS field_position, unnest(fields) AS cell FROM {DATA_LINES}
)
SELECT file_id, headers.field_position, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(cell AS INTEGER)) FILTER (regexp_full_match(cell, {INTEGER_SHAPE})) THEN 'int'
           WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, {INTEGER_SHAPE})) THEN 'bigint'
           WHEN count(cell) FILTER (regexp_full_match(cell, {DOUBLE_SHAPE})) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(cell) AS value_count
FROM headers LEFT JOIN cells USING (file_id, field_position)
GROUP BY ALL
"""

TYPED_LINES = f"SELECT line_id, file_id, {TYPED_FIELDS} FROM {DATA_LINES}"

LINES_TYPED_BY_HEADER = f"""
SELECT line_id, file_id, {TYPED_FIELDS} FROM (
    SELECT line_id, file_id, list_transform(expected, lambda name, usual: CASE
        WHEN list_contains(names, name) THEN fields[list_position(names, name)]
        WHEN list_contains(expected, names[usual]) THEN NULL
        ELSE fields[usual]
    END) AS fields
    FROM (
        SELECT *, {EXTRACT_COLUMNS} AS expected, {parse_csv_fields("lower(header_line)")} AS names
        FROM {DATA_LINES} LEFT JOIN extract_files USING (file_id)
    )
)
"""

_COLUMN_PARSE_FAILURES = """
SELECT file_id, '{0}' AS column_name, count(*) AS failed_values, min(delivered.{0}) AS example
FROM delivered JOIN parsed USING (line_id, file_id) WHERE delivered.{0} IS NOT NULL AND parsed.{0} IS NULL
GROUP BY file_id
"""
PARSE_FAILURES = f"""
WITH delivered AS MATERIALIZED (SELECT line_id, file_id, {TEXT_FIELDS} FROM {DATA_LINES}),
     parsed AS MATERIALIZED (
         SELECT * REPLACE ({ENROLLED} AS enrollment_date, {COMPLETED} AS completion_date) FROM ({TYPED_LINES})
     )
{format_each(_COLUMN_PARSE_FAILURES, EXTRACT_COLUMNS, "UNION ALL")}
"""

DUPLICATE_FILES = f"""
SELECT file_id, file_name, len(content) AS data_rows, first_value(file_id) OVER same_content AS original_file_id,
       (modified_at::DATE - (first_value(modified_at) OVER same_content)::DATE)::INTEGER AS days_later
FROM extract_files
JOIN (SELECT file_id, list(line_text ORDER BY line_text) AS content FROM {DATA_LINES} GROUP BY file_id) USING (file_id)
WINDOW same_content AS (PARTITION BY content ORDER BY modified_at, file_id)
QUALIFY file_id <> original_file_id
"""

ROWS_PER_LAYER = f"""
WITH raw AS MATERIALIZED ({TYPED_LINES}),
     bronze AS MATERIALIZED {first_row_per_key("raw", IDS, TIEBREAK_ORDER)},
     silver AS (SELECT * FROM bronze WHERE {IS_VALID})
SELECT 'raw' AS layer_name, count(*) AS row_count FROM raw
UNION ALL SELECT 'bronze_data', count(*) FROM bronze
UNION ALL SELECT 'silver_data', count(*) FROM silver
UNION ALL SELECT 'dim_student', count(DISTINCT student_id) FROM silver
UNION ALL SELECT 'dim_course', count(DISTINCT course_id) FROM silver
UNION ALL SELECT 'fact_enrolment', count(*) FROM silver
"""
