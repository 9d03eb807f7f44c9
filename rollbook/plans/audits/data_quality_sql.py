"""DuckDB SQL equivalents of the ``data_quality`` jobs with their default arguments."""

from rollbook.enrolment import EXTRACT_COLUMNS, FACT, SILVER
from rollbook.plans.audits.data_quality import PLAUSIBLE_RANGES
from rollbook.plans.shared_sql import (
    REJECTION_REASON,
    HAS_IDS,
    HAS_REQUIRED,
    IDS,
    IS_VALID,
    TIEBREAK_ORDER,
    format_each,
)

ROWS_WITH_DUPLICATE_COUNTS = (
    "SELECT *, count(*) AS copies FROM landing_rows GROUP BY ALL"
)

ROWS_AFTER_EACH_RULE = f"""
SELECT processing_date,
       (SELECT count(*) FROM bronze_data WHERE processing_date = d.processing_date) AS input_rows,
       count(*) AS distinct_rows,
       count(*) FILTER ({HAS_REQUIRED}) AS required_rows,
       count(*) FILTER ({IS_VALID}) AS valid_rows
FROM (SELECT DISTINCT * FROM bronze_data) d
GROUP BY processing_date
"""

REJECTED_ROWS = f"""
SELECT *, CASE WHEN row_number() OVER (PARTITION BY processing_date, {IDS} ORDER BY {TIEBREAK_ORDER}) > 1
               THEN 'duplicate' ELSE {REJECTION_REASON} END AS reason
FROM landing_rows
QUALIFY reason IS NOT NULL
"""

_BRONZE_NULLS = "SELECT '{0}', count(*), count(*) - count({0}) FROM bronze_data"
NOT_NULL_FINDINGS = f"""
SELECT column_name, column_name IN {FACT.columns} AS binds_fact, checked_rows, null_rows, null_rows = 0 AS passed
FROM ({format_each(_BRONZE_NULLS, SILVER.not_null, " UNION ALL ")}) counts(column_name, checked_rows, null_rows)
"""

_DAILY_NULLS = "SELECT processing_date, '{0}', count(*) - count({0}) FROM landing_rows GROUP BY processing_date"
DAILY_NULL_RATES = f"""
WITH days AS (
    SELECT processing_date, count(*) AS day_rows,
           coalesce(2 * count(*) < lag(count(*)) OVER (ORDER BY processing_date), false) AS volume_breach
    FROM landing_rows GROUP BY processing_date
), rates AS (
    SELECT processing_date, column_name, day_rows, null_rows, null_rows / day_rows AS null_rate,
           column_name IN ('student_id', 'course_id', 'enrollment_date') AND 20 * null_rows > day_rows AS null_breach,
           volume_breach
    FROM ({format_each(_DAILY_NULLS, EXTRACT_COLUMNS, " UNION ALL ")}) counts(processing_date, column_name, null_rows)
    JOIN days USING (processing_date)
)
SELECT *, processing_date NOT IN (SELECT processing_date FROM rates WHERE null_breach OR volume_breach) AS day_passed
FROM rates
"""

DUPLICATE_SOURCE_KEYS = f"""
SELECT *, if(target_rows > 0, 'ambiguous_update', 'double_insert') AS conflict_kind
FROM (
    SELECT processing_date, {IDS}, count(*) AS source_rows, count(DISTINCT l) AS distinct_versions,
           (SELECT count(*) FROM bronze_data WHERE student_id = l.student_id AND course_id = l.course_id) AS target_rows
    FROM landing_rows l WHERE {HAS_IDS}
    GROUP BY processing_date, {IDS} HAVING count(*) > 1
)
"""

MISSING_MARKS_PER_COURSE = f"""
WITH marks AS (
    SELECT course_id, if(isnan(quiz_average_score), NULL, quiz_average_score) AS quiz,
           if(isnan(assignment_average_score), NULL, assignment_average_score) AS assigned,
           if(isnan(project_score), NULL, project_score) AS project
    FROM (SELECT DISTINCT * FROM bronze_data) WHERE {IS_VALID}
)
SELECT course_id, count(*) AS enrolments, count(*) - count(quiz) AS missing_quiz,
       count(*) - count(assigned) AS missing_assignment, count(*) - count(project) AS missing_project,
       count(quiz + assigned + project) AS fully_marked,
       avg(0.2 * coalesce(quiz, 0) + 0.2 * coalesce(assigned, 0) + 0.1 * coalesce(project, 0)) AS average_score,
       avg(0.2 * quiz + 0.2 * assigned + 0.1 * project) AS average_score_fully_marked
FROM marks GROUP BY course_id
"""

VALUES_OUT_OF_RANGE = "UNION ALL".join(f"""
    SELECT processing_date, '{name}' AS column_name, count(*) FILTER (NOT isnan({name})) AS checked_values,
           count(*) FILTER ({name} < {min_value}) AS below_range,
           count(*) FILTER (NOT isnan({name}) AND {name} > '{max_value}'::DOUBLE) AS above_range
    FROM landing_rows GROUP BY processing_date
    """ for name, (min_value, max_value) in PLAUSIBLE_RANGES.items())

STUDENT_ID_VARIANTS = """
SELECT upper(trim(student_id, ' ')) AS plain_id, student_id, count(*) AS landed_rows,
       count(*) OVER (PARTITION BY upper(trim(student_id, ' '))) AS spellings
FROM landing_rows GROUP BY student_id QUALIFY spellings > 1
"""
