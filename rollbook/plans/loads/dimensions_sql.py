"""DuckDB SQL reference queries for the jobs in ``dimensions``."""

from rollbook.enrolment import DIM_COURSE, DIM_STUDENT
from rollbook.plans.shared_sql import (
    NEWEST_FIRST,
    first_row_per_key,
    format_each,
    table_after_upsert,
)

_WITH_ACTION = """
SELECT *, CASE WHEN {0}_id NOT IN (SELECT {0}_id FROM dim_{0}) THEN 'inserted'
               WHEN {0}_id IN (SELECT {0}_id FROM silver_data) THEN 'updated' ELSE 'kept' END AS merge_action
FROM {1}
"""
OVERWRITTEN_STUDENTS = _WITH_ACTION.format(
    "student", table_after_upsert(DIM_STUDENT, "silver_data")
)
OVERWRITTEN_COURSES = _WITH_ACTION.format(
    "course", table_after_upsert(DIM_COURSE, "silver_data")
)

RESTORED_IDS = format_each(
    """
    SELECT DISTINCT 'dim_{0}' AS table_name, {0}_id AS entity_id,
           if({0}_id IN (SELECT {0}_id FROM silver_data), 'silver_data', 'defaults') AS restored_from
    FROM fact_enrolment ANTI JOIN dim_{0} USING ({0}_id)
    """,
    ["student", "course"],
    "UNION ALL",
)

_DAILY_PROFILES = first_row_per_key(
    "silver_data", "student_id, processing_date", NEWEST_FIRST
)

_ANY_CHANGE = format_each(
    "{0} IS DISTINCT FROM lag({0}) OVER timeline", DIM_STUDENT.columns, " OR "
)
STUDENT_VERSIONS = f"""
WITH openings AS (
    SELECT * FROM (
        SELECT *, NULL::DATE AS valid_from FROM dim_student
        UNION ALL SELECT {", ".join(DIM_STUDENT.columns)}, processing_date FROM {_DAILY_PROFILES}
    )
    WINDOW timeline AS (PARTITION BY student_id ORDER BY valid_from NULLS FIRST)
    QUALIFY {_ANY_CHANGE}
)
SELECT * EXCLUDE (valid_from), (row_number() OVER versions)::INTEGER AS version_no, valid_from,
       lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY student_id ORDER BY valid_from NULLS FIRST)
"""

_PROFILE = format_each(
    "CASE profile_source WHEN 'delivered' THEN p.{0} WHEN 'stored' THEN d.{0} END AS {0}",
    ["age", "parent_involvement", "preferred_learning_style", "language_proficiency"],
)
PROFILES_AT_ENROLMENT = f"""
SELECT s.student_id, s.course_id, s.enrollment_date,
       CASE WHEN p.student_id IS NOT NULL THEN 'delivered'
            WHEN d.student_id IS NOT NULL AND s.enrollment_date IS NOT NULL THEN 'stored'
            ELSE 'none' END AS profile_source,
       p.processing_date AS profile_date, {_PROFILE}
FROM silver_data s
LEFT JOIN {_DAILY_PROFILES} p ON p.student_id = s.student_id AND p.processing_date <= s.enrollment_date
LEFT JOIN dim_student d ON d.student_id = s.student_id
QUALIFY row_number() OVER (PARTITION BY s.student_id, s.course_id ORDER BY p.processing_date DESC) = 1
"""

GRADE_LEVELS_PER_STUDENT = f"""
SELECT student_id, grade_level, count(*) AS enrolments, min(enrollment_date) AS first_enrolled,
       max(enrollment_date) AS last_enrolled, bool_or(is_newest) AS is_current
FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY {NEWEST_FIRST}) = 1 AS is_newest
    FROM silver_data WHERE grade_level IS NOT NULL
)
GROUP BY ALL
"""
