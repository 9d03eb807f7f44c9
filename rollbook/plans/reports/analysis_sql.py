"""DuckDB reference queries for the jobs in ``analysis``, using their default arguments."""

from rollbook.enrolment import FACT, STUDENT_ATTRIBUTES
from rollbook.plans.shared_sql import (
    AVERAGES,
    IDS,
    TIEBREAK_ORDER,
    MEASURES,
    STAR,
    cleaned,
    first_row_per_key,
    format_each,
)

ENROLMENTS_PER_CATEGORY = f"""
SELECT course_completion_rate, count(*) AS enrolments,
       (row_number() OVER (ORDER BY course_completion_rate))::INTEGER AS sort_rank
FROM {cleaned(first_row_per_key("landing_rows", IDS, TIEBREAK_ORDER))}
GROUP BY course_completion_rate
"""

JOINED_STAR = f"SELECT * FROM {STAR}"

RANKED_COURSES = f"""
SELECT *, (row_number() OVER (ORDER BY round(average_score, 6) DESC, course_id))::INTEGER AS sort_rank
FROM (
    SELECT course_id, course_name, grade_level, count(DISTINCT student_id) AS total_students, {AVERAGES}
    FROM {STAR} GROUP BY ALL
)
"""

MEASURES_PER_ATTRIBUTE_VALUE = format_each(
    f"SELECT '{{0}}' AS attribute_name, {{0}}::VARCHAR AS attribute_value, {MEASURES} FROM {STAR} GROUP BY {{0}}",
    STUDENT_ATTRIBUTES,
    " UNION ALL ",
)

_SUM_TYPES = {"int": "BIGINT", "double": "DOUBLE"}
_SUMS = ", ".join(
    f"sum({field.name})::{_SUM_TYPES[field.dataType.simpleString()]} AS sum_{field.name}"
    for field in FACT.schema
    if field.dataType.simpleString() in _SUM_TYPES
)
SUMS_PER_STUDENT = f"SELECT student_id, count(*) AS enrolments, {_SUMS} FROM fact_enrolment GROUP BY student_id"

MONTHLY_COHORTS = """
SELECT course_id, date_trunc('month', enrollment_date)::DATE AS cohort_month, count(*) AS enrolments,
       count(*) FILTER (course_completion_rate = 'On-Time') AS on_time,
       count(*) FILTER (course_completion_rate = 'Delayed') AS delayed,
       count(*) FILTER (course_completion_rate = 'In-Progress') AS in_progress,
       on_time / nullif(on_time + delayed, 0) AS on_time_share,
       avg(completion_time_days) AS average_completion_days, avg(performance_score) AS average_score
FROM fact_enrolment GROUP BY course_id, cohort_month
"""

TOP_STUDENTS_PER_COURSE = f"""
SELECT course_id, student_id, course_name, name, performance_score,
       (row_number() OVER (PARTITION BY course_id ORDER BY performance_score DESC, student_id))::INTEGER AS sort_rank
FROM {STAR} QUALIFY sort_rank <= 5
"""

_ATTRIBUTE_VALUES = f"""
    SELECT {IDS}, completion_time_days, '{{0}}' AS attribute_name, {{0}}::VARCHAR AS attribute_value
    FROM fact_enrolment JOIN dim_student USING (student_id) WHERE completion_time_days IS NOT NULL
"""
_STEP = """
step_{0} AS MATERIALIZED (
    SELECT {0} AS step_no, attribute_name, attribute_value, count(*) AS timed_enrolments,
           avg(completion_time_days) AS average_completion_days
    FROM before_{0} GROUP BY attribute_name, attribute_value HAVING count(*) >= 30
    ORDER BY average_completion_days, attribute_name, attribute_value LIMIT 1
), before_{1} AS MATERIALIZED (
    SELECT * FROM before_{0}
    SEMI JOIN (SELECT * FROM before_{0} JOIN step_{0} USING (attribute_name, attribute_value))
        USING (student_id, course_id)
    ANTI JOIN step_{0} USING (attribute_name)
)"""
_STEPS = range(1, len(STUDENT_ATTRIBUTES) + 1)
PATH_OF_FASTEST_SPLITS = f"""
WITH before_1 AS MATERIALIZED ({format_each(_ATTRIBUTE_VALUES, STUDENT_ATTRIBUTES, "UNION ALL")}),
{",".join(_STEP.format(step, step + 1) for step in _STEPS)}
{" UNION ALL ".join(f"SELECT * FROM step_{step}" for step in _STEPS)}
"""
