"""DuckDB SQL equivalents of the ``consistency`` jobs with their default arguments."""

from rollbook.enrolment import DIM_COURSE, DIM_STUDENT, FACT
from rollbook.plans.shared_sql import (
    REJECTION_REASON,
    HAS_IDS,
    IDS,
    choices,
    format_each,
)

_MISMATCHED_COLUMNS = format_each(
    "CASE WHEN s.{0} IS DISTINCT FROM g.{0} THEN '{0}' END",
    [name for name in FACT.attributes if name != "processing_date"],
)
SILVER_GOLD_MISMATCHES = f"""
SELECT * FROM (
    SELECT {IDS},
           CASE WHEN g.student_id IS NULL THEN 'missing_in_gold' WHEN s.student_id IS NULL THEN 'missing_in_silver'
                ELSE 'different' END AS finding,
           CASE WHEN finding = 'different' THEN concat_ws(',', {_MISMATCHED_COLUMNS}) END AS differing_columns,
           s.processing_date AS silver_date, g.processing_date AS gold_date
    FROM silver_data s FULL JOIN fact_enrolment g USING ({IDS})
) WHERE differing_columns IS DISTINCT FROM ''
"""

UNMATCHED_IDS = format_each(
    """
    SELECT 'missing_{0}' AS finding, {0}_id AS entity_id, count(*) AS fact_rows
    FROM fact_enrolment ANTI JOIN dim_{0} USING ({0}_id) GROUP BY {0}_id
    UNION ALL SELECT 'unused_{0}', {0}_id, 0 FROM dim_{0} ANTI JOIN fact_enrolment USING ({0}_id)
    """,
    ["student", "course"],
    "UNION ALL",
)

STALE_ENROLMENTS = f"""
WITH judged AS (
    SELECT {IDS}, processing_date, {REJECTION_REASON} AS fault FROM {choices("landing_rows")} WHERE {HAS_IDS}
), kept AS (
    SELECT {IDS}, max(processing_date) AS kept_date FROM judged WHERE fault IS NULL GROUP BY ALL
)
SELECT {IDS}, kept_date, max(processing_date) AS rejected_date, arg_max(fault, processing_date) AS reason,
       count(*) AS rejected_days
FROM kept JOIN judged USING ({IDS}) WHERE processing_date > kept_date
GROUP BY ALL
"""

_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT processing_date, '{table.name}', {table.key[0]}, '{name}', count(*) "
    f"FROM silver_data GROUP BY processing_date, {table.key[0]}, {name}"
    for table in (DIM_STUDENT, DIM_COURSE)
    for name in table.attributes
)
CONFLICTING_ATTRIBUTES = f"""
SELECT processing_date, table_name, entity_id, attribute_name,
       sum(holders)::BIGINT AS source_rows, count(*) AS distinct_values, max(holders) AS commonest_rows
FROM ({_VALUE_COUNTS}) counts(processing_date, table_name, entity_id, attribute_name, holders)
GROUP BY ALL HAVING count(*) > 1
"""

STATUS_COMPLETION_DATE_CONSISTENCY = """
SELECT course_id, count(*) AS enrolments,
       count(*) FILTER (completed AND completion_date IS NULL) AS completed_without_date,
       count(completion_date) FILTER (NOT completed) AS unfinished_with_date,
       avg(completion_time_days) AS average_completion_days,
       avg(completion_time_days) FILTER (completed) AS average_days_of_completed
FROM (SELECT *, lower(trim(status, ' ')) = 'completed' AS completed FROM fact_enrolment) GROUP BY course_id
"""

FACT_SCORE_LIST_MISMATCHES = f"""
SELECT {IDS}, assignments_completed, assignment_average_score, len(scores)::INTEGER AS listed_assignments,
       list_avg(scores) AS listed_average
FROM (SELECT *, try_cast(assignment_scores AS DOUBLE[]) AS scores FROM fact_enrolment)
WHERE listed_assignments <> assignments_completed OR round(abs(listed_average - assignment_average_score), 6) > 0.1
"""
