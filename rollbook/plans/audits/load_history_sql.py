"""DuckDB SQL equivalents of the jobs in ``load_history``."""

from rollbook.enrolment import EXTRACT_COLUMNS, FACT, GOLD_TABLES
from rollbook.plans.shared_sql import (
    HAS_IDS,
    IDS,
    IS_VALID,
    MEASURES,
    choices,
    cleaned,
    first_row_per_key,
    format_each,
)

_VALID_DAILY_RECORDS = cleaned(choices("landing_rows"))

_TABLE_SIZES = """
    SELECT processing_date, '{table}' AS table_name,
           (SELECT count(DISTINCT ({key})) FROM silver_data WHERE processing_date = d.processing_date) AS offered,
           (SELECT count(*) FROM (
               SELECT {key} FROM {table} UNION SELECT {key} FROM silver_data WHERE processing_date < d.processing_date
           )) AS size_before,
           (SELECT count(*) FROM (
               SELECT {key} FROM {table} UNION SELECT {key} FROM silver_data WHERE processing_date <= d.processing_date
           )) AS size_after
    FROM (SELECT DISTINCT processing_date FROM silver_data) d
"""
DAILY_MERGE_METRICS = f"""
SELECT processing_date, table_name, size_after - size_before AS rows_inserted, offered - rows_inserted AS rows_updated,
       0::BIGINT AS rows_deleted, offered AS rows_affected, size_after - offered AS rows_untouched,
       size_after AS total_rows
FROM ({"UNION ALL".join(_TABLE_SIZES.format(table=table.name, key=", ".join(table.key)) for table in GOLD_TABLES)})
"""

_CHANGES = format_each(
    "CASE WHEN {0} IS DISTINCT FROM lag({0}) OVER timeline THEN '{0}' END",
    EXTRACT_COLUMNS,
)
CHANGES_BETWEEN_DELIVERIES = f"""
SELECT {IDS}, processing_date, previous_date,
       CASE WHEN previous_date IS NULL THEN 'first' WHEN changes = '' THEN 'unchanged' ELSE 'changed' END
           AS change_type,
       CASE WHEN previous_date IS NOT NULL THEN changes END AS changed_columns
FROM (
    SELECT {IDS}, processing_date, lag(processing_date) OVER timeline AS previous_date,
           concat_ws(',', {_CHANGES}) AS changes
    FROM {choices("landing_rows")} WHERE {HAS_IDS}
    WINDOW timeline AS (PARTITION BY {IDS} ORDER BY processing_date)
)
"""

PROGRESS_REGRESSIONS = f"""
WITH valid AS MATERIALIZED (
    SELECT {IDS}, processing_date, assignments_completed::BIGINT + quizzes_completed AS work_done
    FROM {choices("landing_rows")} WHERE {IS_VALID}
)
SELECT {IDS}, v.processing_date, v.work_done,
       max(other.work_done) FILTER (other.processing_date < v.processing_date) AS work_done_before,
       v.processing_date = max(other.processing_date) AS is_latest
FROM valid v JOIN valid other USING ({IDS})
GROUP BY {IDS}, v.processing_date, v.work_done HAVING v.work_done < work_done_before
"""

DAILY_STATUS_TRANSITIONS = f"""
SELECT processing_date, from_status, to_status, count(*) AS enrolments
FROM (
    SELECT v.processing_date, v.status AS to_status,
           coalesce(lag(v.status) OVER (PARTITION BY {IDS} ORDER BY v.processing_date), f.status) AS from_status
    FROM {_VALID_DAILY_RECORDS} v LEFT JOIN fact_enrolment f USING ({IDS})
)
GROUP BY ALL
"""

MEASURES_AFTER_EACH_DAY = f"""
WITH days AS (
    SELECT DISTINCT processing_date AS load_day FROM landing_rows
), versions AS (
    SELECT {", ".join(FACT.columns)}, processing_date AS loaded_on FROM {_VALID_DAILY_RECORDS}
    UNION ALL SELECT *, DATE '-infinity' FROM fact_enrolment
), known AS (
    SELECT * FROM days LEFT JOIN versions ON loaded_on <= load_day
)
SELECT load_day AS processing_date, count(student_id) AS enrolments, {MEASURES}
FROM {first_row_per_key("known", f"load_day, {IDS}", "loaded_on DESC")}
GROUP BY load_day
"""
