"""DuckDB SQL reference queries for the jobs in ``maintenance`` with their default arguments."""

from rollbook.plans.shared_sql import (
    IDS,
    TIEBREAK_ORDER,
    SCORE,
    cleaned,
    first_row_per_key,
)

LATEST_DELIVERIES = f"SELECT * FROM {first_row_per_key('landing_rows', IDS, 'processing_date DESC, ' + TIEBREAK_ORDER)}"

CLEANED_BRONZE = f"SELECT * FROM {cleaned('(SELECT DISTINCT * FROM bronze_data)')}"

REPAIRED_SILVER = """
SELECT *, false AS repaired FROM silver_data WHERE completion_date IS DISTINCT FROM DATE '9999-12-31'
UNION ALL
SELECT * REPLACE (NULL AS completion_date, NULL AS completion_time_days, 'In-Progress' AS course_completion_rate), true
FROM (SELECT * FROM silver_data WHERE completion_date = DATE '9999-12-31')
"""

MIGRATED_FACTS = f"""
SELECT * REPLACE ({SCORE} / 0.5 AS performance_score) RENAME (course_completion_rate AS completion_timeliness)
FROM fact_enrolment
"""
