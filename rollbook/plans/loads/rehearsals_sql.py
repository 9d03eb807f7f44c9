"""DuckDB reference queries for the jobs in ``rehearsals``, using their default arguments."""

from rollbook.enrolment import (
    BRONZE,
    DIM_COURSE,
    DIM_STUDENT,
    FACT,
    REQUIRED_COLUMNS,
    SILVER,
)
from rollbook.plans.shared_sql import (
    HAS_IDS,
    IDS,
    bronze_after_upsert,
    choices,
    cleaned,
    first_row_per_key,
    format_each,
    table_after_upsert,
    on_day,
    gold_source_rows,
    star_after_load,
)
from rollbook.table_spec import TableSpec

_LANDED_DAY = on_day("landing_rows", "2024-03-04")

SILVER_AFTER_BRONZE_DAY = f"""
WITH batch AS MATERIALIZED {cleaned(choices(on_day("bronze_data", "2024-02-29")))}
SELECT * FROM {table_after_upsert(SILVER, "batch")}
"""

STAR_AFTER_SILVER_DAY = star_after_load(on_day("silver_data", "2024-02-26"))

FACTS_AFTER_FIRST_LOAD = (
    f"SELECT {', '.join(FACT.columns)} FROM {cleaned(choices(_LANDED_DAY))}"
)

STAR_AFTER_BACKFILL = star_after_load(
    gold_source_rows("landing_rows", "SELECT processing_date FROM landing_rows")
)

STAR_AFTER_CATCH_UP = star_after_load(f"""(
    WITH from_bronze AS MATERIALIZED {cleaned(choices("bronze_data"))}
    SELECT * FROM from_bronze UNION ALL SELECT * FROM silver_data ANTI JOIN from_bronze USING ({IDS}, processing_date)
)""")

_DAYS_WITHIN_THRESHOLDS = f"""(
    SELECT processing_date FROM landing_rows GROUP BY processing_date
    QUALIFY {format_each("count_if({0} IS NULL) / count(*) <= 0.05", REQUIRED_COLUMNS, " AND ")}
        AND count(*) >= 0.5 * lag(count(*), 1, 0) OVER (ORDER BY processing_date)
)"""
STAR_AFTER_RELEASE = f"""
WITH valid AS MATERIALIZED {cleaned(choices("landing_rows"))},
passed AS MATERIALIZED (SELECT * FROM valid WHERE processing_date IN {_DAYS_WITHIN_THRESHOLDS})
SELECT * FROM ({star_after_load(f"(FROM passed UNION ALL FROM {on_day('valid', '2024-03-09')})", from_empty=True)})
LEFT JOIN (SELECT {IDS}, max(processing_date) AS date_before_release FROM passed GROUP BY ALL) USING ({IDS})
"""


def _describe_columns_sql(table: TableSpec, relation: str) -> str:
    column_stats = ", ".join(
        f"{{column_name: '{field.name}', column_position: {position}, data_type: '{field.dataType.simpleString()}', "
        f"table_rows: count(*), null_rows: count(*) - count({field.name})}}"
        for position, field in enumerate(table.schema, start=1)
    )
    return f"SELECT '{table.name}' AS table_name, unnest([{column_stats}], recursive := true) FROM {relation}"


_LATEST_RECORDS = f"""(
    SELECT * FROM {first_row_per_key("chosen", IDS, "processing_date DESC")} WHERE {HAS_IDS}
    UNION ALL SELECT * FROM chosen WHERE NOT ({HAS_IDS})
)"""
COLUMNS_AFTER_BACKFILL = f"""
WITH chosen AS MATERIALIZED {choices("landing_rows")},
arrived AS MATERIALIZED {gold_source_rows("landing_rows", "SELECT processing_date FROM landing_rows")}
{_describe_columns_sql(BRONZE, bronze_after_upsert(_LATEST_RECORDS))} UNION ALL
{" UNION ALL ".join(_describe_columns_sql(table, table_after_upsert(table, "arrived")) for table in (SILVER, DIM_STUDENT, DIM_COURSE, FACT))}
"""

ALL_ROWS_AFTER_ONE_LOAD = f"""
WITH arrived AS MATERIALIZED {gold_source_rows(_LANDED_DAY, "DATE '2024-03-04'")}
SELECT 'bronze_data' AS table_name, {IDS}, name, course_name, status, processing_date
FROM {bronze_after_upsert(choices(_LANDED_DAY))}
UNION ALL SELECT 'silver_data', {IDS}, name, course_name, status, processing_date FROM {table_after_upsert(SILVER, "arrived")}
UNION ALL SELECT 'dim_student', student_id, NULL, name, NULL, NULL, NULL FROM {table_after_upsert(DIM_STUDENT, "arrived")}
UNION ALL SELECT 'dim_course', NULL, course_id, NULL, course_name, NULL, NULL FROM {table_after_upsert(DIM_COURSE, "arrived")}
UNION ALL SELECT 'fact_enrolment', {IDS}, NULL, NULL, status, processing_date FROM {table_after_upsert(FACT, "arrived")}
"""
