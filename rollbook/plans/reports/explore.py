"""Ad hoc SQL queries and table previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrolment import FACT, LANDING, LOADED_TABLES
from rollbook.sources.lakehouse import Lakehouse
from rollbook.table_spec import TableSpec

LAYERS = (LANDING, *LOADED_TABLES)

COURSE_FRESHNESS = """
WITH per_layer AS (
    SELECT 'landing' AS layer, course_id, count(*) AS row_count, max(processing_date) AS last_day
    FROM landing_rows GROUP BY course_id
    UNION ALL SELECT 'bronze', course_id, count(*), NULL FROM bronze_data GROUP BY course_id
    UNION ALL SELECT 'silver', course_id, count(*), NULL FROM silver_data GROUP BY course_id
    UNION ALL SELECT 'fact', course_id, count(*), max(processing_date) FROM fact_enrolment GROUP BY course_id
)
SELECT course_id,
       course_name,
       sum(if(layer = 'landing', row_count, 0)) AS landing_count,
       sum(if(layer = 'bronze', row_count, 0)) AS bronze_count,
       sum(if(layer = 'silver', row_count, 0)) AS silver_count,
       sum(if(layer = 'fact', row_count, 0)) AS fact_count,
       max(last_day) FILTER (WHERE layer = 'landing') AS last_landed,
       max(last_day) FILTER (WHERE layer = 'fact') AS last_in_gold
FROM per_layer LEFT JOIN dim_course USING (course_id)
GROUP BY course_id, course_name
"""


def sql_over_layers(
    spark: SparkSession,
    tables_dir: str,
    statement: str = COURSE_FRESHNESS,
    tables: Sequence[TableSpec] = LAYERS,
) -> DataFrame:
    """Register each existing table as a temporary view under its own name, then run a SQL statement.

    The default statement returns each course's row count per layer and its latest processing date in landing and Gold.
    """
    lake = Lakehouse(spark, tables_dir)
    for table in tables:
        if lake.exists(table):
            lake.read(table).createOrReplaceTempView(table.name)
        else:
            spark.catalog.dropTempView(table.name)
    return spark.sql(statement)


def preview_table(
    spark: SparkSession, tables_dir: str, table: TableSpec = FACT, n: int = 1000
) -> DataFrame:
    """Return the first ``n`` rows of a table, sorted by key and then attributes so the preview is deterministic."""
    return (
        Lakehouse(spark, tables_dir)
        .read(table)
        .orderBy(*table.key, *table.attributes)
        .limit(n)
    )
