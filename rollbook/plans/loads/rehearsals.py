"""Dry-run the loads against a folder of existing tables and return the resulting data.

``tables_dir`` is treated as read-only. Results are published to ``output_dir``, which defaults to a new scratch folder,
so a load can be tested on real data without modifying it. Set ``output_dir`` to ``tables_dir`` to load in place.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.enrolment import (
    DIM_STUDENT,
    FACT,
    KEY_COLUMNS,
    LANDING,
    LOADED_TABLES,
    SILVER,
)
from rollbook.operators.frames import union_all
from rollbook.operators.quality import describe_columns
from rollbook.plans.gold_model import read_joined_star
from rollbook.plans.loads.backfill import backfill, catch_up, release_day
from rollbook.plans.loads.daily_load import NO_RETRY, load_day, load_gold, load_silver
from rollbook.plans.loads.gate import (
    DEFAULT_THRESHOLDS,
    QualityThresholds,
    hold_failing_days,
)
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.scratch import new_scratch_folder

# Default dry-run date for each source layer.
SILVER_DAY = date(2024, 2, 26)
BRONZE_DAY = date(2024, 2, 29)
LANDED_DAY = date(2024, 3, 4)
HELD_DAY = date(2024, 3, 9)

_IDENTIFYING_COLUMNS = (
    "student_id",
    "course_id",
    "name",
    "course_name",
    "status",
    "processing_date",
)


def bronze_to_silver(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = BRONZE_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the Bronze rows for ``run_date``, merge them into Silver and return the Silver table."""
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    load_silver(lake, run_date)
    return lake.read(SILVER)


def silver_to_gold(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = SILVER_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the Silver rows for ``run_date`` into the three Gold tables and return the joined star schema."""
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    load_gold(lake, run_date)
    return read_joined_star(lake)


def first_load_bootstrap(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = LANDED_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Create the tables in a new environment, load its first landed day and return the fact table."""
    lake = Lakehouse(spark, output_dir or new_scratch_folder(spark, "tables"))
    lake.create_missing(LOADED_TABLES)
    load_day(lake, Lakehouse(spark, tables_dir).read(LANDING), run_date, retry=NO_RETRY)
    return lake.read(FACT)


def backfill_landed_days(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill a range of landed days in date order and return the joined star schema."""
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    backfill(lake, lake.read(LANDING), first_day, last_day)
    return read_joined_star(lake)


def catch_up_lagging_layers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate all pending Bronze and Silver days downstream and return the joined star schema."""
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    catch_up(lake)
    return read_joined_star(lake)


def release_held_day(
    spark: SparkSession,
    tables_dir: str,
    day: date = HELD_DAY,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill new tables with the landed days that pass the quality gate, then release ``day`` in a separate run.

    Returns the joined star schema with each fact's ``date_before_release``, or null for facts inserted by the release.
    """
    landed_df = Lakehouse(spark, tables_dir).read(LANDING)
    gated_lake = Lakehouse(spark, output_dir or new_scratch_folder(spark, "tables"))
    backfill(
        gated_lake,
        landed_df,
        landed_days=hold_failing_days(gated_lake, limits.profile(landed_df)),
    )
    gated_lake.create_missing(LOADED_TABLES)
    pre_release_df = gated_lake.read_by_bucket(FACT).select(
        *KEY_COLUMNS, F.col("processing_date").alias("date_before_release")
    )

    released_lake = Lakehouse(spark, gated_lake.root)
    release_day(released_lake, landed_df, day)
    return read_joined_star(released_lake, pre_release_df)


def publish_named_tables(
    spark: SparkSession,
    tables_dir: str,
    namespace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Register the five tables in a catalog namespace, a new one by default, and load all landed days.

    Returns each table's column names, types, row counts and null counts, queried by table name through the catalog.
    """
    lake, namespace = (
        Lakehouse.for_job(spark, tables_dir, output_dir),
        namespace or f"rollbook_{uuid4().hex}",
    )
    lake.name_tables(LOADED_TABLES, namespace)
    backfill(lake, lake.read(LANDING))
    column_stats = {
        table.name: describe_columns(spark.table(f"{namespace}.{table.name}"))
        for table in LOADED_TABLES
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in column_stats.items()
    )


def resume_failed_run(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = LANDED_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: stop a day's load after its first Gold merge, then resume from stored state only.

    Returns the identifying columns of every row in the five tables, to show that none was lost or duplicated.
    """
    interrupted_lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    load_day(
        interrupted_lake,
        interrupted_lake.read(LANDING),
        run_date,
        retry=NO_RETRY,
        stop_after=DIM_STUDENT,
    )

    resumed_lake = Lakehouse.for_job(spark, tables_dir, interrupted_lake.root)
    load_day(resumed_lake, resumed_lake.read(LANDING), run_date, retry=NO_RETRY)

    table_dfs = [
        resumed_lake.read(table).withColumn("table_name", F.lit(table.name))
        for table in LOADED_TABLES
    ]
    output_columns = ["table_name", *_IDENTIFYING_COLUMNS]
    return union_all(
        df.select(*(name for name in output_columns if name in df.columns))
        for df in table_dfs
    )
