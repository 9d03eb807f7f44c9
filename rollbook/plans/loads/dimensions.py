"""Maintain the dimension tables, with history (SCD Type 2) and without (SCD Type 1).

Jobs treat ``tables_dir`` as read-only and publish any writes to ``output_dir``, which defaults to a new scratch folder.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.enrolment import (
    DEFAULTS,
    DIM_COURSE,
    DIM_STUDENT,
    FACT,
    KEY_COLUMNS,
    SILVER,
)
from rollbook.operators.cleaning import fill_defaults
from rollbook.operators.frames import union_all
from rollbook.operators.history import as_of_join, compute_scd2_changes, initialise_scd2
from rollbook.operators.merge import upsert, anti_join_on_keys
from rollbook.plans.layers import (
    get_daily_dimension_rows,
    build_dimension_rows,
    on_days,
)
from rollbook.session import run_concurrently
from rollbook.sources.lakehouse import Lakehouse, StagedTable
from rollbook.sources.scratch import materialise
from rollbook.table_spec import TableSpec

STUDENT_HISTORY = TableSpec(
    "dim_student_history",
    StructType([*DIM_STUDENT.schema])
    .add("version_no", "integer", nullable=False)
    .add("valid_from", "date")
    .add("valid_to", "date")
    .add("is_current", "boolean", nullable=False),
    key=("student_id", "version_no"),
    bucketed=True,
)

GRADE_LEVEL_BRIDGE = TableSpec(
    "student_grade_level_bridge",
    StructType()
    .add("student_id", "string", nullable=False)
    .add("grade_level", "string", nullable=False)
    .add("enrolments", "long", nullable=False)
    .add("first_enrolled", "date")
    .add("last_enrolled", "date")
    .add("is_current", "boolean", nullable=False),
    key=("student_id", "grade_level"),
)

PROFILE_COLUMNS = (
    "age",
    "parent_involvement",
    "preferred_learning_style",
    "language_proficiency",
)


def upsert_dim_student(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each student's latest Silver row and return the dimension with a ``merge_action`` column."""
    return _overwrite_dimension(
        Lakehouse.for_job(spark, tables_dir, output_dir), DIM_STUDENT
    )


def upsert_dim_course(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each course's latest Silver row and return the dimension with a ``merge_action`` column."""
    return _overwrite_dimension(
        Lakehouse.for_job(spark, tables_dir, output_dir), DIM_COURSE
    )


def _overwrite_dimension(lake: Lakehouse, dimension: TableSpec) -> DataFrame:
    # Each day's update overwrites the previous one, so only the latest needs to be merged.
    existing_df = lake.read_or_empty(dimension)
    updates_df = materialise(
        build_dimension_rows(lake.read(SILVER), dimension), "dimension-offers"
    )
    lake.upsert(dimension, updates_df)
    return upsert(existing_df, updates_df, dimension.key)


def restore_missing_dimension_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert students and courses referenced by facts but missing from their dimension, and return the inserted ids.

    Each is restored from its latest Silver row. Ids also missing from Silver get a placeholder row of defaults, to be
    overwritten when their next record arrives. ``restored_from`` identifies the source used.
    """
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    results = run_concurrently(
        spark,
        [
            partial(_stage_missing_rows, lake, table)
            for table in (DIM_STUDENT, DIM_COURSE)
        ],
    )
    lake.publish(*(staged for staged, _ in results))
    return union_all(inserted_ids_df for _, inserted_ids_df in results)


def _stage_missing_rows(
    lake: Lakehouse, dimension: TableSpec
) -> tuple[StagedTable, DataFrame]:
    (key,) = dimension.key
    missing_keys_df = anti_join_on_keys(
        lake.read(FACT).select(key).distinct(), lake.read_or_empty(dimension), [key]
    )
    source_df = build_dimension_rows(lake.read_or_empty(SILVER), dimension).withColumn(
        "restored_from", F.lit(SILVER.name)
    )
    filled_df = fill_defaults(
        missing_keys_df.join(source_df, key, "left"),
        DEFAULTS | {"restored_from": "defaults"},
    )
    restored_df = materialise(filled_df, "missing-dimension-rows")
    inserted_ids_df = restored_df.select(
        F.lit(dimension.name).alias("table_name"),
        F.col(key).alias("entity_id"),
        "restored_from",
    )
    return lake.stage_upsert(dimension, restored_df), inserted_ids_df


def dim_student_history(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Record each change to a student's attributes in Silver as a new SCD Type 2 version, and return all versions.

    The history is initialised from the stored dimension. Previously applied days add no versions. If ``run_date`` is
    set, only that day is read.
    """
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    if not lake.exists(STUDENT_HISTORY):
        lake.replace(STUDENT_HISTORY, initialise_scd2(lake.read_or_empty(DIM_STUDENT)))
    silver_df = lake.read(SILVER)
    updates_df = get_daily_dimension_rows(
        silver_df.where(on_days([run_date])) if run_date else silver_df, DIM_STUDENT
    )
    changes_df = compute_scd2_changes(
        lake.read(STUDENT_HISTORY), updates_df, DIM_STUDENT.key, "processing_date"
    )
    lake.upsert(STUDENT_HISTORY, changes_df)
    return lake.read(STUDENT_HISTORY)


def student_profile_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each Silver enrolment with the student's attributes as of the enrolment date.

    ``profile_source`` is ``delivered`` for a profile from Silver, ``stored`` if only the dimension had the student as
    of that date, and ``none`` otherwise.
    """
    lake = Lakehouse(spark, tables_dir)
    silver_df = lake.read(SILVER)
    daily_profiles_df = get_daily_dimension_rows(
        silver_df, DIM_STUDENT
    ).withColumnRenamed("processing_date", "profile_date")
    profiles_df = union_all(
        df.withColumn("profile_source", F.lit(source))
        for source, df in (
            ("delivered", daily_profiles_df),
            ("stored", lake.read(DIM_STUDENT)),
        )
    ).select("student_id", "profile_source", "profile_date", *PROFILE_COLUMNS)
    enrolments_df = silver_df.select(*KEY_COLUMNS, "enrollment_date")
    return (
        as_of_join(
            enrolments_df,
            profiles_df,
            DIM_STUDENT.key,
            at="enrollment_date",
            since="profile_date",
        )
        .select(
            *enrolments_df.columns, "profile_source", "profile_date", *PROFILE_COLUMNS
        )
        .fillna({"profile_source": "none"})
    )


def student_grade_level_bridge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bridge table of students and grade levels, marking the level of their latest enrolment as current.

    In many courses the grade level varies by student, so the course dimension's single value cannot represent it.
    """
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    latest_first_sort_key = F.struct(
        -F.unix_date("processing_date"),
        F.isnull("enrollment_date"),
        -F.unix_date("enrollment_date"),
        "course_id",
    )
    grade_levels_df = (
        lake.read(SILVER)
        .where(F.isnotnull("grade_level"))
        .groupBy(*GRADE_LEVEL_BRIDGE.key)
        .agg(
            F.count("*").alias("enrolments"),
            F.min("enrollment_date").alias("first_enrolled"),
            F.max("enrollment_date").alias("last_enrolled"),
            F.min(latest_first_sort_key).alias("newest"),
        )
    )
    is_current = (
        F.row_number().over(Window.partitionBy("student_id").orderBy("newest")) == 1
    )
    return lake.replace(
        GRADE_LEVEL_BRIDGE, grade_levels_df.withColumn("is_current", is_current)
    )
