"""The Gold star schema used by reports and models: table relationships and fact measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.enrolment import DIM_COURSE, DIM_STUDENT, FACT, KEY_COLUMNS
from rollbook.operators.measures import Count, DistinctCount, Mean, Sum
from rollbook.operators.star import StarSchema
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.parquet_folders import joins_by_bucket
from rollbook.sources.scratch import materialise
from rollbook.table_spec import TableSpec

TOTAL_STUDENTS = DistinctCount("total_students", "student_id")
TOTAL_COURSES = DistinctCount("total_courses", "course_id")
AVERAGE_SCORE = Mean("average_score", "performance_score")
AVERAGE_COMPLETION_DAYS = Mean("average_completion_days", "completion_time_days")
AVERAGE_QUIZ_SCORE = Mean("average_quiz_score", "quiz_average_score")
AVERAGES = (AVERAGE_SCORE, AVERAGE_COMPLETION_DAYS, AVERAGE_QUIZ_SCORE)
HEADLINE_MEASURES = (TOTAL_STUDENTS, TOTAL_COURSES, *AVERAGES)

ENROLMENTS = Count("enrolments")
TIMED_ENROLMENTS = Count("timed_enrolments", "completion_time_days")
TOTAL_HOURS = Sum("total_hours", "time_spent_on_course_hrs")


def read_star(
    lake: Lakehouse, dimensions: Sequence[TableSpec] = (DIM_STUDENT, DIM_COURSE)
) -> StarSchema:
    """Read the fact table and its dimensions from the same published snapshot."""
    return StarSchema(
        lake.read(FACT),
        KEY_COLUMNS,
        {dimension.key[0]: lake.read(dimension) for dimension in dimensions},
    )


def read_joined_star(
    lake: Lakehouse, enrichment_df: DataFrame | None = None
) -> DataFrame:
    """Read the joined star that a load returns, adding any per-enrolment columns from ``enrichment_df``.

    The joins to the student dimension and to ``enrichment_df`` reuse the bucketing written by the load.
    """
    dimensions = {
        dimension.key[0]: lake.read_by_bucket(dimension)
        for dimension in (DIM_STUDENT, DIM_COURSE)
    }
    joined_df = StarSchema(lake.read_by_bucket(FACT), KEY_COLUMNS, dimensions).joined()
    if enrichment_df is None:
        return joined_df
    with joins_by_bucket(lake.spark):
        return materialise(
            joined_df.join(enrichment_df, list(KEY_COLUMNS), "left"), "star"
        )


def read_student_star(spark: SparkSession, tables_dir: str) -> StarSchema:
    """Read the fact table with only the student dimension."""
    return read_star(Lakehouse(spark, tables_dir), [DIM_STUDENT])


def compute_course_measures(facts: DataFrame) -> DataFrame:
    """Compute student counts and averages per course. Students are unique per course, so a plain count suffices."""
    averages = [F.avg(average.column).alias(average.name) for average in AVERAGES]
    return facts.groupBy("course_id").agg(
        F.count("*").alias(TOTAL_STUDENTS.name), *averages
    )
