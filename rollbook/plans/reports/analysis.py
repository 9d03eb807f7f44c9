"""Course and student analyses not covered by the report page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rollbook.enrolment import (
    DIM_COURSE,
    DIM_STUDENT,
    FACT,
    KEY_COLUMNS,
    LANDING,
    STUDENT_ATTRIBUTES,
)
from rollbook.functions.metrics import DELAYED, IN_PROGRESS, ON_TIME
from rollbook.operators.breakdown import aggregate_by_attribute, find_lowest_split_path
from rollbook.operators.dedupe import dedupe_by_key
from rollbook.operators.merge import semi_join_on_keys
from rollbook.operators.ranking import rank_groups, top_per_group
from rollbook.plans.gold_model import (
    AVERAGE_COMPLETION_DAYS,
    HEADLINE_MEASURES,
    TIMED_ENROLMENTS,
    compute_course_measures,
    read_star,
    read_student_star,
)
from rollbook.plans.layers import drop_columns_after, with_timeliness
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.scratch import materialise


def completion_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count on-time, delayed and in-progress enrolments, treating all landing rows as a single extract."""
    extract = Lakehouse(spark, tables_dir).read(LANDING).drop("processing_date")
    silver = with_timeliness(
        dedupe_by_key(drop_columns_after(extract, "completion_date"), KEY_COLUMNS)
    )
    counts = silver.groupBy("course_completion_rate").agg(
        F.count("*").alias("enrolments")
    )
    return rank_groups(counts, [F.asc("course_completion_rate")])


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join the fact table to the student and course dimensions. Unmatched keys get null attributes."""
    return read_star(Lakehouse(spark, tables_dir)).joined()


def measures_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the student count and averages for each course in the fact table, ranked by average score."""
    star = read_star(Lakehouse(spark, tables_dir), [DIM_COURSE])
    measures = compute_course_measures(star.fact)
    enriched = star.attach(measures, DIM_COURSE.key).select(
        *DIM_COURSE.columns, *measures.drop("course_id").columns
    )
    return rank_groups(
        enriched, [F.round("average_score", 6).desc(), F.asc("course_id")]
    )


def measures_by_student_attribute(
    spark: SparkSession, tables_dir: str, attributes: Sequence[str] = STUDENT_ATTRIBUTES
) -> DataFrame:
    """Compute the five headline measures for each value of each student attribute."""
    return aggregate_by_attribute(
        read_student_star(spark, tables_dir), HEADLINE_MEASURES, attributes
    )


def fact_totals(
    spark: SparkSession, tables_dir: str, by: Sequence[str] = ("student_id",)
) -> DataFrame:
    """Count fact rows and sum every numeric fact column per group (per student by default)."""
    numeric_cols = [
        field.name for field in FACT.schema if isinstance(field.dataType, NumericType)
    ]
    grouped = Lakehouse(spark, tables_dir).read(FACT).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("enrolments"),
        *(F.sum(name).alias(f"sum_{name}") for name in numeric_cols),
    )


def cohort_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate completion timeliness and average results by course and enrolment month."""
    category = F.col("course_completion_rate")
    on_time = F.count_if(category == ON_TIME)
    delayed = F.count_if(category == DELAYED)
    facts = Lakehouse(spark, tables_dir).read(FACT)
    return facts.groupBy(
        "course_id", F.trunc("enrollment_date", "month").alias("cohort_month")
    ).agg(
        F.count("*").alias("enrolments"),
        on_time.alias("on_time"),
        delayed.alias("delayed"),
        F.count_if(category == IN_PROGRESS).alias("in_progress"),
        F.try_divide(on_time, on_time + delayed).alias("on_time_share"),
        F.avg("completion_time_days").alias("average_completion_days"),
        F.avg("performance_score").alias("average_score"),
    )


def top_students_per_course(
    spark: SparkSession, tables_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` students in each course by performance score.

    The top scores are materialised before the name lookup, so that Spark knows the result is small and avoids
    shuffling the student dimension.
    """
    lake = Lakehouse(spark, tables_dir)
    scores = lake.read(FACT).select(*KEY_COLUMNS, "performance_score")
    ranked = top_per_group(
        scores, ["course_id"], [F.desc("performance_score"), F.asc("student_id")], k
    )
    top_scores = materialise(ranked, "best-scores")
    students = semi_join_on_keys(lake.read(DIM_STUDENT), top_scores, DIM_STUDENT.key)
    enriched = top_scores.join(students, "student_id", "left").join(
        lake.read(DIM_COURSE), "course_id", "left"
    )
    return enriched.select(
        "course_id",
        "student_id",
        "course_name",
        "name",
        "performance_score",
        "sort_rank",
    )


def greedy_split_path(
    spark: SparkSession,
    tables_dir: str,
    candidates: Sequence[str] = STUDENT_ATTRIBUTES,
    min_enrolments: int = 30,
) -> DataFrame:
    """Greedily split students one attribute at a time, following the lowest average completion time."""
    star = read_student_star(spark, tables_dir)
    return find_lowest_split_path(
        star, AVERAGE_COMPLETION_DAYS, TIMED_ENROLMENTS, candidates, min_enrolments
    )
