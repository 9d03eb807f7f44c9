"""Data quality audits for source rows, and quality gates that block bad loads.

Jobs that produce tables write to ``output_dir``, which defaults to a new scratch directory, and only read ``tables_dir``.
"""

import logging
import math
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.enrolment import (
    BRONZE,
    EXTRACT_COLUMNS,
    FACT,
    KEY_COLUMNS,
    LANDING,
    REQUIRED_COLUMNS,
    SCORE_WEIGHTS,
    SILVER,
)
from rollbook.errors import MergeConflictError, NotNullViolation
from rollbook.functions.compare import any_null, any_of
from rollbook.functions.metrics import performance_score
from rollbook.operators.cleaning import drop_missing_required
from rollbook.operators.dedupe import (
    count_row_occurrences,
    flag_survivors,
    find_duplicate_keys,
)
from rollbook.operators.frames import create_small_df
from rollbook.operators.merge import (
    find_duplicate_source_keys,
    semi_join_on_keys,
    anti_join_on_keys,
)
from rollbook.operators.quality import profile_nulls, raise_on_nulls
from rollbook.plans.layers import (
    DAILY_KEY,
    collect_processing_dates,
    distinct_enrolment_rows,
    is_valid,
    on_days,
    rejection_reason,
)
from rollbook.plans.loads.backfill import merge_days_into_bronze
from rollbook.plans.loads.gate import (
    DEFAULT_THRESHOLDS,
    QualityThresholds,
    hold_failing_days,
)
from rollbook.session import run_concurrently
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.scratch import Scratch, materialise
from rollbook.table_spec import TableSpec

log = logging.getLogger(__name__)

QUARANTINE = TableSpec(
    "quarantine", StructType([*LANDING.schema]).add("reason", "string", nullable=False)
)
VALIDATED_CANDIDATE = TableSpec("checked_candidate", BRONZE.schema)

# Inclusive (min, max) bounds for each numeric source column.
PLAUSIBLE_RANGES = {
    "age": (14, 18),
    "attendance_rate": (0, 100),
    "time_spent_on_course_hrs": (0, math.inf),
    "assignments_completed": (0, math.inf),
    "quizzes_completed": (0, math.inf),
    "forum_posts": (0, math.inf),
    "messages_sent": (0, math.inf),
    "quiz_average_score": (0, 100),
    "assignment_average_score": (0, 100),
    "project_score": (0, 100),
    "extra_credit": (0, 5),
    "overall_performance": (0, 100),
    "feedback_score": (1, 5),
}


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct landing rows, each with its occurrence count in ``copies``."""
    return count_row_occurrences(Lakehouse(spark, tables_dir).read(LANDING))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the Bronze rows remaining after each cleaning rule, per processing date."""
    bronze_df = Lakehouse(spark, tables_dir).read(BRONZE)
    distinct_df = distinct_enrolment_rows(bronze_df).unionByName(
        bronze_df.where(any_null(KEY_COLUMNS)).distinct()
    )
    rule_counts = distinct_df.groupBy("processing_date").agg(
        F.count("*").alias("distinct_rows"),
        F.count_if(~any_null(REQUIRED_COLUMNS)).alias("required_rows"),
        F.count_if(is_valid()).alias("valid_rows"),
    )
    return (
        bronze_df.groupBy("processing_date")
        .agg(F.count("*").alias("input_rows"))
        .join(rule_counts, "processing_date")
    )


def quarantine_rejected_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every landing row that the daily loads reject, unchanged and with its rejection ``reason``.

    Few rows share a key within a day. Only those are ranked; all other rows survive deduplication automatically.
    """
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    landed = lake.read(LANDING)
    with Scratch(spark, "quarantine") as scratch:
        duplicate_keys = scratch.materialise(find_duplicate_keys(landed, DAILY_KEY))
        duplicates_df = flag_survivors(
            semi_join_on_keys(landed, duplicate_keys, DAILY_KEY, null_keys_match=True),
            DAILY_KEY,
        )
        invalid_unique_df = anti_join_on_keys(
            landed.where(~is_valid()), duplicate_keys, DAILY_KEY, null_keys_match=True
        )
        flagged_df = duplicates_df.unionByName(
            invalid_unique_df.withColumn("is_survivor", F.lit(True))
        )
        reason = F.when(F.col("is_survivor"), rejection_reason()).otherwise("duplicate")
        return lake.replace(
            QUARANTINE,
            flagged_df.withColumn("reason", reason).where(F.isnotnull("reason")),
        )


def not_null_contract_check(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate Bronze against the NOT NULL constraints of Silver and the fact table, before defaults are applied.

    The candidate table is published only if it passes. The results, one row per column, are returned either way.
    """
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    candidate_df = lake.read(BRONZE)
    null_counts = profile_nulls(candidate_df, SILVER.not_null)
    profile = create_small_df(spark, null_counts.collect(), null_counts.schema)
    try:
        raise_on_nulls(profile, SILVER.name)
    except NotNullViolation as violation:
        log.warning("the candidate is not published: %s", violation)
    else:
        lake.replace(VALIDATED_CANDIDATE, candidate_df)
    return profile.select(
        "column_name",
        F.col("column_name").isin(FACT.not_null).alias("binds_fact"),
        "checked_rows",
        "null_rows",
        (F.col("null_rows") == 0).alias("passed"),
    )


def null_rate_gate(
    spark: SparkSession,
    tables_dir: str,
    max_null_rate: float = DEFAULT_THRESHOLDS.max_null_rate,
    min_volume_ratio: float = DEFAULT_THRESHOLDS.min_volume_ratio,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile each landing day's null rates and volume, and load only the days that meet both thresholds into Bronze.

    Failing days are put on hold, so every load rejects them until they are released. Returns the profile of all
    days, one row per day and column.
    """
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    landed = lake.read(LANDING)
    thresholds = QualityThresholds(max_null_rate, min_volume_ratio)
    profile = materialise(
        thresholds.profile(landed, tuple(EXTRACT_COLUMNS)), "day-profile"
    )
    merge_days_into_bronze(lake, landed, hold_failing_days(lake, profile))
    return profile


def merge_source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each landing day's duplicate keys, which fail the Bronze upsert unless the day is deduplicated first.

    Also attempts to upsert each affected day without deduplication and logs each failure. Bronze is not modified.
    """
    lake = Lakehouse.for_job(spark, tables_dir)
    landed = lake.read(LANDING)
    duplicate_keys = materialise(
        find_duplicate_keys(drop_missing_required(landed, KEY_COLUMNS), DAILY_KEY),
        "repeated-keys",
    )
    run_concurrently(
        spark,
        [
            partial(_try_upsert_without_dedupe, lake, landed, day)
            for day in collect_processing_dates(duplicate_keys)
        ],
    )
    return find_duplicate_source_keys(
        lake.read(BRONZE),
        semi_join_on_keys(landed, duplicate_keys, DAILY_KEY),
        KEY_COLUMNS,
        per=["processing_date"],
    )


def _try_upsert_without_dedupe(lake: Lakehouse, landed: DataFrame, day: date) -> None:
    try:
        lake.upsert(BRONZE, landed.where(on_days([day])))
    except MergeConflictError as conflict:
        log.warning("an upsert of %s as it stands is refused: %s", day, conflict)


def default_fill_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing scores per course, and show how much filling them with zero lowers the course's average score."""
    score_cols_by_flag = {
        "missing_quiz": "quiz_average_score",
        "missing_assignment": "assignment_average_score",
        "missing_project": "project_score",
    }
    valid_df = distinct_enrolment_rows(Lakehouse(spark, tables_dir).read(BRONZE)).where(
        is_valid()
    )
    missing_flags = {
        flag: F.isnull(column) | F.isnan(column)
        for flag, column in score_cols_by_flag.items()
    }
    filled_df = valid_df.withColumns(missing_flags).fillna(
        0.0, list(score_cols_by_flag.values())
    )
    has_all_scores = ~any_of(F.col(flag) for flag in score_cols_by_flag)
    score = performance_score(SCORE_WEIGHTS)
    return filled_df.groupBy("course_id").agg(
        F.count("*").alias("enrolments"),
        *(F.count_if(flag).alias(flag) for flag in score_cols_by_flag),
        F.count_if(has_all_scores).alias("fully_marked"),
        F.avg(score).alias("average_score"),
        F.avg(F.when(has_all_scores, score)).alias("average_score_fully_marked"),
    )


def value_range_check(
    spark: SparkSession,
    tables_dir: str,
    ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Count the values below and above the plausible range for each landing day and numeric column.

    The loads do not validate ranges, so these values affect the report's averages. Null and NaN are treated as missing.
    """
    range_checks = []
    for name, (min_value, max_value) in ranges.items():
        value = F.when(~F.isnan(name), F.col(name))
        range_counts = F.struct(
            F.count(value).alias("checked_values"),
            F.count_if(value < min_value).alias("below_range"),
            F.count_if(value > max_value).alias("above_range"),
        )
        range_checks.append(range_counts.alias(name))
    daily_counts = (
        Lakehouse(spark, tables_dir)
        .read(LANDING)
        .groupBy("processing_date")
        .agg(*range_checks)
    )
    column_counts = daily_counts.unpivot(
        "processing_date", list(ranges), "column_name", "finding"
    )
    return column_counts.select("processing_date", "column_name", "finding.*")


def student_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return student ids in the landing table that differ from another only in case or surrounding spaces.

    The loads match ids exactly, so each variant counts as a separate student in the report.
    """
    landed = Lakehouse(spark, tables_dir).read(LANDING).where(F.isnotnull("student_id"))
    return (
        landed.groupBy("student_id")
        .agg(F.count("*").alias("landed_rows"))
        .select(F.upper(F.trim("student_id")).alias("plain_id"), "*")
        .withColumn("spellings", F.count("*").over(Window.partitionBy("plain_id")))
        .where("spellings > 1")
    )
