"""Approximate metrics from mergeable sketches, trading a small error for much lower compute cost."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.enrolment import FACT, KEY_COLUMNS, LANDING
from rollbook.operators.cleaning import drop_missing_required
from rollbook.operators.frames import create_small_df, union_all
from rollbook.operators.measures import (
    grouping_set_keys,
    cube_slices,
    explode_grouping_sets,
)
from rollbook.plans.gold_model import read_student_star
from rollbook.plans.layers import on_days
from rollbook.plans.reports.page import SLICERS
from rollbook.sources.lakehouse import Lakehouse
from rollbook.table_spec import TableSpec

# 2**14 HyperLogLog registers: a standard error of 0.8 % in at most 16 KiB.
_SKETCH_BITS = 14

_SKETCHED_ROWS_PREFIX = "sketched/"

STUDENT_SKETCHES = TableSpec(
    "daily_student_sketches",
    StructType()
    .add("course_id", "string")
    .add("processing_date", "date")
    .add("landed_rows", "long")
    .add("students", "binary"),
    key=("course_id", "processing_date"),
)


def approx_students_by_slicer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count enrolments and estimate distinct students over a cube of the slicer columns.

    Sketches are built once at the finest grain (all three slicers), then merged for the coarser grouping sets.
    """
    base_sketches = (
        read_student_star(spark, tables_dir)
        .joined()
        .groupBy(*SLICERS)
        .agg(F.count("*").alias("facts"), _student_sketch_agg())
    )
    slices = cube_slices(SLICERS)
    aggregates = (
        explode_grouping_sets(base_sketches, slices)
        .groupBy(*grouping_set_keys(slices))
        .agg(
            F.sum("facts").alias("facts"),
            F.hll_sketch_estimate(F.hll_union_agg("students")).alias("students"),
        )
    )
    zero_grand_total = create_small_df(
        spark, [(slices[0].name, 0, 0)], "slice_name string, facts long, students long"
    )
    return (
        union_all([aggregates, zero_grand_total])
        .groupBy(F.col("slice_name").alias("sliced_by"), *SLICERS)
        .agg(
            F.sum("facts").alias("enrolments"),
            F.sum("students").alias("approx_students"),
        )
    )


def approx_students_to_date(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct students per course and processing date.

    The estimates come from daily sketches stored in ``output_dir``. Change detection reads only the date column to
    count landing rows; only dates that are new or whose row count has changed are then read and sketched.
    """
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    landed = lake.read(LANDING)
    row_counts = dict(landed.groupBy("processing_date").count().collect())
    changed_counts = {
        day: count
        for day, count in row_counts.items()
        if lake.progress.get(f"{_SKETCHED_ROWS_PREFIX}{day}") != count
    }
    _replace_sketches(lake, landed.where(on_days(changed_counts)), changed_counts)
    return estimate_students_from_sketches(lake)


def sketch_landed_days(lake: Lakehouse, landed: DataFrame) -> None:
    """Create or overwrite the per-course student sketches for each date in ``landed``.

    ``landed`` must contain all rows for each of its dates.
    """
    _replace_sketches(
        lake, landed, dict(landed.groupBy("processing_date").count().collect())
    )


def _replace_sketches(
    lake: Lakehouse, landed: DataFrame, rows_per_day: Mapping[date, int]
) -> None:
    grouped = drop_missing_required(landed, KEY_COLUMNS).groupBy(*STUDENT_SKETCHES.key)
    unchanged_sketches = lake.read_or_empty(STUDENT_SKETCHES).where(
        ~on_days(rows_per_day)
    )
    sketches = unchanged_sketches.unionByName(
        grouped.agg(F.count("*").alias("landed_rows"), _student_sketch_agg())
    )
    progress_updates = {
        f"{_SKETCHED_ROWS_PREFIX}{day}": count for day, count in rows_per_day.items()
    }
    lake.publish(
        lake.stage_replace(STUDENT_SKETCHES, sketches), progress=progress_updates
    )


def estimate_students_from_sketches(lake: Lakehouse) -> DataFrame:
    """Estimate daily and cumulative distinct students using only the stored sketches."""
    cumulative_window = (
        Window.partitionBy("course_id")
        .orderBy("processing_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lake.read(STUDENT_SKETCHES).select(
        *STUDENT_SKETCHES.key,
        "landed_rows",
        F.hll_sketch_estimate("students").alias("approx_students_day"),
        F.hll_sketch_estimate(
            F.hll_union_agg("students").over(cumulative_window)
        ).alias("approx_students_to_date"),
    )


def approx_completion_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the median and 90th percentile of completion days per course.

    Both are less sensitive to outliers than the mean. They come from a histogram with one bin per duration in days,
    which is bounded in size by the date range, is cheaper to build than a quantile sketch and gives exact results.
    """
    histogram = (
        Lakehouse(spark, tables_dir)
        .read(FACT)
        .groupBy("course_id", "completion_time_days")
        .count()
    )
    days = F.col("completion_time_days")
    course_window = Window.partitionBy("course_id")
    timed_count = F.when(days.isNotNull(), F.col("count")).otherwise(0)
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum(timed_count).over(course_window.orderBy(days)),
            "timed_enrolments": F.sum(timed_count).over(course_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("at_or_below") * 100 >= F.col("timed_enrolments") * percent, days
            )
        )

    return cumulative.groupBy("course_id", "timed_enrolments").agg(
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
    )


def _student_sketch_agg() -> Column:
    # Hash the id first, because hll_sketch_agg ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("student_id"), _SKETCH_BITS).alias("students")
