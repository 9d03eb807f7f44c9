"""Consistency checks across layers and between related fact table columns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.enrolment import (
    DIM_COURSE,
    DIM_STUDENT,
    FACT,
    KEY_COLUMNS,
    LANDING,
    SILVER,
)
from rollbook.functions.compare import differing_fields
from rollbook.operators.cleaning import drop_missing_required
from rollbook.operators.frames import union_all
from rollbook.operators.quality import find_attribute_conflicts
from rollbook.plans.gold_model import read_star
from rollbook.plans.layers import (
    drop_columns_after,
    dedupe_daily_records,
    rejection_reason,
)
from rollbook.sources.lakehouse import Lakehouse


def silver_gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return enrolments that are missing from either Silver or the fact table, or whose values differ between them."""
    lake = Lakehouse(spark, tables_dir)
    compare_cols = [name for name in FACT.attributes if name != "processing_date"]
    silver_df, gold_df = (
        lake.read(table).select(
            *KEY_COLUMNS,
            F.struct(*compare_cols).alias(layer),
            F.col("processing_date").alias(f"{layer}_date"),
        )
        for layer, table in (("silver", SILVER), ("gold", FACT))
    )
    in_both = F.isnotnull("silver") & F.isnotnull("gold")
    finding = (
        F.when(in_both, "different")
        .when(F.isnull("gold"), "missing_in_gold")
        .otherwise("missing_in_silver")
    )
    return (
        silver_df.join(gold_df, list(KEY_COLUMNS), "full")
        .where(~F.equal_null("silver", "gold"))
        .select(
            *KEY_COLUMNS,
            finding.alias("finding"),
            F.when(in_both, differing_fields("silver", "gold", compare_cols)).alias(
                "differing_columns"
            ),
            "silver_date",
            "gold_date",
        )
    )


def star_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check referential integrity: return student and course ids missing from their dimension or unused by any fact."""
    star = read_star(Lakehouse(spark, tables_dir))
    return union_all(
        star.unmatched_ids(f"{entity}_id").select(
            F.when(F.col("fact_rows") > 0, f"missing_{entity}")
            .otherwise(f"unused_{entity}")
            .alias("finding"),
            F.col(f"{entity}_id").alias("entity_id"),
            "fact_rows",
        )
        for entity in ("student", "course")
    )


def incremental_vs_rebuild_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return enrolments whose latest record is invalid but that have an earlier valid record.

    Incremental loads keep the earlier version in Silver, whereas a rebuild from Bronze drops the enrolment.
    """
    landed = drop_missing_required(
        Lakehouse(spark, tables_dir).read(LANDING), KEY_COLUMNS
    )
    deduped_df = dedupe_daily_records(drop_columns_after(landed, "completion_date"))
    processing_date = F.col("processing_date")
    last_valid_date = F.max(F.when(F.isnull("reason"), processing_date)).over(
        Window.partitionBy(*KEY_COLUMNS)
    )
    return (
        deduped_df.select(
            *KEY_COLUMNS, processing_date, rejection_reason().alias("reason")
        )
        .withColumn("kept_date", last_valid_date)
        .where(processing_date > F.col("kept_date"))
        .groupBy(*KEY_COLUMNS, "kept_date")
        .agg(
            F.max(processing_date).alias("rejected_date"),
            F.max_by("reason", processing_date).alias("reason"),
            F.count("*").alias("rejected_days"),
        )
    )


def dimension_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find same-day conflicts in Silver's student and course attributes, which make the dimension load discard a value."""
    silver_df = Lakehouse(spark, tables_dir).read(SILVER)
    return union_all(
        find_attribute_conflicts(
            silver_df, ["processing_date", *dimension.key], dimension.attributes
        ).select(
            "processing_date",
            F.lit(dimension.name).alias("table_name"),
            F.col(dimension.key[0]).alias("entity_id"),
            "attribute_name",
            "source_rows",
            "distinct_values",
            "commonest_rows",
        )
        for dimension in (DIM_STUDENT, DIM_COURSE)
    )


def completion_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count status and completion date conflicts per course, and show their effect on average completion time.

    The report averages every non-null completion time, so the planned or withdrawal date of an unfinished enrolment
    counts as a completion. This check ignores case and surrounding spaces in the status.
    """
    is_completed = F.trim("status").ilike("Completed")
    completion_days = F.col("completion_time_days")
    per_course = Lakehouse(spark, tables_dir).read(FACT).groupBy("course_id")
    return per_course.agg(
        F.count("*").alias("enrolments"),
        F.count_if(is_completed & F.isnull("completion_date")).alias(
            "completed_without_date"
        ),
        F.count_if(~is_completed & F.isnotnull("completion_date")).alias(
            "unfinished_with_date"
        ),
        F.avg(completion_days).alias("average_completion_days"),
        F.avg(F.when(is_completed, completion_days)).alias("average_days_of_completed"),
    )


def assignment_score_mismatches(
    spark: SparkSession, tables_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Return fact rows whose score list does not match their assignment count or, within ``tolerance``, their average.

    Usually the count or average was missing and defaulted to 0 even though the list has the scores, which lowers the
    performance score. Rows whose list is missing or is not a numeric array are skipped.
    """
    fact_df = Lakehouse(spark, tables_dir).read(FACT)
    score_sum = F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score)
    score_stats = fact_df.withColumn(
        "scores", F.from_json("assignment_scores", "array<double>")
    ).select(
        *KEY_COLUMNS,
        "assignments_completed",
        "assignment_average_score",
        F.array_size("scores").alias("listed_assignments"),
        F.try_divide(score_sum, F.array_size("scores")).alias("listed_average"),
    )
    count_differs = F.col("listed_assignments") != F.col("assignments_completed")
    average_differs = (
        F.round(F.abs(F.col("listed_average") - F.col("assignment_average_score")), 6)
        > tolerance
    )
    return score_stats.where(count_differs | average_differs)
