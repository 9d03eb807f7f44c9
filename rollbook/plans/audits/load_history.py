"""Audits of the changes made by each daily load, computed for all days at once without running the loads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.enrolment import DEFAULTS, FACT, GOLD_TABLES, KEY_COLUMNS, LANDING, SILVER
from rollbook.operators.cleaning import drop_missing_required
from rollbook.operators.frames import create_small_df, union_all
from rollbook.operators.history import build_change_feed
from rollbook.operators.measures import (
    DistinctCount,
    final_aggregates,
    partial_aggregate,
)
from rollbook.operators.star import StarSchema
from rollbook.plans.gold_model import (
    AVERAGES,
    ENROLMENTS,
    TOTAL_COURSES,
    TOTAL_STUDENTS,
)
from rollbook.plans.layers import (
    clean_bronze_rows,
    drop_columns_after,
    dedupe_daily_records,
    collect_processing_dates,
    is_valid,
)
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.scratch import materialise
from rollbook.table_spec import TableSpec


def gold_merge_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count inserted, updated and untouched rows per Gold table and day, assuming Silver is merged in date order."""
    lake = Lakehouse(spark, tables_dir)
    merge_counts = union_all(
        _count_inserts_and_updates(lake, table) for table in GOLD_TABLES
    )
    rows_affected = F.col("rows_inserted") + F.col("rows_updated")
    total = F.sum("rows_inserted").over(
        Window.partitionBy("table_name").orderBy("processing_date")
    )
    return merge_counts.select(
        "processing_date",
        "table_name",
        "rows_inserted",
        "rows_updated",
        F.lit(0).cast("long").alias("rows_deleted"),
        rows_affected.alias("rows_affected"),
        (total - rows_affected).alias("rows_untouched"),
        total.alias("total_rows"),
    ).where(F.isnotnull("processing_date"))


def _count_inserts_and_updates(lake: Lakehouse, table: TableSpec) -> DataFrame:
    """Count a key's first day as an insert and later days as updates. Existing keys are inserts with a null date."""
    source_keys = lake.read(SILVER).select(*table.key, "processing_date")
    if table.key != SILVER.key:
        source_keys = source_keys.distinct()
    key_occurrences = union_all([source_keys, lake.read(table).select(*table.key)])
    is_first = (
        F.row_number().over(Window.partitionBy(*table.key).orderBy("processing_date"))
        == 1
    )
    return (
        key_occurrences.withColumn("is_first", is_first)
        .groupBy("processing_date")
        .agg(
            F.count_if("is_first").alias("rows_inserted"),
            F.count_if(~F.col("is_first")).alias("rows_updated"),
        )
        .withColumn("table_name", F.lit(table.name))
    )


def delivery_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the change type and changed columns per enrolment and delivery date, relative to its previous delivery."""
    landing_df = drop_missing_required(
        Lakehouse(spark, tables_dir).read(LANDING), KEY_COLUMNS
    )
    return build_change_feed(
        dedupe_daily_records(landing_df), KEY_COLUMNS, "processing_date"
    )


def stale_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return valid daily records that show less progress than an earlier record for the same enrolment.

    Progress is the number of completed assignments and quizzes, which should never decrease. Records missing either
    count are skipped. ``is_latest`` is true if no later valid record has superseded the stale one.
    """
    landing_df = drop_columns_after(
        Lakehouse(spark, tables_dir).read(LANDING), "quizzes_completed"
    )
    valid_df = dedupe_daily_records(landing_df).where(is_valid())
    work_done = F.col("assignments_completed").cast("long") + F.col("quizzes_completed")
    enrolment_window = Window.partitionBy(*KEY_COLUMNS).orderBy("processing_date")
    return valid_df.select(
        *KEY_COLUMNS,
        "processing_date",
        work_done.alias("work_done"),
        F.max(work_done)
        .over(enrolment_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("work_done_before"),
        F.lead("processing_date").over(enrolment_window).isNull().alias("is_latest"),
    ).where("work_done < work_done_before")


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count fact status transitions per landed day. A null ``from_status`` indicates a new enrolment."""
    lake = Lakehouse(spark, tables_dir)
    valid_df = dedupe_daily_records(
        drop_columns_after(lake.read(LANDING), "status")
    ).where(is_valid())
    daily_statuses = valid_df.select(*KEY_COLUMNS, "processing_date", "status").fillna(
        {"status": DEFAULTS["status"]}
    )
    enrolment_window = Window.partitionBy(*KEY_COLUMNS).orderBy(
        F.asc_nulls_first("processing_date")
    )
    return (
        union_all([daily_statuses, lake.read(FACT).select(*KEY_COLUMNS, "status")])
        .withColumn("from_status", F.lag("status").over(enrolment_window))
        .where(F.isnotnull("processing_date"))
        .groupBy("processing_date", "from_status", F.col("status").alias("to_status"))
        .agg(F.count("*").alias("enrolments"))
    )


def kpi_trend_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fact row count and the five headline measures as of each landed day's load.

    A fact version is valid from its load date until it is superseded. Students and courses count from the day they
    first appear. Rows are pre-aggregated by validity interval before the intervals are exploded into days, which
    avoids duplicating the facts for each day.
    """
    lake = Lakehouse(spark, tables_dir)
    days = F.lit(collect_processing_dates(lake.read(LANDING))).cast("array<date>")
    versions = _build_fact_versions(lake, days)
    totals = (TOTAL_STUDENTS, TOTAL_COURSES)
    placeholder_interval = create_small_df(spark, [(0,)], "since long")
    intervals = union_all(
        [
            _aggregate_by_validity_interval(versions),
            *(_count_new_ids(versions, total) for total in totals),
            placeholder_interval,
        ]
    )
    day_numbers = F.sequence("since", F.coalesce(F.col("until") - 1, F.size(days)))
    return (
        intervals.withColumn("day_no", F.explode(day_numbers))
        .where("day_no > 0")
        .groupBy(
            F.element_at(days, F.col("day_no").cast("int")).alias("processing_date")
        )
        .agg(
            ENROLMENTS.result().alias(ENROLMENTS.name),
            *(
                F.coalesce(F.sum(total.name), F.lit(0)).alias(total.name)
                for total in totals
            ),
            *final_aggregates(AVERAGES),
        )
    )


def _build_fact_versions(lake: Lakehouse, days: Column) -> DataFrame:
    """Return all fact versions. ``since`` is the load date's 1-based index in ``days``, or 0 for existing facts."""
    columns = [*KEY_COLUMNS, *(average.column for average in AVERAGES)]
    cleaned_df = clean_bronze_rows(
        dedupe_daily_records(drop_columns_after(lake.read(LANDING), "project_score"))
    )
    versions = cleaned_df.select(
        *columns, F.array_position(days, F.col("processing_date")).alias("since")
    )
    return materialise(versions, "fact-versions").unionByName(
        lake.read(FACT).select(*columns, F.lit(0).alias("since"))
    )


def _aggregate_by_validity_interval(versions: DataFrame) -> DataFrame:
    valid_until = F.lead("since").over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("since")
    )
    versioned_star = StarSchema(
        versions.withColumn("until", valid_until),
        grain=[*KEY_COLUMNS, "since"],
        dimensions={},
    )
    return partial_aggregate(
        versioned_star, [ENROLMENTS, *AVERAGES], ["since", "until"]
    )


def _count_new_ids(versions: DataFrame, total: DistinctCount) -> DataFrame:
    first_seen_df = versions.groupBy(total.column).agg(F.min("since").alias("since"))
    return first_seen_df.groupBy("since").agg(F.count("*").alias(total.name))
