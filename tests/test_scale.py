"""Tests for query plan properties that let jobs scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from rollbook.enrolment import BRONZE, DIM_STUDENT, FACT, KEY_COLUMNS, LANDING, SILVER
from rollbook.operators.dedupe import dedupe_by_key, flag_survivors
from rollbook.operators.history import as_of_join
from rollbook.operators.measures import DistinctCount, Slice, evaluate_measures
from rollbook.operators.merge import drop_stale_rows
from rollbook.operators.quality import find_attribute_conflicts
from rollbook.operators.ranking import top_per_group
from rollbook.operators.star import StarSchema
from rollbook.plans.layers import dedupe_daily_records, filter_to_enrolments
from rollbook.plans.loads.backfill import backfill
from rollbook.plans.loads.daily_load import NO_RETRY, load_day
from rollbook.plans.loads.refresh import refresh_from_extract
from rollbook.plans.reports import analysis, explore, page
from rollbook.sources.lakehouse import Lakehouse
from rollbook.streaming.loads import load_extracts
from rollbook.streaming.monitors import track_course_measures
from tests.expected import get_physical_plan, plans_run, find_file_scans
from tests.rows import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    cleaned,
    make_landing_row,
    write_extract_file,
    create_table_df,
)

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark, set_conf):
    """Return a DataFrame with a third of its rows on one key, lowering thresholds so Spark plans it as a large table."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, ROW_COUNT, 1, 8).select(
        F.format_string("S%d", skewed_id).alias("student_id"),
        F.format_string("C%d", skewed_id % 500).alias("course_id"),
        F.md5(F.col("id").cast("string")).alias("name"),
        F.date_add(F.lit(MONDAY), (skewed_id % 7).cast("int")).alias("processing_date"),
    )


@pytest.fixture
def stored(spark, tmp_path_factory):
    def round_trip_parquet(df):
        path = str(tmp_path_factory.mktemp("stored") / "rows")
        df.coalesce(2).write.parquet(path)
        return spark.read.parquet(path)

    return round_trip_parquet


def get_final_plan(df):
    df.toArrow()
    return get_physical_plan(df)


def get_scanned_columns(df):
    read_schemas = re.findall("ReadSchema: struct<(.*?)>", get_physical_plan(df))
    return {
        field.partition(":")[0]
        for schema in read_schemas
        for field in schema.split(",")
    }


def test_ranking_applies_window_group_limit_before_shuffle(skewed):
    for result_df in (
        dedupe_by_key(skewed, KEY_COLUMNS),
        top_per_group(skewed, ["course_id"], [F.asc("name")], 5),
    ):
        _, pre_shuffle_plan = get_physical_plan(result_df).split("Exchange")
        assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_hot_key_duplicates_stay_distributed_across_partitions(skewed):
    flagged_df = flag_survivors(skewed.drop("name"), KEY_COLUMNS)
    partition_counts = (
        flagged_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if("is_survivor"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_counts) < ROW_COUNT / 6
    assert (
        sum(survivor_count for _, _, survivor_count in partition_counts)
        == ROW_COUNT * 2 // 3 + 1
    )


def test_enrolment_history_lookup_uses_skew_join(skewed, stored):
    keys_df = stored(skewed.select(*KEY_COLUMNS).distinct())
    assert "skew=true" in get_final_plan(
        dedupe_daily_records(filter_to_enrolments(skewed, keys_df))
    )


def test_drop_stale_rows_uses_skew_join(skewed, stored):
    other_versions_df = stored(dedupe_by_key(skewed, KEY_COLUMNS))
    assert "skew=true" in get_final_plan(
        drop_stale_rows(skewed, other_versions_df, KEY_COLUMNS, "processing_date")
    )


def test_star_schema_uses_skew_join_for_hot_student_key(skewed, stored):
    students_df = stored(
        skewed.select("student_id", F.length("student_id").alias("age")).distinct()
    )
    assert "skew=true" in get_final_plan(
        StarSchema(skewed, KEY_COLUMNS, {"student_id": students_df}).joined()
    )


def test_facts_are_aggregated_before_joining_largest_dimension(skewed, stored):
    dimensions = {
        key: stored(skewed.select(key, F.length(key).alias(f"{key}_length")).distinct())
        for key in KEY_COLUMNS
    }
    slices = [Slice("both", ["student_id_length", "course_id_length"])]
    result_df = evaluate_measures(
        StarSchema(skewed, KEY_COLUMNS, dimensions),
        [DistinctCount("students", "student_id")],
        slices,
    )
    _, plan_between_joins, _ = get_physical_plan(result_df).split("SortMergeJoin")
    assert (
        plan_between_joins.startswith(" [student_id")
        and "HashAggregate" in plan_between_joins
    )


def test_find_attribute_conflicts_uses_skew_join(skewed):
    assert "skew=true" in get_final_plan(
        find_attribute_conflicts(skewed, ["student_id"], ["name"])
    )


def test_as_of_join_uses_skew_join(skewed, stored):
    versions_df = stored(
        skewed.select("student_id", F.col("processing_date").alias("since")).distinct()
    )
    assert "skew=true" in get_final_plan(
        as_of_join(skewed, versions_df, ["student_id"], "processing_date", "since")
    )


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        (page.students_by_status, {"student_id", "status"}),
        (page.hours_by_age, {"student_id", "time_spent_on_course_hrs", "age"}),
        (
            analysis.top_students_per_course,
            {*KEY_COLUMNS, "performance_score", "sort_rank", "name", "course_name"},
        ),
        (
            page.kpi_summary,
            {
                *KEY_COLUMNS,
                "performance_score",
                "completion_time_days",
                "quiz_average_score",
            },
        ),
    ],
)
def test_report_prunes_unused_columns(spark, small_dir, set_conf, job, needed):
    set_conf({"spark.sql.maxMetadataStringLength": "10000"})
    assert get_scanned_columns(job(spark, small_dir)) == needed


def test_read_and_merge_do_not_shuffle_bucketed_tables_after_three_loads(
    spark, lake, small_dir, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    landing_df = Lakehouse(spark, small_dir).read(LANDING)
    for day in (MONDAY, TUESDAY, WEDNESDAY):
        load_day(lake, landing_df, day, retry=NO_RETRY)

    preview_plan = get_final_plan(explore.preview_table(spark, lake.root))
    assert ("Exchange" in preview_plan, preview_plan.count("FileScan")) == (False, 1)

    with plans_run(spark) as plans:
        load_day(lake, landing_df, THURSDAY, retry=NO_RETRY)
    target_subplans = re.findall(r"FullOuter\n((?: *:.*\n)+)", "".join(plans))
    for table in (BRONZE, SILVER, DIM_STUDENT, FACT):
        (target_subplan,) = [
            subplan for subplan in target_subplans if f"/{table.name}/" in subplan
        ]
        assert "Bucketed: true" in target_subplan and "Exchange" not in target_subplan
    unbucketed_scans = [
        scan
        for scan in find_file_scans(plans, "_data/")
        if "Bucketed: true" not in scan
    ]
    assert unbucketed_scans and all(
        f"EqualTo(processing_date,{THURSDAY})" in scan for scan in unbucketed_scans
    )


def test_backfill_scans_landing_table_once(spark, lake, small_dir):
    with plans_run(spark) as plans:
        backfill(
            lake,
            Lakehouse(spark, small_dir).read(LANDING),
            landed_days=[MONDAY, TUESDAY, WEDNESDAY],
        )
    assert len(find_file_scans(plans, LANDING.name)) == 1


def test_micro_batch_and_refresh_each_parse_extracts_once(spark, lake, tmp_path):
    for day in (MONDAY, TUESDAY):
        write_extract_file(
            tmp_path / f"drop/{day}.csv",
            f"{day} 08:00",
            [make_landing_row(), make_landing_row("S2", enrollment_date=None)],
        )

    with plans_run(spark) as plans:
        load_extracts(lake, str(tmp_path / "drop"), str(tmp_path / "checkpoint"))
    assert "".join(plans).count("Scan ExistingRDD") == 1

    with plans_run(spark) as plans:
        refresh_from_extract(lake, str(tmp_path / "drop"), WEDNESDAY)
    assert [scan.split()[1] for scan in find_file_scans(plans, "/drop")] == [
        "text",
        "csv",
    ]


def test_course_measures_batch_scans_facts_for_merge_then_only_four_columns(
    spark, lake, tmp_path
):
    lake.replace(FACT, create_table_df(spark, FACT, [cleaned("S1")]))
    create_table_df(spark, SILVER, [cleaned("S2")]).write.parquet(
        str(tmp_path / "feed")
    )
    with plans_run(spark) as plans:
        track_course_measures(
            lake, str(tmp_path / "feed"), str(tmp_path / "checkpoint")
        )
    merge_scan, measures_scan = find_file_scans(plans, FACT.name)
    assert (
        "Bucketed: true" in merge_scan
        and measures_scan.partition("ReadSchema")[2].count(",") == 3
    )


def test_report_page_scans_fact_table_three_times(spark, small_dir):
    with plans_run(spark) as plans:
        page.report_page_refresh(spark, small_dir).collect()
    assert len(find_file_scans(plans, FACT.name)) == 3
