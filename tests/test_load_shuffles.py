"""Tests for how many times each load shuffles a row, which determines its disk usage."""

from datetime import datetime
from random import Random

import pytest

from rollbook.enrolment import BRONZE, FACT, LANDING, LOADED_TABLES
from rollbook.operators.frames import create_small_df
from rollbook.plans.loads import rehearsals
from rollbook.plans.loads.backfill import backfill
from rollbook.plans.loads.catalogue import LOAD_RUNS
from rollbook.plans.loads.daily_load import (
    NO_RETRY,
    load_bronze,
    load_day,
    run_schedule,
)
from rollbook.sources import parquet_folders
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.parquet_folders import BUCKETS_SETTING
from tests.expected import rows_shuffled
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    cleaned,
    make_landing_row,
    write_extract_file,
    create_table_df,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)

ENROLMENTS = [
    (f"S{student}", course) for student in range(500) for course in ("C1", "C2")
]

# Shuffle allowance for partial aggregates and per-task course dimension candidates, which do not grow with the enrolment count.
SMALL_BATCH_SIZE = 200


@pytest.fixture(autouse=True)
def nothing_but_the_courses_is_broadcast(set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "2k"})


@pytest.fixture
def bulky(spark, set_conf, monkeypatch):
    """Return landing rows padded with enough random text to require more than one bucket per core."""
    set_conf({BUCKETS_SETTING: ""})
    monkeypatch.setattr(parquet_folders, "_BYTES_PER_BUCKET", 100_000)
    rng = Random(1)
    num_bytes = 40 * spark.sparkContext.defaultParallelism
    return [
        row | {"assignment_scores": rng.randbytes(num_bytes).hex()}
        for row in make_landing_rows(MONDAY)
    ]


def make_landing_rows(day, enrolments=ENROLMENTS):
    return [make_landing_row(student, course, day) for student, course in enrolments]


def bucket_counts(lake):
    return {lake.folder(table).buckets for table in LOADED_TABLES if table.bucketed}


def test_scheduled_runs_shuffle_each_input_row_and_its_key_once(spark, lake, tmp_path):
    for day in (MONDAY, TUESDAY):
        write_extract_file(
            tmp_path / f"drop/{day}.csv", f"{day} 08:00", make_landing_rows(day)
        )
    runs_df = create_small_df(
        spark,
        [(1, datetime(2024, 3, 4, 22)), (2, datetime(2024, 3, 5, 22))],
        LOAD_RUNS.schema,
    )
    with rows_shuffled(spark) as shuffle_row_counts:
        star_rows = collect_dicts(
            run_schedule(
                lake,
                str(tmp_path / "drop"),
                str(tmp_path / "landing"),
                runs_df,
                NO_RETRY,
            )
        )
    assert [(row["processing_date"], row["first_run_id"]) for row in star_rows] == [
        (TUESDAY, 1)
    ] * len(ENROLMENTS)
    assert (
        2 * len(ENROLMENTS)
        <= sum(shuffle_row_counts)
        <= 4 * len(ENROLMENTS) + SMALL_BATCH_SIZE
    )


def test_hot_key_is_deduplicated_before_bucket_shuffle(spark, lake, set_conf):
    set_conf({BUCKETS_SETTING: "8"})
    hot_key_rows = [
        make_landing_row("hot", name=f"{i:04}") for i in range(len(ENROLMENTS))
    ]
    with rows_shuffled(spark) as shuffle_row_counts:
        load_bronze(
            lake,
            create_table_df(spark, LANDING, make_landing_rows(MONDAY) + hot_key_rows),
            MONDAY,
        )
    assert collect_sorted_tuples(lake.read(BRONZE), "name") == [("0000",)] + [
        (None,)
    ] * len(ENROLMENTS)
    assert max(shuffle_row_counts) == len(ENROLMENTS) + 1


def test_large_initial_load_increases_bucket_count_equally_for_all_tables(
    spark, lake, bulky
):
    load_day(lake, create_table_df(spark, LANDING, bulky), MONDAY, retry=NO_RETRY)
    (num_buckets,) = bucket_counts(lake)
    assert num_buckets > spark.sparkContext.defaultParallelism


def test_backfill_shuffles_each_landing_row_once(spark, tmp_path):
    invalid_row = make_landing_row(*ENROLMENTS[0], TUESDAY, enrollment_date=None)
    landing_rows = [
        *make_landing_rows(MONDAY),
        invalid_row,
        *make_landing_rows(TUESDAY, ENROLMENTS[1:]),
    ]
    with rows_shuffled(spark) as shuffle_row_counts:
        star_rows = collect_dicts(
            rehearsals.backfill_landed_days(
                spark, write_tables(tmp_path, landing_rows=landing_rows)
            )
        )
    assert sorted(row["processing_date"] for row in star_rows) == [MONDAY] + [
        TUESDAY
    ] * (len(ENROLMENTS) - 1)
    assert (
        len(landing_rows)
        <= sum(shuffle_row_counts)
        <= len(landing_rows) + SMALL_BATCH_SIZE
    )


def test_release_shuffles_only_held_day_and_later_days(spark, tmp_path):
    held_rows = make_landing_rows(TUESDAY, ENROLMENTS[:50])
    later_rows = make_landing_rows(WEDNESDAY, ENROLMENTS[25:100])
    landing_rows = make_landing_rows(MONDAY) + held_rows + later_rows
    with rows_shuffled(spark) as shuffle_row_counts:
        star_rows = collect_dicts(
            rehearsals.release_held_day(
                spark, write_tables(tmp_path, landing_rows=landing_rows), TUESDAY
            )
        )
    dates = sorted(
        (row["date_before_release"], row["processing_date"]) for row in star_rows
    )
    assert (
        dates
        == [(MONDAY, MONDAY)] * 900
        + [(MONDAY, TUESDAY)] * 25
        + [(WEDNESDAY, WEDNESDAY)] * 75
    )
    assert (
        len(landing_rows)
        <= sum(shuffle_row_counts)
        <= len(landing_rows + held_rows + later_rows) + SMALL_BATCH_SIZE
    )


def test_load_does_not_reshuffle_registered_tables_of_different_sizes(
    spark, tmp_path, bulky
):
    rows = [cleaned(student, course) for student, course in ENROLMENTS]
    initial_tables = {
        "bronze_data": bulky,
        "silver_data": rows,
        "fact_enrolment": rows,
        "dim_student": rows[::2],
    }
    lake = Lakehouse.for_job(spark, write_tables(tmp_path, **initial_tables))
    lake.name_tables(LOADED_TABLES, "unequal_tables")
    assert len(bucket_counts(lake)) == 1

    with rows_shuffled(spark) as shuffle_row_counts:
        backfill(lake, create_table_df(spark, LANDING, make_landing_rows(TUESDAY)))
    assert collect_sorted_tuples(
        spark.table(f"unequal_tables.{FACT.name}"), "processing_date"
    ) == [(TUESDAY,)] * len(ENROLMENTS)
    assert [
        count
        for count in shuffle_row_counts
        if count >= len(initial_tables["dim_student"])
    ] == [len(ENROLMENTS)]
