from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.enrolment import EXTRACT_SCHEMA, FACT, LANDING, SILVER
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.landing import LandingFolder
from rollbook.streaming.loads import land_extracts, load_extracts, upsert_silver
from rollbook.streaming.monitors import (
    COURSE_MEASURES,
    QUALITY_COUNTS,
    count_defects,
    track_course_measures,
)
from tests import by_hand
from tests.expected import assert_same_rows, assert_lakehouse_tables_match
from tests.faults import fail_after_publishing, fail_publishes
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
)

LANDING_ROWS_BY_DAY = {
    MONDAY: [
        make_landing_row(name="Bo"),
        make_landing_row(name="Al"),
        make_landing_row("S2"),
        make_landing_row(None),
    ],
    TUESDAY: [
        make_landing_row(day=TUESDAY, name="Cy"),
        make_landing_row(None, day=TUESDAY),
    ],
    WEDNESDAY: [
        make_landing_row(day=WEDNESDAY, enrollment_date=None),
        make_landing_row("S2", day=WEDNESDAY, status="Dropped"),
    ],
}
ALL_LANDING_ROWS = [row for rows in LANDING_ROWS_BY_DAY.values() for row in rows]


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "landing"), EXTRACT_SCHEMA)


def reopen_lakehouse(lake):
    return Lakehouse(lake.spark, lake.root)


def stop_after_first_publish(lake, run_stream):
    """Fail the stream after it publishes a batch but before the checkpoint commit, so a restart replays the batch."""
    fail_after_publishing(lake)
    with pytest.raises(StreamingQueryException, match="Outage"):
        run_stream(lake)


def test_files_are_ingested_exactly_once_even_if_small_or_late(
    spark, tmp_path, landing, checkpoint, set_conf
):
    set_conf({"spark.sql.session.timeZone": "Asia/Tokyo"})
    stream_dirs = str(tmp_path / "drop"), str(tmp_path / "landing"), checkpoint
    write_extract_file(
        tmp_path / "drop/a 1.csv", "2024-03-04 23:59", [make_landing_row("007")]
    )
    write_extract_file(
        tmp_path / "drop/b.csv", "2024-03-05 08:00", [make_landing_row("007")] * 2
    )
    land_extracts(spark, *stream_dirs, max_files_per_batch=1)
    write_extract_file(
        tmp_path / "drop/old.csv", "2023-03-04 08:00", [make_landing_row("late")]
    )
    for _ in range(2):
        land_extracts(spark, *stream_dirs)

    assert collect_sorted_tuples(
        landing.read_text(), "extract_name", "student_id", "processing_date"
    ) == [
        ("a 1.csv", "007", MONDAY),
        *[("b.csv", "007", TUESDAY)] * 2,
        ("old.csv", "late", MONDAY.replace(year=2023)),
    ]
    with pytest.raises(ValueError, match="filled by a stream"):
        landing.append(create_table_df(spark, LANDING, [make_landing_row()]))


def test_streaming_load_matches_daily_batch_loads_after_failures(
    lake, tmp_path, checkpoint
):
    def run_stream(lakehouse):
        load_extracts(lakehouse, str(tmp_path / "drop"), checkpoint)

    for day in (MONDAY, TUESDAY):
        write_extract_file(
            tmp_path / f"drop/{day}.csv", f"{day} 23:00", LANDING_ROWS_BY_DAY[day]
        )
    stop_after_first_publish(lake, run_stream)

    write_extract_file(
        tmp_path / "drop/last.csv", f"{WEDNESDAY} 01:00", LANDING_ROWS_BY_DAY[WEDNESDAY]
    )
    failing_lake = reopen_lakehouse(lake)
    fail_publishes(failing_lake, FACT)
    with pytest.raises(StreamingQueryException, match="Outage"):
        run_stream(failing_lake)
    assert_lakehouse_tables_match(
        lake, by_hand.load_days({}, ALL_LANDING_ROWS, [MONDAY, TUESDAY])
    )

    run_stream(reopen_lakehouse(lake))
    assert_lakehouse_tables_match(lake, by_hand.load_days({}, ALL_LANDING_ROWS))


def test_upsert_silver_consumes_landing_stream_output(
    spark, lake, tmp_path, landing, checkpoint
):
    existing_rows = [
        cleaned("S1", day=WEDNESDAY, name="overwritten"),
        cleaned("S9", day=MONDAY.replace(year=2020)),
    ]
    lake.replace(SILVER, create_table_df(spark, SILVER, existing_rows))
    for days in ([MONDAY, TUESDAY], [WEDNESDAY]):
        for day in days:
            write_extract_file(
                tmp_path / f"drop/{day}.csv", f"{day} 12:00", LANDING_ROWS_BY_DAY[day]
            )
        land_extracts(
            spark,
            str(tmp_path / "drop"),
            str(tmp_path / "landing"),
            str(tmp_path / "landed"),
        )
        upsert_silver(reopen_lakehouse(lake), landing, checkpoint)

    expected = by_hand.load_days({SILVER.name: existing_rows}, ALL_LANDING_ROWS)[
        SILVER.name
    ]
    assert_same_rows(collect_dicts(reopen_lakehouse(lake).read(SILVER)), expected)


def test_new_checkpoint_is_not_treated_as_replay(spark, lake, tmp_path, landing):
    for day in (MONDAY, TUESDAY):
        landing.append(create_table_df(spark, LANDING, LANDING_ROWS_BY_DAY[day]))
        upsert_silver(lake, landing, str(tmp_path / f"checkpoint-{day}"))
    assert collect_sorted_tuples(lake.read(SILVER), "student_id", "name") == [
        ("S1", "Cy"),
        ("S2", None),
    ]


def test_defect_counts_include_late_rows_and_are_idempotent_on_replay(
    spark, lake, landing, checkpoint
):
    first_batch = [
        make_landing_row(course_id=None),
        make_landing_row(day=TUESDAY, completion_date="1/1/2023"),
    ]
    landing.append(create_table_df(spark, LANDING, first_batch))
    stop_after_first_publish(
        lake, lambda lakehouse: count_defects(lakehouse, landing, checkpoint)
    )
    assert collect_sorted_tuples(reopen_lakehouse(lake).read(QUALITY_COUNTS)) == [
        (MONDAY, None, 1, 1, 0, 0),
        (TUESDAY, "C1", 1, 0, 0, 1),
    ]

    landing.append(
        create_table_df(
            spark,
            LANDING,
            [
                make_landing_row(
                    course_id=None, enrollment_date="soon", completion_date=""
                )
            ],
        )
    )
    count_defects(reopen_lakehouse(lake), landing, checkpoint)
    assert collect_sorted_tuples(reopen_lakehouse(lake).read(QUALITY_COUNTS)) == [
        (MONDAY, None, 2, 2, 1, 0),
        (TUESDAY, "C1", 1, 0, 0, 1),
    ]


def test_defect_counts_limit_state_partitions_and_preserve_session_config(
    spark, lake, landing, checkpoint, set_conf
):
    set_conf({"spark.sql.shuffle.partitions": "5000"})
    landing.append(create_table_df(spark, LANDING, [make_landing_row()]))
    count_defects(lake, landing, checkpoint, state_partitions=2)
    assert sorted(store.name for store in Path(checkpoint).glob("state/0/[0-9]*")) == [
        "0",
        "1",
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_replaced_outlier_no_longer_affects_course_measures(
    spark, lake, tmp_path, checkpoint
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    facts = [
        cleaned("S1", performance_score=1e300),
        cleaned("S2", performance_score=10.0),
        cleaned("S1", "C2"),
    ]
    lake.replace(FACT, create_table_df(spark, FACT, facts))

    def run_and_collect_measures(*silver_rows):
        if silver_rows:
            create_table_df(spark, SILVER, silver_rows).write.mode("append").parquet(
                str(feed_dir)
            )
        track_course_measures(reopen_lakehouse(lake), str(feed_dir), checkpoint)
        return collect_sorted_tuples(
            reopen_lakehouse(lake).read(COURSE_MEASURES),
            "course_id",
            "total_students",
            "average_score",
        )

    assert run_and_collect_measures() == [("C1", 2, 5e299), ("C2", 1, 0.0)]
    assert run_and_collect_measures(cleaned("S1", performance_score=20.0)) == [
        ("C1", 2, 15.0),
        ("C2", 1, 0.0),
    ]
    assert run_and_collect_measures(cleaned("S3", performance_score=0.0)) == [
        ("C1", 3, 10.0),
        ("C2", 1, 0.0),
    ]
