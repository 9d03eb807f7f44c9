"""Tests for ingestion from the drop folder to the landing folder. All extracts, including malformed lines, are synthetic."""

import math
from datetime import datetime, timedelta, timezone

import pytest

from rollbook.enrolment import EXTRACT_SCHEMA, LANDING
from rollbook.plans.audits.extracts import file_pickup_audit
from rollbook.plans.loads.catalogue import catalogue_folders
from rollbook.plans.loads.daily_load import NO_RETRY, run_daily_load
from rollbook.plans.loads.ingest import land_new_extracts, reland_days
from rollbook.sources.csv_files import read_csv_inferred, read_csv_typed
from rollbook.sources.landing import LandingFolder
from rollbook.streaming.loads import land_extracts
from tests.expected import assert_same_rows
from tests.rows import (
    HEADER,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_landing_row,
    write_extract_file,
    create_table_df,
    collect_dicts,
    collect_sorted_tuples,
)

MONDAY_NIGHT = datetime(2024, 3, 4, 22)


@pytest.fixture
def drop(tmp_path):
    return tmp_path / "drop zone"


@pytest.fixture
def folders(drop, tmp_path):
    return str(drop), str(tmp_path / "landing")


@pytest.fixture
def landing(spark, folders):
    return LandingFolder(spark, folders[1], EXTRACT_SCHEMA)


@pytest.mark.parametrize("session_zone", ["UTC", "Pacific/Auckland"])
def test_ingests_files_modified_between_midnight_and_run_start(
    spark, drop, folders, landing, set_conf, session_zone
):
    set_conf({"spark.sql.session.timeZone": session_zone})
    modified_times = {
        "sunday": "03 23:59:59.5",
        "midnight": "04 00:00",
        "just before": "04 21:59:59.5",
        "start": "04 22:00",
    }
    for name, modified_time in modified_times.items():
        write_extract_file(
            drop / f"{name}.csv",
            f"2024-03-{modified_time}",
            [make_landing_row(name)] * 2,
        )

    run_time_utc_plus_5 = datetime(2024, 3, 5, 3, tzinfo=timezone(timedelta(hours=5)))
    result = land_new_extracts(spark, *folders, run_time_utc_plus_5)

    assert result.landed == {"just before.csv": 2, "midnight.csv": 2}
    landing_rows = set(
        collect_sorted_tuples(landing.read(), "student_id", "processing_date")
    )
    assert landing_rows == {("just before", MONDAY), ("midnight", MONDAY)}


def test_extracts_below_min_rows_are_skipped_and_reported(
    spark, drop, folders, landing
):
    write_extract_file(drop / "zero bytes.csv", "2024-03-04 08:00", [], header=None)
    write_extract_file(drop / "header.csv", "2024-03-04 08:00", [])
    write_extract_file(
        drop / "one [a+b] 5%.csv",
        "2024-03-04 08:00",
        [make_landing_row("one"), "", "  "],
    )
    for part in ("a", "b"):
        write_extract_file(
            drop / "parts" / f"{part}.csv", "2024-03-04 08:00", [make_landing_row(part)]
        )

    result = land_new_extracts(spark, *folders, MONDAY_NIGHT)

    assert result.skipped == {
        "zero bytes.csv": 0,
        "header.csv": 0,
        "one [a+b] 5%.csv": 1,
    }
    assert (result.landed, collect_sorted_tuples(landing.read(), "student_id")) == (
        {"parts": 2},
        [("a",), ("b",)],
    )
    assert (
        "one [a+b] 5%.csv"
        in land_new_extracts(spark, *folders, MONDAY_NIGHT, min_rows=1).landed
    )


def test_ingests_nothing_without_new_files(spark, drop, folders, landing):
    drop.mkdir()
    assert not land_new_extracts(spark, *folders, MONDAY_NIGHT).landed
    assert (landing.days(), landing.read().count()) == ([], 0)


def test_fields_are_ingested_by_position_as_raw_strings(spark, drop, folders, landing):
    lines = [
        make_landing_row("007", name=' Jo "J", Zoë ', age="16.5"),
        '#8,"",015',
        "S9,x,17" + ",extra" * 40,
    ]
    write_extract_file(
        drop / "a.csv", "2024-03-04 08:00", lines, header="some,other,header"
    )

    land_new_extracts(spark, *folders, MONDAY_NIGHT)

    raw_rows = collect_sorted_tuples(landing.read_text(), "student_id", "name", "age")
    assert raw_rows == [
        ("#8", None, "015"),
        ("007", ' Jo "J", Zoë ', "16.5"),
        ("S9", "x", "17"),
    ]
    assert collect_sorted_tuples(landing.read(), "student_id", "age") == [
        ("#8", 15),
        ("007", None),
        ("S9", 17),
    ]


def test_all_extract_readers_treat_tab_only_lines_as_rows(
    spark, lake, drop, folders, landing, tmp_path
):
    write_extract_file(
        drop / "a.csv", "2024-03-04 08:00", [make_landing_row("S1"), "\t", "  ", " \t "]
    )
    expected = [("\t",), (" \t ",), ("S1",)]

    run_daily_load(lake, *folders, MONDAY_NIGHT, retry=NO_RETRY, min_rows=3)
    assert collect_sorted_tuples(landing.read(), "student_id") == expected
    catalogue_folders(lake, *folders)
    assert collect_sorted_tuples(
        file_pickup_audit(spark, lake.root), "landed_rows"
    ) == [(len(expected),)]

    reland_days(spark, *folders, [MONDAY])
    assert collect_sorted_tuples(landing.read(), "student_id") == expected
    land_extracts(
        spark, str(drop), str(tmp_path / "streamed"), str(tmp_path / "checkpoint")
    )
    assert (
        collect_sorted_tuples(
            LandingFolder(spark, str(tmp_path / "streamed"), EXTRACT_SCHEMA).read(),
            "student_id",
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            read_csv_typed(spark, str(drop), EXTRACT_SCHEMA), "student_id"
        )
        == expected
    )


def test_multi_split_read_skips_only_first_header_line(
    spark, drop, folders, landing, set_conf
):
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    write_extract_file(
        drop / "a.csv", "2024-03-04 08:00", [make_landing_row(), "\t", HEADER] * 10
    )
    assert land_new_extracts(spark, *folders, MONDAY_NIGHT).landed == {"a.csv": 30}
    assert len(landing.read().inputFiles()) > 2 and landing.read().count() == 30


def test_reland_overwrites_only_requested_date_partitions(
    spark, drop, folders, landing, tmp_path
):
    write_extract_file(
        drop / "morning.csv", "2024-03-04 08:00", [make_landing_row("morning")] * 2
    )
    write_extract_file(
        drop / "late.csv", "2024-03-04 23:30", [make_landing_row("late")] * 2
    )
    write_extract_file(
        drop / "next.csv", "2024-03-05 00:00", [make_landing_row("next")] * 2
    )
    for run_time in (datetime(2024, 3, 4, 9), MONDAY_NIGHT, datetime(2024, 3, 5, 22)):
        land_new_extracts(spark, *folders, run_time)
    assert (
        collect_sorted_tuples(landing.read([MONDAY]), "student_id")
        == [("morning",)] * 4
    )
    tuesdays_files = landing.read([TUESDAY]).inputFiles()

    for _ in range(2):
        reland_days(spark, *folders, [MONDAY, WEDNESDAY])
        assert (
            collect_sorted_tuples(landing.read([MONDAY]), "student_id")
            == [("late",)] * 2 + [("morning",)] * 2
        )
    assert landing.read([TUESDAY]).inputFiles() == tuesdays_files
    assert landing.days() == [MONDAY, TUESDAY]


@pytest.mark.parametrize(
    ("multiline", "more_names"), [(False, []), (True, ["two\nlines", "\r", "a\r\nb"])]
)
def test_typed_rows_round_trip_through_landing_folder(
    spark, tmp_path, multiline, more_names
):
    names = [None, "", " ", '"', "ends in \\", '\\",', "\t", "李, 明", *more_names]
    rows = [
        make_landing_row(
            name, name=name, attendance_rate=math.nan, extra_credit=1e-7, age=-1
        )
        for name in names
    ]
    rows.append(make_landing_row(project_score=math.inf, extra_credit=-math.inf))
    landing = LandingFolder(spark, str(tmp_path / "landing"), EXTRACT_SCHEMA, multiline)
    landing.append(create_table_df(spark, LANDING, rows))
    assert_same_rows(collect_dicts(landing.read()), rows)


def test_swapped_header_columns_fail_only_with_header_validation(spark, drop):
    write_extract_file(
        drop / "a.csv",
        "2024-03-04",
        [make_landing_row()],
        header=HEADER.replace("name,age", "age,name"),
    )
    assert collect_sorted_tuples(
        read_csv_typed(spark, str(drop), EXTRACT_SCHEMA), "student_id"
    ) == [("S1",)]
    with pytest.raises(Exception, match="header"):
        read_csv_typed(spark, str(drop), EXTRACT_SCHEMA, check_header=True).collect()


def test_schema_inference_uses_all_rows(spark, drop):
    write_extract_file(
        drop / "a.csv", "2024-03-04", ["007,16,80", "8,16.5,n/a"], header="id,age,score"
    )
    assert read_csv_inferred(spark, str(drop)).dtypes == [
        ("id", "int"),
        ("age", "double"),
        ("score", "string"),
    ]
