import logging
from datetime import date, datetime

import pytest

from rollbook.enrolment import (
    BRONZE,
    DEFAULTS,
    DIM_STUDENT,
    EXTRACT_SCHEMA,
    FACT,
    GOLD_TABLES,
    LANDING,
    LOADED_TABLES,
    SILVER,
    CleaningRules,
)
from rollbook.errors import NotNullViolation
from rollbook.operators.frames import create_small_df
from rollbook.plans.loads.daily_load import (
    NO_RETRY,
    RetryPolicy,
    load_bronze,
    load_day,
    load_gold,
    load_silver,
    run_daily_load,
    run_schedule,
)
from rollbook.plans.loads.progress import get_loaded_days
from rollbook.plans.loads.refresh import refresh_from_extract
from rollbook.plans.loads.rehearsals import first_load_bootstrap
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.landing import LandingFolder
from tests import by_hand
from tests.awkward_tables import generate_edge_case_tables
from tests.expected import assert_lakehouse_tables_match
from tests.faults import Outage, fail_publishes
from tests.rows import (
    MONDAY,
    TUESDAY,
    cleaned,
    make_landing_row,
    write_extract_file,
    create_table_df,
    collect_sorted_tuples,
    write_tables,
)


def test_load_day_matches_reference_implementation(spark, awkward_dir):
    lake = Lakehouse.for_job(spark, awkward_dir)
    tables = generate_edge_case_tables()

    report = load_day(lake, lake.read(LANDING), MONDAY, retry=NO_RETRY)

    expected = by_hand.load_day(tables, tables[LANDING.name], MONDAY)
    assert_lakehouse_tables_match(lake, expected)
    assert {name: metrics.total_rows for name, metrics in report.items()} == {
        table.name: len(expected[table.name]) for table in LOADED_TABLES
    }


def test_load_day_resumes_after_publish_failure_at_each_table(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    for table in LOADED_TABLES:
        lake = Lakehouse.for_job(spark, awkward_dir, str(tmp_path))
        fail_publishes(lake, table)
        with pytest.raises(Outage):
            load_day(lake, lake.read(LANDING), MONDAY, retry=NO_RETRY)

    lake = Lakehouse.for_job(spark, awkward_dir, str(tmp_path))
    assert list(load_day(lake, lake.read(LANDING), MONDAY, retry=NO_RETRY)) == [
        FACT.name
    ]
    assert load_day(lake, lake.read(LANDING), MONDAY, retry=NO_RETRY) == {}
    assert_lakehouse_tables_match(
        lake, by_hand.load_day(tables, tables[LANDING.name], MONDAY)
    )


def test_failed_stage_is_retried_twice(spark, lake):
    landing_df = create_table_df(
        spark, LANDING, [make_landing_row(), make_landing_row(None)]
    )
    retry_policy = RetryPolicy(pause_seconds=0)
    fail_publishes(lake, SILVER, times=5)

    with pytest.raises(Outage):
        load_day(lake, landing_df, MONDAY, retry=retry_policy)
    assert not any(lake.exists(table) for table in (SILVER, *GOLD_TABLES))

    load_day(lake, landing_df, MONDAY, retry=retry_policy)
    assert (lake.read(BRONZE).count(), lake.read(FACT).count()) == (2, 1)


def test_invalid_redelivery_updates_bronze_but_not_gold(spark, lake):
    rows = [
        make_landing_row(final_grade="B"),
        make_landing_row(day=TUESDAY, final_grade="A", enrollment_date=None),
    ]
    for day in (MONDAY, TUESDAY):
        load_day(lake, create_table_df(spark, LANDING, rows), day, retry=NO_RETRY)
    assert collect_sorted_tuples(
        lake.read(BRONZE), "final_grade", "processing_date"
    ) == [("A", TUESDAY)]
    assert collect_sorted_tuples(lake.read(FACT), "final_grade", "processing_date") == [
        ("B", MONDAY)
    ]


def test_load_silver_logs_row_counts_and_enforces_not_null(spark, lake, caplog):
    rows = [
        make_landing_row(),
        make_landing_row(),
        make_landing_row(None),
        make_landing_row("S2"),
        make_landing_row("S3", day=TUESDAY),
    ]
    lake.replace(BRONZE, create_table_df(spark, BRONZE, rows))
    rules_without_age_default = CleaningRules(
        defaults={name: value for name, value in DEFAULTS.items() if name != "age"}
    )
    with pytest.raises(NotNullViolation, match="age"):
        load_silver(lake, MONDAY, rules_without_age_default)
    assert not lake.exists(SILVER)

    with caplog.at_level(logging.INFO, logger="rollbook"):
        load_silver(lake, MONDAY)
    assert (
        "4 Bronze rows, 3 without duplicates, 2 with all required columns"
        in caplog.text
    )


def test_load_gold_publishes_nothing_if_facts_violate_not_null(spark, tmp_path):
    lake = Lakehouse(spark, write_tables(tmp_path, silver_data=[cleaned(status=None)]))
    with pytest.raises(NotNullViolation, match="status"):
        load_gold(lake, MONDAY)
    assert Lakehouse(spark, lake.root).read(DIM_STUDENT).isEmpty()


def test_load_gold_deduplicates_silver_rows_by_key(spark, tmp_path):
    lake = Lakehouse(
        spark,
        write_tables(
            tmp_path, silver_data=[cleaned(final_grade=grade) for grade in "BAB"]
        ),
    )
    load_gold(lake, MONDAY)
    assert collect_sorted_tuples(lake.read(FACT), "final_grade") == [("A",)]


def test_second_run_on_same_day_loads_new_files_and_restart_is_noop(
    spark, lake, tmp_path
):
    folders = str(tmp_path / "drop"), str(tmp_path / "landing")
    write_extract_file(
        tmp_path / "drop/a.csv",
        "2024-03-04 08:00",
        [make_landing_row("S1"), make_landing_row("S2")],
    )
    write_extract_file(
        tmp_path / "drop/b.csv",
        "2024-03-04 15:00",
        [make_landing_row("S3"), make_landing_row("S4")],
    )

    reports = [
        run_daily_load(lake, *folders, datetime(2024, 3, 4, hour), retry=NO_RETRY)
        for hour in (9, 22, 22)
    ]

    fact_metrics = [report[FACT.name] for report in reports[:2]]
    assert [
        (metrics.rows_inserted, metrics.rows_updated) for metrics in fact_metrics
    ] == [(2, 0), (2, 2)]
    assert reports[2] == {}
    assert LandingFolder(spark, folders[1], EXTRACT_SCHEMA).read().count() == 6


@pytest.mark.parametrize(
    "evening",
    [[make_landing_row("S1"), make_landing_row("S2")], [make_landing_row("S2")]],
    ids=["grown", "corrected"],
)
def test_rerunning_stages_for_same_day_upserts_current_rows(spark, lake, evening):
    for landing_rows in ([make_landing_row("S1")], evening):
        assert (
            load_bronze(lake, create_table_df(spark, LANDING, landing_rows), MONDAY)[
                BRONZE.name
            ].rows_inserted
            == 1
        )
        load_silver(lake, MONDAY)
        load_gold(lake, MONDAY)
    assert collect_sorted_tuples(lake.read(FACT), "student_id") == [("S1",), ("S2",)]


def test_run_schedule_reports_first_run_id_for_each_fact(spark, lake, tmp_path):
    lake.replace(
        FACT, create_table_df(spark, FACT, [cleaned("S1", day=date(2024, 1, 1))])
    )
    write_extract_file(
        tmp_path / "drop/a.csv",
        "2024-03-04 08:00",
        [make_landing_row("S1"), make_landing_row("S2", name="Bo")],
    )
    write_extract_file(
        tmp_path / "drop/b.csv",
        "2024-03-04 15:00",
        [make_landing_row("S2", name="Al"), make_landing_row("S3")],
    )
    run_rows = [
        (7, datetime(2024, 3, 4, 22)),
        (8, datetime(2024, 3, 4, 9)),
        (9, datetime(2024, 3, 5, 9)),
    ]
    runs_df = create_small_df(spark, run_rows, "run_id long, started_at timestamp_ntz")

    star_df = run_schedule(
        lake, str(tmp_path / "drop"), str(tmp_path / "landing"), runs_df, NO_RETRY
    )

    assert collect_sorted_tuples(star_df, "student_id", "name", "first_run_id") == [
        ("S1", None, None),
        ("S2", "Al", 8),
        ("S3", None, 7),
    ]


def test_bootstrap_creates_typed_tables_from_empty_day_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    assert first_load_bootstrap(
        spark, awkward_dir, date(2020, 1, 1), str(tmp_path)
    ).isEmpty()
    for table in LOADED_TABLES:
        files = Lakehouse(spark, str(tmp_path)).read(table).inputFiles()
        assert spark.read.parquet(*files).schema == table.schema.toNullable()

    first_result, second_result = (
        collect_sorted_tuples(
            first_load_bootstrap(spark, awkward_dir, MONDAY, str(tmp_path))
        )
        for _ in range(2)
    )
    assert first_result == second_result != []


def test_refresh_overwrites_all_existing_output(spark, lake, tmp_path):
    load_day(
        lake,
        create_table_df(spark, LANDING, [make_landing_row("gone")]),
        MONDAY,
        retry=NO_RETRY,
    )
    rows = [
        make_landing_row(),
        make_landing_row(),
        make_landing_row(None),
        make_landing_row("S1", "C2", completion_date=None),
    ]
    write_extract_file(tmp_path / "extract.csv", "2024-03-05", rows)

    report = refresh_from_extract(lake, str(tmp_path / "extract.csv"), TUESDAY)

    assert list(report.row_counts.values()) == [4, 3, 2, 1, 2, 2]
    assert report.facts_per_category == {"In-Progress": 1, "On-Time": 1}
    assert_lakehouse_tables_match(
        lake,
        by_hand.load_day(
            {}, [row | {"processing_date": TUESDAY} for row in rows], TUESDAY
        ),
    )
    assert get_loaded_days(lake, FACT) == {TUESDAY}
