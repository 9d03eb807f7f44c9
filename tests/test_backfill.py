import pytest

from rollbook.enrolment import (
    BRONZE,
    DIM_COURSE,
    DIM_STUDENT,
    FACT,
    LANDING,
    SILVER,
    CleaningRules,
)
from rollbook.plans.loads import maintenance
from rollbook.plans.loads.backfill import backfill, catch_up
from rollbook.plans.loads.daily_load import NO_RETRY, load_day
from rollbook.sources.lakehouse import Lakehouse
from tests import by_hand
from tests.awkward_tables import generate_edge_case_tables
from tests.expected import assert_lakehouse_tables_match
from tests.faults import Outage, fail_publishes
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    cleaned,
    make_landing_row,
    create_table_df,
    collect_sorted_tuples,
    write_tables,
)

TABLES = generate_edge_case_tables()
LANDING_ROWS = TABLES[LANDING.name]
DAYS = sorted({row["processing_date"] for row in LANDING_ROWS})


@pytest.fixture
def stored(spark, awkward_dir):
    return Lakehouse.for_job(spark, awkward_dir)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_single_pass_backfill_matches_sequential_daily_loads(spark, tmp_path, seed):
    tables = generate_edge_case_tables(seed)
    lake = Lakehouse(spark, write_tables(tmp_path, **tables))
    assert backfill(lake, lake.read(LANDING)) == DAYS
    assert_lakehouse_tables_match(lake, by_hand.load_days(tables, tables[LANDING.name]))


def test_backfill_loads_only_requested_date_range(stored):
    assert backfill(stored, stored.read(LANDING), MONDAY, TUESDAY) == [MONDAY, TUESDAY]
    assert_lakehouse_tables_match(
        stored, by_hand.load_days(TABLES, LANDING_ROWS, [MONDAY, TUESDAY])
    )


def test_interrupted_backfill_resumes_from_first_incomplete_pass(spark, stored):
    landing_df = stored.read(LANDING)
    fail_publishes(stored, FACT, after=1)
    with pytest.raises(Outage):
        backfill(stored, landing_df, days_per_pass=2)

    restarted_lake = Lakehouse(spark, stored.root)
    assert backfill(restarted_lake, landing_df) == DAYS[2:]
    assert backfill(restarted_lake, landing_df) == []
    assert_lakehouse_tables_match(
        restarted_lake, by_hand.load_days(TABLES, LANDING_ROWS)
    )


def test_backfill_completes_partial_daily_load(stored):
    load_day(stored, stored.read(LANDING), DAYS[0], retry=NO_RETRY, stop_after=BRONZE)
    backfill(stored, stored.read(LANDING))
    assert_lakehouse_tables_match(stored, by_hand.load_days(TABLES, LANDING_ROWS))


def test_backfilling_gap_does_not_overwrite_later_days(lake, stored):
    landing_df = stored.read(LANDING)
    backfill(lake, landing_df, first_day=TUESDAY)
    assert backfill(lake, landing_df, last_day=MONDAY) == DAYS[:3]
    assert_lakehouse_tables_match(lake, by_hand.load_days({}, LANDING_ROWS))


@pytest.mark.parametrize("days_per_pass", [3, 31])
def test_catch_up_applies_pending_records_in_date_order(stored, days_per_pass):
    pending_days = sorted(
        {
            row["processing_date"]
            for table in (BRONZE, SILVER)
            for row in TABLES[table.name]
        }
    )
    stored.replace(BRONZE, stored.read(BRONZE))
    assert catch_up(stored, days_per_pass=days_per_pass) == pending_days
    assert catch_up(stored) == []
    assert_lakehouse_tables_match(stored, by_hand.apply_pending_records(TABLES))


def test_catch_up_keeps_latest_record_and_prefers_bronze_on_tie(spark, tmp_path):
    days = {"earlier": MONDAY, "equal": TUESDAY, "later": WEDNESDAY}
    values_by_layer = {
        layer: dict.fromkeys(("status", "name", "course_name"), layer)
        for layer in ("bronze", "silver")
    }
    bronze_rows = [
        make_landing_row(case, case, day, **values_by_layer["bronze"])
        for case, day in days.items()
    ]
    silver_rows = [
        cleaned(case, case, TUESDAY, **values_by_layer["silver"]) for case in days
    ]
    lake = Lakehouse(
        spark, write_tables(tmp_path, bronze_data=bronze_rows, silver_data=silver_rows)
    )

    catch_up(lake)

    expected = [("earlier", "silver"), ("equal", "bronze"), ("later", "bronze")]
    assert collect_sorted_tuples(lake.read(SILVER), "student_id", "status") == expected
    assert collect_sorted_tuples(lake.read(FACT), "student_id", "status") == expected
    assert (
        collect_sorted_tuples(lake.read(DIM_STUDENT), "student_id", "name") == expected
    )
    assert (
        collect_sorted_tuples(lake.read(DIM_COURSE), "course_id", "course_name")
        == expected
    )


def test_catch_up_propagates_rebuilt_silver_to_gold(spark, lake):
    load_day(
        lake,
        create_table_df(spark, LANDING, [make_landing_row()]),
        MONDAY,
        retry=NO_RETRY,
    )
    maintenance.rebuild_silver_from_bronze(
        spark, lake.root, CleaningRules(on_time_days=10), output_dir=lake.root
    )
    lake = Lakehouse(spark, lake.root)
    assert catch_up(lake) == [MONDAY]
    assert collect_sorted_tuples(lake.read(FACT), "course_completion_rate") == [
        ("Delayed",)
    ]


def test_catch_up_propagates_repaired_silver_to_gold(spark, lake):
    load_day(
        lake,
        create_table_df(
            spark, LANDING, [make_landing_row(completion_date="12/31/9999")]
        ),
        MONDAY,
        retry=NO_RETRY,
    )
    maintenance.repair_placeholder_completions(spark, lake.root, output_dir=lake.root)
    lake = Lakehouse(spark, lake.root)
    assert catch_up(lake) == [MONDAY]
    assert collect_sorted_tuples(
        lake.read(FACT), "completion_time_days", "course_completion_rate"
    ) == [(None, "In-Progress")]


def test_catch_up_propagates_day_reloaded_into_bronze(spark, lake):
    load_day(
        lake,
        create_table_df(spark, LANDING, [make_landing_row("S1")]),
        MONDAY,
        retry=NO_RETRY,
    )
    load_day(
        lake,
        create_table_df(spark, LANDING, [make_landing_row("S2")]),
        MONDAY,
        retry=NO_RETRY,
        stop_after=BRONZE,
    )
    assert catch_up(lake) == [MONDAY]
    assert collect_sorted_tuples(lake.read(FACT), "student_id") == [("S1",), ("S2",)]


def test_backfill_loads_landing_rows_for_day_processed_by_catch_up(spark, lake):
    lake.replace(BRONZE, create_table_df(spark, BRONZE, [make_landing_row("S1")]))
    catch_up(lake)
    backfill(lake, create_table_df(spark, LANDING, [make_landing_row("S2")]))
    assert collect_sorted_tuples(lake.read(FACT), "student_id") == [("S1",), ("S2",)]


def test_backfill_reloads_changed_day_and_preserves_newer_records(spark, lake):
    rows = [
        make_landing_row("S1", name="old"),
        make_landing_row("S1", day=TUESDAY, name="new"),
    ]
    backfill(lake, create_table_df(spark, LANDING, rows))
    rows += [make_landing_row("S2"), make_landing_row("S1", "C2", name="old")]

    for expected_days in ([MONDAY], []):
        assert (
            backfill(lake, create_table_df(spark, LANDING, rows), last_day=MONDAY)
            == expected_days
        )
    assert_lakehouse_tables_match(lake, by_hand.load_days({}, rows))


def test_daily_loads_then_backfill_match_reference_without_auto_broadcast(
    spark, awkward_dir, tmp_path, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lake = Lakehouse.for_job(spark, awkward_dir, str(tmp_path / "the school's tables"))
    for day in DAYS[:2]:
        load_day(lake, lake.read(LANDING), day, retry=NO_RETRY)
    backfill(lake, lake.read(LANDING))
    assert_lakehouse_tables_match(lake, by_hand.load_days(TABLES, LANDING_ROWS))
