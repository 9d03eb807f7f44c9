"""End-to-end tests for the CLI commands, from drop folder ingestion to job output."""

from pathlib import Path

import pytest

from rollbook.cli import main
from rollbook.enrolment import FACT, SILVER
from rollbook.jobs import JOBS
from rollbook.plans.audits.data_quality import QUARANTINE
from rollbook.sources.lakehouse import Lakehouse
from rollbook.streaming.monitors import COURSE_MEASURES, QUALITY_COUNTS
from tests import by_hand
from tests.expected import assert_same_rows, assert_lakehouse_tables_match
from tests.rows import (
    HEADER,
    MONDAY,
    TUESDAY,
    cleaned,
    make_landing_row,
    write_extract_file,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)

MONDAYS_ROWS = [
    make_landing_row("S1", name="Lee, Kim"),
    make_landing_row("S2"),
    make_landing_row("S3"),
    make_landing_row(None),
]
TUESDAYS_ROWS = [
    make_landing_row("S1", day=TUESDAY, status="Dropped"),
    make_landing_row("S1", "C2", TUESDAY),
]
EXPECTED_TABLES = by_hand.load_days({}, MONDAYS_ROWS + TUESDAYS_ROWS)


@pytest.fixture
def run(spark, tmp_path):
    """Write sample extracts and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    write_extract_file(tmp_path / "drop/monday.csv", f"{MONDAY} 08:00", MONDAYS_ROWS)
    write_extract_file(
        tmp_path / "drop/tuesday.csv",
        f"{TUESDAY} 08:00",
        TUESDAYS_ROWS,
        HEADER + ",campus",
    )
    return lambda command, *extra_args: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()] + list(extra_args)
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table: Lakehouse(spark, str(tmp_path / "tables")).read(table)


def test_individual_stages_then_daily_load_update_registered_tables(spark, run, lake):
    run(f"land --drop @drop --landing @landing --run-time {MONDAY}T22:00")
    for stage in ("bronze --landing @landing", "silver", "gold"):
        run(f"{stage} --tables @tables --run-date {MONDAY}")
    run("name-tables --tables @tables --namespace campus")
    run(
        f"daily-load --drop @drop --landing @landing --tables @tables --run-time {TUESDAY}T22:00"
    )

    assert_lakehouse_tables_match(lake, EXPECTED_TABLES)
    assert_same_rows(
        collect_dicts(spark.table(f"campus.{FACT.name}")), EXPECTED_TABLES[FACT.name]
    )


def test_reland_and_backfill_load_missed_days(run, lake):
    run(f"reland --drop @drop --landing @landing --days {MONDAY} {TUESDAY}")
    run(f"bronze --landing @landing --tables @tables --run-date {MONDAY}")
    run("catch-up --tables @tables")
    run(f"backfill --landing @landing --tables @tables --first-day {TUESDAY}")
    assert_lakehouse_tables_match(lake, EXPECTED_TABLES)


def test_streaming_commands_run_end_to_end(run, stored, tmp_path):
    run("stream-landing --drop @drop --landing @landing --checkpoint @landed")
    run("stream-silver --landing @landing --tables @tables --checkpoint @cleaned")
    run(
        "stream-quality --landing @landing --tables @tables --checkpoint @counted --max-files 1"
    )
    stored(SILVER).repartition(2).write.parquet(str(tmp_path / "feed"))
    run(
        "stream-measures --feed @feed --tables @tables --checkpoint @measured --max-files 1"
    )

    assert_same_rows(collect_dicts(stored(SILVER)), EXPECTED_TABLES[SILVER.name])
    assert collect_sorted_tuples(
        stored(QUALITY_COUNTS), "landed_rows", "missing_required"
    ) == [(1, 0), (1, 0), (4, 1)]
    assert collect_sorted_tuples(
        stored(COURSE_MEASURES), "course_id", "total_students"
    ) == [("C1", 3), ("C2", 1)]


def test_sql_queries_tables_loaded_by_refresh_or_stream(run, capsys):
    query = "SELECT concat(count(*), ' facts') FROM fact_enrolment"
    run(f"refresh --extract @drop/tuesday.csv --tables @tables --run-date {TUESDAY}")
    run("sql --tables @tables", query)
    assert "2 facts" in capsys.readouterr().out

    run("stream-load --drop @drop --tables @tables --checkpoint @checkpoint")
    run("sql --tables @tables", query)
    assert "4 facts" in capsys.readouterr().out


def test_audits_run_on_catalogued_folders(spark, run, tmp_path):
    write_extract_file(
        tmp_path / "drop/no bytes.csv", f"{MONDAY} 09:00", [], header=None
    )
    run(
        f"daily-load --drop @drop --landing @landing --tables @tables --run-time {MONDAY}T22:00"
    )
    run("catalogue --drop @drop --landing @landing --tables @tables")
    audit_jobs = ("file_pickup_audit", "extract_structure_check")
    for job in audit_jobs:
        run(f"run {job} --tables @tables --out @{job}")

    pickup_df, structure_df = (
        spark.read.parquet(str(tmp_path / job)) for job in audit_jobs
    )
    assert collect_sorted_tuples(
        pickup_df.join(structure_df, "file_id"),
        "file_name",
        "outcome",
        "landed_rows",
        "header_state",
    ) == [
        ("monday.csv", "landed", 4, "ok"),
        ("no bytes.csv", "empty", 0, "absent"),
        ("tuesday.csv", "missed", 0, "different"),
    ]


def test_quality_gate_reports_reason_and_blocks_day_until_released(run, lake):
    with pytest.raises(SystemExit, match="refused: .* of student_id is null"):
        run(
            f"daily-load --gate --drop @drop --landing @landing --tables @tables --run-time {MONDAY}T22:00"
        )
    with pytest.raises(SystemExit, match="refused: .* until it is released"):
        run(f"bronze --landing @landing --tables @tables --run-date {MONDAY}")
    run(
        f"daily-load --drop @drop --landing @landing --tables @tables --run-time {TUESDAY}T22:00"
    )
    run(f"release --landing @landing --tables @tables --day {MONDAY}")
    assert_lakehouse_tables_match(lake, EXPECTED_TABLES)


def test_job_accepts_date_selection_and_rules_params(spark, run, tmp_path):
    fact_rows = [cleaned("S1", status="Dropped"), cleaned("S2"), cleaned("S3")]
    write_tables(
        tmp_path / "stored",
        bronze_data=MONDAYS_ROWS[1:] + TUESDAYS_ROWS,
        fact_enrolment=fact_rows,
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())

    def run_and_collect(job, parameter, *columns):
        run(f"run {job} --tables @stored --out @{job} --param", parameter)
        return collect_sorted_tuples(spark.read.parquet(str(tmp_path / job)), *columns)

    assert run_and_collect("bronze_to_silver", f"run_date={TUESDAY}", "course_id") == [
        ("C1",),
        ("C2",),
    ]
    selection_param = 'selections={"left": {"status": ["Dropped"]}}'
    assert run_and_collect(
        "sliced_measures", selection_param, "selection_name", "total_students"
    ) == [("left", 1)]
    rebuilt_rows = run_and_collect(
        "rebuild_silver_from_bronze",
        'rules={"on_time_days": 10}',
        "course_completion_rate",
    )
    assert set(rebuilt_rows) == {("Delayed",)}
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    for invalid_param in ("run_date=soon", "colour=red"):
        with pytest.raises(SystemExit, match=invalid_param.partition("=")[0]):
            run(f"run bronze_to_silver --tables @stored --param {invalid_param}")


def test_publish_to_writes_output_table_and_rejects_jobs_without_one(
    run, stored, awkward_dir, capsys
):
    run("run quarantine_rejected_rows --publish-to @tables --tables", awkward_dir)
    assert not stored(QUARANTINE).isEmpty()
    run("sql --tables @tables", "SELECT DISTINCT reason FROM quarantine")
    assert "duplicate" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="stores no table"):
        run("run kpi_summary --publish-to @tables --tables", awkward_dir)


def test_peek_prints_inferred_schema(run, capsys):
    run("peek --extract @drop/monday.csv")
    assert "student_id: string" in capsys.readouterr().out


def test_every_job_has_docstring_and_readme_entry():
    assert {
        "kpi_summary",
        "null_rate_gate",
        "silver_to_gold",
        "dropout_risk_model",
    } <= set(JOBS)
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if not job.__doc__ or f"`{name}`" not in readme
    ] == []
