"""Tests for the tables that repair and rebuild jobs persist when run in place."""

import pytest

from rollbook.enrolment import BRONZE, DIM_COURSE, DIM_STUDENT, FACT, SILVER
from rollbook.plans.audits.consistency import star_integrity_check
from rollbook.plans.loads import dimensions, feeds, maintenance
from rollbook.sources.lakehouse import Lakehouse
from tests.expected import assert_same_rows
from tests.rows import (
    TUESDAY,
    cleaned,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (dimensions.upsert_dim_student, DIM_STUDENT),
        (dimensions.upsert_dim_course, DIM_COURSE),
        (dimensions.student_grade_level_bridge, dimensions.GRADE_LEVEL_BRIDGE),
        (maintenance.rebuild_bronze_from_landing, BRONZE),
        (maintenance.rebuild_silver_from_bronze, SILVER),
        (maintenance.repair_placeholder_completions, SILVER),
        (maintenance.migrate_fact_scores, maintenance.MIGRATED_FACT),
        (feeds.upsert_other_schema, feeds.LATEST_EVENTS),
    ],
)
def test_job_persists_returned_rows(spark, awkward_dir, tmp_path, job, table):
    result_df = job(spark, awkward_dir, output_dir=str(tmp_path)).select(*table.columns)
    assert_same_rows(
        collect_dicts(Lakehouse(spark, str(tmp_path)).read(table)),
        collect_dicts(result_df),
    )


def test_placeholder_repair_is_idempotent(spark, tmp_path):
    placeholder_row = cleaned(
        "S1",
        completion_date=maintenance.PLACEHOLDER_COMPLETION,
        course_completion_rate="Delayed",
    )
    tables_dir = write_tables(tmp_path, silver_data=[placeholder_row, cleaned("S2")])

    for is_first_run in (True, False):
        result_df = maintenance.repair_placeholder_completions(
            spark, tables_dir, output_dir=tables_dir
        )
        rows = collect_sorted_tuples(
            result_df, "completion_time_days", "course_completion_rate", "repaired"
        )
        assert rows == [(40, "On-Time", False), (None, "In-Progress", is_first_run)]


def test_score_migration_maps_full_marks_to_100_and_preserves_source_facts(
    spark, tmp_path
):
    fact = cleaned(
        quiz_average_score=100.0, project_score=100.0, performance_score=30.0
    )
    tables_dir = write_tables(tmp_path, fact_enrolment=[fact])
    weights = {"quiz_average_score": 3.0, "project_score": 1.0}
    for _ in range(2):
        migrated_df = maintenance.migrate_fact_scores(
            spark, tables_dir, weights, output_dir=tables_dir
        )
        assert collect_sorted_tuples(
            migrated_df, "performance_score", "completion_timeliness"
        ) == [(100.0, "On-Time")]
    assert collect_sorted_tuples(
        Lakehouse(spark, tables_dir).read(FACT), "performance_score"
    ) == [(30.0,)]


def test_restoring_dimension_rows_leaves_no_orphaned_facts(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        fact_enrolment=[cleaned("S1"), cleaned("S2"), cleaned("S3", "C9")],
        dim_student=[cleaned("S1", name="stored", age=15)],
        silver_data=[
            cleaned("S1"),
            cleaned("S2", name="older"),
            cleaned("S2", "C2", TUESDAY, name="newest", age=17),
        ],
    )

    dimensions.restore_missing_dimension_rows(spark, tables_dir, output_dir=tables_dir)

    students = collect_sorted_tuples(
        Lakehouse(spark, tables_dir).read(DIM_STUDENT), "student_id", "name", "age"
    )
    assert students == [("S1", "stored", 15), ("S2", "newest", 17), ("S3", None, 0)]
    assert star_integrity_check(spark, tables_dir).isEmpty()
