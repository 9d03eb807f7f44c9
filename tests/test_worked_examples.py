"""Tests for audits and reports on small inputs with hand-calculated expected results."""

from datetime import datetime

import pytest

from rollbook.plans.audits import consistency, data_quality, extracts, load_history
from rollbook.plans.reports import page
from tests.rows import (
    HEADER,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    cleaned,
    format_csv_line,
    make_landing_row,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def build_extract_tables(*files, header=HEADER):
    """Build the extract tables for a drop folder with one file of rows or raw lines per day, numbered from 1."""
    file_rows = [
        {
            "file_id": day,
            "file_name": f"{day}.csv",
            "modified_at": datetime(2024, 3, day),
            "header_line": header,
        }
        for day in range(1, len(files) + 1)
    ]
    file_lines = [
        (file_id, line)
        for file_id, lines in enumerate(files, start=1)
        for line in lines
    ]
    lines = [
        {
            "line_id": line_id,
            "file_id": file_id,
            "line_text": line if isinstance(line, str) else format_csv_line(line),
        }
        for line_id, (file_id, line) in enumerate(file_lines)
    ]
    return {"extract_files": file_rows, "extract_lines": lines}


def test_parse_failures_report_source_values_that_parse_to_null(result_of):
    first_file_rows = [
        make_landing_row(age="16.5"),
        make_landing_row(age="n/a", completion_date="2/30/2023"),
        make_landing_row(age="16"),
    ]
    failures_df = result_of(
        extracts.extract_parse_failures,
        **build_extract_tables(
            first_file_rows, [make_landing_row(attendance_rate="85%")]
        ),
    )
    assert collect_sorted_tuples(failures_df) == [
        (1, "age", 2, "16.5"),
        (1, "completion_date", 1, "2/30/2023"),
        (2, "attendance_rate", 1, "85%"),
    ]


def test_detects_resent_extracts_regardless_of_row_order(result_of):
    extract_tables = build_extract_tables(
        ["a", "b"], ["a", "b", "b"], ["a", "c"], ["b", " ", "a"]
    )
    assert collect_sorted_tuples(
        result_of(extracts.resent_extracts, **extract_tables)
    ) == [(4, "4.csv", 2, 1, 3)]


def test_reading_by_header_handles_reordered_columns(result_of):
    extract_tables = build_extract_tables(
        ["S1,15,Ann,Female"], header=HEADER.replace("name,age", "AGE,name")
    )
    result_df = result_of(extracts.read_extract_by_header, **extract_tables)
    assert collect_sorted_tuples(result_df, "student_id", "name", "age", "gender") == [
        ("S1", "Ann", 15, "Female")
    ]


def test_range_check_counts_out_of_range_values_and_ignores_missing_values(result_of):
    landing_rows = [
        make_landing_row(age=age, attendance_rate=float("nan"))
        for age in (13, 14, 18, 19, 99, None)
    ]
    findings_df = result_of(data_quality.value_range_check, landing_rows=landing_rows)
    assert [row for row in collect_sorted_tuples(findings_df) if row[2]] == [
        (MONDAY, "age", 5, 1, 2)
    ]


def test_id_variants_differ_only_in_case_or_spaces(result_of):
    landing_rows = [
        make_landing_row(student_id)
        for student_id in ("S1", "S1", "s1", "S1 ", "S2", None, None)
    ]
    variants_df = result_of(data_quality.student_id_variants, landing_rows=landing_rows)
    assert collect_sorted_tuples(variants_df) == [
        ("S1", "S1", 2, 3),
        ("S1", "S1 ", 1, 3),
        ("S1", "s1", 1, 3),
    ]


def test_delivery_is_stale_when_progress_is_below_previous_max(result_of):
    assignment_counts = {"S1": (5, 3, 4), "S2": (1, 1, 2), "S3": (5, None, 5)}
    landing_rows = [
        make_landing_row(
            student_id, day=day, assignments_completed=count, quizzes_completed=1
        )
        for student_id, counts in assignment_counts.items()
        for day, count in zip((MONDAY, TUESDAY, WEDNESDAY), counts, strict=True)
    ]
    stale_df = result_of(load_history.stale_deliveries, landing_rows=landing_rows)
    assert collect_sorted_tuples(stale_df) == [
        ("S1", "C1", TUESDAY, 4, 6, False),
        ("S1", "C1", WEDNESDAY, 5, 6, True),
    ]


def test_dropout_date_counts_in_average_but_not_as_completion(result_of):
    facts = [
        cleaned("S1", status="completed "),
        cleaned("S2", status="Dropped", completion_time_days=10),
        cleaned("S3", completion_date=None, completion_time_days=None),
    ]
    conflicts_df = result_of(
        consistency.completion_status_conflicts, fact_enrolment=facts
    )
    assert collect_sorted_tuples(conflicts_df) == [("C1", 3, 1, 1, 25.0, 40.0)]


def test_detects_assignment_score_count_and_average_mismatches(result_of):
    cases = {
        "right": ("[70, 80]", 2, 75.1),
        "count": ("[]", 1, 0.0),
        "mean": ("[70, 80]", 2, 0.0),
        "text": ("x", 1, 1.0),
    }
    facts = [
        cleaned(
            case,
            assignment_scores=scores,
            assignments_completed=count,
            assignment_average_score=average,
        )
        for case, (scores, count, average) in cases.items()
    ]
    mismatches_df = result_of(
        consistency.assignment_score_mismatches, fact_enrolment=facts
    )
    assert collect_sorted_tuples(mismatches_df) == [
        ("count", "C1", 1, 0.0, 0, None),
        ("mean", "C1", 2, 0.0, 2, 75.0),
    ]


def test_status_transitions_start_from_existing_fact_and_skip_invalid_records(
    result_of,
):
    landing_rows = [
        make_landing_row("S1", status="Dropped"),
        make_landing_row("S1", day=TUESDAY, enrollment_date=None),
        make_landing_row("S2", status=None),
        make_landing_row("S2", day=TUESDAY),
    ]
    transitions_df = result_of(
        load_history.status_transitions,
        landing_rows=landing_rows,
        fact_enrolment=[cleaned("S1")],
    )
    assert collect_sorted_tuples(transitions_df) == [
        (MONDAY, "Completed", "Dropped", 1),
        (MONDAY, None, "In-progress", 1),
        (TUESDAY, "In-progress", "Completed", 1),
    ]


def test_kpi_trend_uses_fact_versions_as_of_each_load_day(result_of):
    existing_facts = [
        cleaned(
            "S1",
            performance_score=30.0,
            quiz_average_score=10.0,
            completion_time_days=20,
        )
    ]
    landing_rows = [
        make_landing_row("S2", quiz_average_score=50.0),
        make_landing_row("S1", day=TUESDAY),
        make_landing_row(None, day=WEDNESDAY),
    ]
    trend_df = result_of(
        load_history.kpi_trend_by_load_day,
        landing_rows=landing_rows,
        fact_enrolment=existing_facts,
    )
    assert collect_sorted_tuples(trend_df) == [
        (MONDAY, 2, 2, 1, 20.0, 30.0, 30.0),
        (TUESDAY, 2, 2, 1, 5.0, 40.0, 25.0),
        (WEDNESDAY, 2, 2, 1, 5.0, 40.0, 25.0),
    ]


def test_merge_metrics_track_daily_changes_to_gold_tables(result_of):
    gold_tables = dict.fromkeys(
        ("fact_enrolment", "dim_student", "dim_course"), [cleaned("S1")]
    )
    silver_rows = [cleaned("S1"), cleaned("S2"), cleaned("S2", "C2", TUESDAY)]
    assert collect_sorted_tuples(
        result_of(
            load_history.gold_merge_metrics, silver_data=silver_rows, **gold_tables
        )
    ) == [
        (MONDAY, "dim_course", 0, 1, 0, 1, 0, 1),
        (MONDAY, "dim_student", 1, 1, 0, 2, 0, 2),
        (MONDAY, "fact_enrolment", 1, 1, 0, 2, 0, 2),
        (TUESDAY, "dim_course", 1, 0, 0, 1, 1, 2),
        (TUESDAY, "dim_student", 0, 1, 0, 1, 1, 2),
        (TUESDAY, "fact_enrolment", 1, 0, 0, 1, 2, 3),
    ]


def test_drift_lists_enrolments_whose_latest_records_were_rejected(result_of):
    landing_rows = [
        make_landing_row("drifts"),
        make_landing_row("drifts", day=TUESDAY, enrollment_date=None),
        make_landing_row("drifts", day=WEDNESDAY, completion_date="1/1/2020"),
        make_landing_row("recovers", enrollment_date=None),
        make_landing_row("recovers", day=TUESDAY),
        make_landing_row("never valid", enrollment_date=None),
    ]
    drift_df = result_of(
        consistency.incremental_vs_rebuild_drift, landing_rows=landing_rows
    )
    assert collect_sorted_tuples(drift_df) == [
        ("drifts", "C1", MONDAY, WEDNESDAY, "completion_before_enrollment", 2)
    ]


def test_report_page_includes_all_measures_and_slicer_values(result_of):
    student = cleaned(
        age=15,
        preferred_learning_style="Visual",
        parent_involvement="Low",
        language_proficiency="Basic",
    )
    facts = [
        cleaned(
            "S1",
            "C1",
            final_grade="A",
            performance_score=30.0,
            time_spent_on_course_hrs=2.0,
        ),
        cleaned(
            "S1",
            "C2",
            status="Dropped",
            completion_time_days=None,
            time_spent_on_course_hrs=0.5,
        ),
    ]
    assert collect_sorted_tuples(
        result_of(page.report_page_refresh, fact_enrolment=facts, dim_student=[student])
    ) == [
        ("grade", "A", None, 1.0),
        ("grade", "N/A", None, 1.0),
        ("hours", "15", None, 2.5),
        ("kpi", "average_completion_days", None, 40.0),
        ("kpi", "average_quiz_score", None, 0.0),
        ("kpi", "average_score", None, 15.0),
        ("kpi", "total_courses", None, 2.0),
        ("kpi", "total_students", None, 1.0),
        ("slicer", "final_grade", "A", None),
        ("slicer", "final_grade", "N/A", None),
        ("slicer", "language_proficiency", "Basic", None),
        ("slicer", "status", "Completed", None),
        ("slicer", "status", "Dropped", None),
        ("status", "Completed", None, 1.0),
        ("status", "Dropped", None, 1.0),
        ("style", "Visual", None, 40.0),
        ("style_parent", "Visual", "Low", 40.0),
    ]
