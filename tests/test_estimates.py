"""Tests that compare approximate distinct counts and quantiles with exact results."""

from collections import defaultdict
from itertools import combinations

import pytest

from rollbook.enrolment import LANDING
from rollbook.plans.reports.estimates import (
    approx_completion_quantiles,
    approx_students_by_slicer,
    approx_students_to_date,
    sketch_landed_days,
    estimate_students_from_sketches,
)
from rollbook.plans.reports.page import SLICERS
from rollbook.plans.shared_sql import HAS_IDS, STAR
from tests.expected import assert_scalable_plan, plans_run, run_sql, find_file_scans
from tests.rows import (
    MONDAY,
    TUESDAY,
    make_landing_row,
    create_table_df,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def approx_distinct_count(student_ids):
    return pytest.approx(len(set(student_ids)), rel=0.03, abs=1)


def test_estimates_distinct_students_for_each_slicer_combination_with_facts(
    spark, source_dir
):
    students_by_group = defaultdict(list, {("all", None, None, None): []})
    grouping_sets = [
        grouping_set
        for size in range(len(SLICERS) + 1)
        for grouping_set in combinations(SLICERS, size)
    ]
    for fact in run_sql(
        f"SELECT student_id, {', '.join(SLICERS)} FROM {STAR}", source_dir
    ).to_pylist():
        for grouping_set in grouping_sets:
            slicer_values = (
                fact[name] if name in grouping_set else None for name in SLICERS
            )
            students_by_group[",".join(grouping_set) or "all", *slicer_values].append(
                fact["student_id"]
            )

    result_df = approx_students_by_slicer(spark, source_dir)

    assert_scalable_plan(result_df)
    expected = {
        group_key: (len(student_ids), approx_distinct_count(student_ids))
        for group_key, student_ids in students_by_group.items()
    }
    assert {row[:4]: row[4:] for row in collect_sorted_tuples(result_df)} == expected


def test_estimates_daily_and_cumulative_distinct_students(spark, source_dir):
    daily_query = f"SELECT course_id, processing_date, list(student_id) FROM landing_rows WHERE {HAS_IDS} GROUP BY ALL"
    cumulative_ids, expected = defaultdict(list), {}
    for course_id, day, student_ids in sorted(
        tuple(row.values()) for row in run_sql(daily_query, source_dir).to_pylist()
    ):
        cumulative_ids[course_id] += student_ids
        expected[course_id, day] = (
            len(student_ids),
            approx_distinct_count(student_ids),
            approx_distinct_count(cumulative_ids[course_id]),
        )

    assert {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(approx_students_to_date(spark, source_dir))
    } == expected


def test_daily_sketches_are_added_incrementally(spark, lake):
    for day, student_ids in {MONDAY: ["S1", "S2", "S2"], TUESDAY: ["S2", ""]}.items():
        sketch_landed_days(
            lake,
            create_table_df(
                spark,
                LANDING,
                [make_landing_row(student_id, day=day) for student_id in student_ids],
            ),
        )
    assert collect_sorted_tuples(estimate_students_from_sketches(lake)) == [
        ("C1", MONDAY, 3, 2, 2),
        ("C1", TUESDAY, 2, 2, 3),
    ]


def test_sketches_are_recomputed_only_for_days_with_new_rows(spark, tmp_path):
    sketches_dir = str(tmp_path / "sketches")
    landing_rows = [make_landing_row("S1"), make_landing_row("S1", day=TUESDAY)]
    approx_students_to_date(
        spark,
        write_tables(tmp_path / "morning", landing_rows=landing_rows),
        sketches_dir,
    )
    landing_rows += [make_landing_row(f"S{i}", day=TUESDAY) for i in range(2, 51)]
    with plans_run(spark) as plans:
        estimates_df = approx_students_to_date(
            spark,
            write_tables(tmp_path / "evening", landing_rows=landing_rows),
            sketches_dir,
        )

    assert collect_sorted_tuples(estimates_df) == [
        ("C1", MONDAY, 1, 1, 1),
        ("C1", TUESDAY, 50, 50, 50),
    ]
    count_scan, sketch_scan = find_file_scans(plans, "landing_rows")
    assert (
        "student_id" not in count_scan
        and f"EqualTo(processing_date,{TUESDAY})" in sketch_scan
    )


def test_approx_completion_quantiles_match_exact_quantiles(spark, source_dir):
    durations_by_course = run_sql(
        "SELECT course_id, list(completion_time_days) FROM fact_enrolment GROUP BY ALL",
        source_dir,
    )
    expected = []
    for course_id, raw_durations in (
        row.values() for row in durations_by_course.to_pylist()
    ):
        durations = sorted(value for value in raw_durations if value is not None)
        quantiles = (
            durations[(len(durations) * percentile - 1) // 100] if durations else None
            for percentile in (50, 90)
        )
        expected.append((course_id, len(durations), *quantiles))

    assert collect_sorted_tuples(
        approx_completion_quantiles(spark, source_dir)
    ) == sorted(expected)
