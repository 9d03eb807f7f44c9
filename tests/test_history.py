import math

from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.operators.frames import create_small_df
from rollbook.operators.history import as_of_join, build_change_feed
from rollbook.plans.loads.dimensions import dim_student_history
from tests.rows import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    cleaned,
    collect_sorted_tuples,
    write_tables,
)

KEY_AND_DAY = st.tuples(
    st.sampled_from([1, 2]), st.sampled_from([None, MONDAY, TUESDAY, WEDNESDAY])
)


def test_change_feed_detects_change_to_null_and_ignores_repeated_nan(spark):
    versions = [
        (1, MONDAY, "a", math.nan),
        (1, TUESDAY, "a", math.nan),
        (1, THURSDAY, None, 0.0),
    ]
    versions.append((2, TUESDAY, "a", 0.0))
    change_feed_df = build_change_feed(
        create_small_df(
            spark, versions, "key int, day date, label string, amount double"
        ),
        ["key"],
        "day",
    )
    assert collect_sorted_tuples(change_feed_df) == [
        (1, MONDAY, None, "first", None),
        (1, TUESDAY, MONDAY, "unchanged", ""),
        (1, THURSDAY, TUESDAY, "changed", "label,amount"),
        (2, TUESDAY, None, "first", None),
    ]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    asked=st.lists(KEY_AND_DAY, max_size=8),
    known=st.lists(KEY_AND_DAY, max_size=5, unique=True),
)
def test_as_of_join_matches_effective_version(spark, asked, known):
    def find_effective_version(key, day):
        start_dates = [
            valid_from
            for version_key, valid_from in known
            if version_key == key and day and (valid_from is None or valid_from <= day)
        ]
        return (
            known.index((key, max(filter(None, start_dates), default=None)))
            if start_dates
            else None
        )

    lookups_df = create_small_df(
        spark, [(i, *pair) for i, pair in enumerate(asked)], "row int, key int, at date"
    )
    versions_df = create_small_df(
        spark,
        [(i, *pair) for i, pair in enumerate(known)],
        "version int, key int, since date",
    )
    joined_df = as_of_join(lookups_df, versions_df, ["key"], at="at", since="since")
    assert collect_sorted_tuples(joined_df, "row", "version") == [
        (i, find_effective_version(*pair)) for i, pair in enumerate(asked)
    ]


def test_history_is_identical_for_full_incremental_and_repeated_loads(spark, tmp_path):
    names_by_day = {MONDAY: "Al", TUESDAY: None, WEDNESDAY: None, THURSDAY: "Al"}
    silver_rows = [
        cleaned("S1", f"C{day}", day, name=name) for day, name in names_by_day.items()
    ] + [cleaned("S2", day=THURSDAY)]
    partial_dir, full_dir = (
        write_tables(
            tmp_path / folder, dim_student=[cleaned(name="Al")], silver_data=rows
        )
        for folder, rows in (("early", silver_rows[:2]), ("whole", silver_rows))
    )
    expected = [
        ("S1", 1, "Al", None, TUESDAY, False),
        ("S1", 2, None, TUESDAY, THURSDAY, False),
        ("S1", 3, "Al", THURSDAY, None, True),
        ("S2", 1, None, THURSDAY, None, True),
    ]

    def build_history(tables_dir, output_name, run_date=None):
        history_df = dim_student_history(
            spark, tables_dir, str(tmp_path / output_name), run_date
        )
        return collect_sorted_tuples(
            history_df,
            "student_id",
            "version_no",
            "name",
            "valid_from",
            "valid_to",
            "is_current",
        )

    build_history(partial_dir, "in steps")
    assert (
        build_history(full_dir, "in steps")
        == build_history(full_dir, "at once")
        == build_history(full_dir, "at once")
        == expected
    )
    daily_results = [build_history(full_dir, "daily", day) for day in names_by_day]
    assert [len(rows) for rows in daily_results] == [1, 2, 2, 4] and daily_results[
        -1
    ] == expected
