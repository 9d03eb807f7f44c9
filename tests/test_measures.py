"""Tests for measures, slices and breakdowns on a synthetic star schema of library loans."""

import pytest

from rollbook.operators.breakdown import (
    drilldown,
    get_top_k_children,
    find_lowest_split,
    find_lowest_split_path,
)
from rollbook.operators.frames import create_small_df
from rollbook.operators.measures import (
    Count,
    DistinctCount,
    Mean,
    Slice,
    Sum,
    get_slicer_values,
    evaluate_measures,
    summarise,
)
from rollbook.operators.star import StarSchema
from tests.expected import get_physical_plan
from tests.rows import collect_sorted_tuples

READERS = DistinctCount("readers", "reader")
BOOKS = DistinctCount("books", "book")
LOANS = Count("loans")
RETURNED = Count("returned", "days")
MEAN_DAYS = Mean("mean_days", "days")
TOTAL_DAYS = Sum("total_days", "days")


@pytest.fixture
def star(spark):
    loans = [
        (1, "a", "desk", 10),
        (1, "b", "web", 20),
        (1, "c", "web", 60),
        (2, "a", "web", 2),
        (3, "a", "desk", None),
    ]
    orphaned_loan = (4, "b", None, 8)
    readers = [(1, "north", 30), (2, "south", 30), (3, "east", 40), (9, "west", 50)]
    return StarSchema(
        create_small_df(
            spark,
            [*loans, orphaned_loan],
            "reader int, book string, channel string, days int",
        ),
        grain=["reader", "book"],
        dimensions={
            "reader": create_small_df(
                spark, readers, "reader int, district string, age int"
            ),
            "book": create_small_df(
                spark,
                [("a", "novel"), ("b", "novel"), ("c", "atlas")],
                "book string, genre string",
            ),
        },
    )


def test_totals_count_fact_keys_and_means_ignore_nulls(star):
    measures = [READERS, BOOKS, LOANS, RETURNED, TOTAL_DAYS, MEAN_DAYS]
    assert collect_sorted_tuples(summarise(star, measures)) == [(4, 3, 6, 5, 100, 20.0)]


def test_joins_only_referenced_dimensions(star):
    join_counts = [
        get_physical_plan(summarise(star, [LOANS], group_by)).count("Join")
        for group_by in (["channel"], ["age"], ["age", "genre"])
    ]
    assert join_counts == [0, 1, 2]


def test_grouping_by_both_dimensions_keeps_unmatched_facts(star):
    result_df = evaluate_measures(
        star, [READERS, BOOKS, TOTAL_DAYS], [Slice("both", ["age", "genre"])]
    ).drop("slice_name")
    expected = [
        (30, "atlas", 1, 1, 60),
        (30, "novel", 2, 2, 32),
        (40, "novel", 1, 1, None),
        (None, "novel", 1, 1, 8),
    ]
    assert collect_sorted_tuples(result_df) == expected


def test_filters_exclude_nulls_and_empty_slice_still_returns_a_row(star):
    known_channel_novels = {"channel": ["desk", "web"], "genre": ["novel"]}
    slices = [
        Slice("known", where=known_channel_novels),
        Slice("none", where={"age": [50]}),
    ]
    assert collect_sorted_tuples(
        evaluate_measures(star, [READERS, LOANS, TOTAL_DAYS], slices)
    ) == [("known", 3, 4, 32), ("none", 0, 0, None)]


def test_slicer_is_cross_filtered_but_ignores_its_own_selection(star):
    availability = collect_sorted_tuples(
        get_slicer_values(star, ["channel", "genre"], {"genre": ["atlas"]}),
        "slicer_value",
        "is_available",
    )
    assert dict(availability) == {
        "desk": False,
        "web": True,
        None: False,
        "atlas": True,
        "novel": True,
    }


def test_drilldown_averages_facts_instead_of_child_nodes(star):
    nodes = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            drilldown(star, [MEAN_DAYS], ["age", "district"])
        )
    }
    assert (nodes[2, 30, "north"], nodes[2, 30, "south"], nodes[1, 30, None]) == (
        30.0,
        2.0,
        23.0,
    )
    assert [nodes[level, None, None] for level in range(3)] == [20.0, 8.0, 8.0]


def test_top_k_children_returns_highest_child_per_parent(star):
    levels = ["age", "district"]
    top_children_df = get_top_k_children(
        drilldown(star, [MEAN_DAYS], levels), levels, MEAN_DAYS.name, k=1
    )
    assert collect_sorted_tuples(top_children_df, "tree_level", *levels) == [
        (1, 30, None),
        (2, 30, "north"),
        (2, 40, "east"),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    ("node", "expected"),
    [
        ({"age": [30]}, [("district", "south", 2.0, 1)]),
        ({"book": ["c"]}, [("channel", "web", 60.0, 1)]),
    ],
    ids=["lowest mean", "tie"],
)
def test_finds_lowest_split_under_node(star, node, expected):
    assert (
        collect_sorted_tuples(
            find_lowest_split(star, MEAN_DAYS, RETURNED, node, ["district", "channel"])
        )
        == expected
    )


def test_node_with_only_null_values_has_no_split(star):
    assert find_lowest_split(
        star, MEAN_DAYS, RETURNED, {"age": [40]}, ["district"]
    ).isEmpty()


def test_split_path_stops_when_no_group_meets_min_size(star):
    path_df = find_lowest_split_path(
        star, MEAN_DAYS, RETURNED, ["district", "channel", "genre"], min_size=2
    )
    assert collect_sorted_tuples(path_df) == [
        (1, "genre", "novel", 4, 10.0),
        (2, "channel", "web", 2, 11.0),
    ]
