import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.operators.dedupe import (
    count_row_occurrences,
    dedupe_by_key,
    flag_survivors,
)
from rollbook.operators.frames import create_small_df
from tests.by_hand import value_sort_key
from tests.rows import collect_sorted_tuples

SCHEMA = "key string, label string, amount double"
ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "A"]),
        st.sampled_from([None, "", "x"]),
        st.sampled_from([None, math.nan, 1.0, 2.0]),
    ),
    max_size=12,
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(rows=ROWS, partitions=st.integers(1, 5))
def test_dedupe_keeps_first_sorted_row_regardless_of_partitioning(
    spark, rows, partitions
):
    rows_desc = sorted(
        rows, key=lambda row: [value_sort_key(value) for value in row], reverse=True
    )
    expected = repr(list(reversed({row[0]: row for row in rows_desc}.values())))
    source_df = create_small_df(spark, rows, SCHEMA).repartition(partitions)

    assert repr(collect_sorted_tuples(dedupe_by_key(source_df, ["key"]))) == expected
    flagged_rows = collect_sorted_tuples(flag_survivors(source_df, ["key"]))
    assert repr([row[:3] for row in flagged_rows if row[3]]) == expected
    assert repr([row[:3] for row in flagged_rows]) == repr(rows_desc[::-1])


def test_preferred_ordering_takes_precedence_over_column_order(spark):
    source_df = create_small_df(
        spark, [("a", "x", 1.0), ("a", "z", 2.0), ("a", "y", 2.0)], SCHEMA
    )
    assert collect_sorted_tuples(
        dedupe_by_key(source_df, ["key"], prefer=[F.desc("amount")])
    ) == [("a", "y", 2.0)]


def test_dedupe_handles_rows_with_only_key_columns(spark):
    assert collect_sorted_tuples(
        dedupe_by_key(create_small_df(spark, [("a",), ("a",)], "key string"), ["key"])
    ) == [("a",)]


def test_null_nan_and_zero_are_counted_separately(spark):
    amounts = [None, None, math.nan, math.nan, math.nan, 0.0]
    counts_df = count_row_occurrences(
        create_small_df(spark, [("a", None, amount) for amount in amounts], SCHEMA)
    )
    assert (
        repr(collect_sorted_tuples(counts_df, "amount", "copies"))
        == "[(0.0, 1), (nan, 3), (None, 2)]"
    )
