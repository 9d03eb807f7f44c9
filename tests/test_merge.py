from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.errors import MergeConflictError
from rollbook.operators.frames import create_small_df
from rollbook.operators.merge import (
    MergeMetrics,
    action_counts,
    check_unique_source_keys,
    upsert,
)
from tests.rows import collect_sorted_tuples

SCHEMA = "key int, value string"
ROW = st.tuples(st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, "old", "new"]))
BATCH = st.lists(ROW, max_size=4, unique_by=lambda row: row[0])
few_examples = settings(max_examples=15, deadline=None, derandomize=True, database=None)


def reference_upsert(target, source, null_keys_match):
    source_by_key = {
        key: value for key, value in source if null_keys_match or key is not None
    }
    merged_target = [
        (
            (key, source_by_key[key], "updated")
            if key in source_by_key
            else (key, value, "kept")
        )
        for key, value in target
    ]
    return merged_target + [
        (key, value, "inserted")
        for key, value in source
        if key not in source_by_key or key not in dict(target)
    ]


@few_examples
@given(target=st.lists(ROW, max_size=6), source=BATCH, null_keys_match=st.booleans())
def test_upsert_and_metrics_follow_merge_semantics(
    spark, target, source, null_keys_match
):
    upsert_args = (
        create_small_df(spark, target, SCHEMA),
        create_small_df(spark, source, SCHEMA),
        ["key"],
        null_keys_match,
    )
    expected = reference_upsert(target, source, null_keys_match)

    assert Counter(collect_sorted_tuples(upsert(*upsert_args))) == Counter(expected)
    metrics = MergeMetrics(
        **upsert(*upsert_args).agg(*action_counts()).first().asDict()
    )
    expected_counts = Counter(action for _, _, action in expected)
    assert (metrics.rows_inserted, metrics.rows_updated) == (
        expected_counts["inserted"],
        expected_counts["updated"],
    )
    assert (metrics.rows_untouched, metrics.total_rows) == (
        expected_counts["kept"],
        len(expected),
    )


@pytest.mark.parametrize(("key", "null_keys_match"), [(1, False), (None, True)])
def test_duplicate_source_keys_raise_merge_conflict(spark, key, null_keys_match):
    with pytest.raises(MergeConflictError, match="key"):
        check_unique_source_keys(
            create_small_df(spark, [(key, "new")] * 2, SCHEMA), ["key"], null_keys_match
        )


def test_null_keys_do_not_conflict_by_default(spark):
    df = create_small_df(spark, [(None, "new")] * 2, SCHEMA)
    check_unique_source_keys(df, ["key"])
    assert (
        collect_sorted_tuples(upsert(df, df, ["key"]), "merge_action")
        == [("inserted",)] * 2 + [("kept",)] * 2
    )
