import math
import random
from collections import Counter, defaultdict

import pytest

from rollbook.llm import mixing
from rollbook.llm.mixing import mix, compute_mix_counts
from rollbook.llm.queries import rotating_weights, source_mix
from rollbook.operators.frames import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.rows import collect_sorted_tuples


def create_source_documents_df(spark, rows):
    return create_small_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(2)


def make_skewed_source_rows():
    """Build rows for skewed sources, including dominant, undersized, near-copy-limit, null and zero-word ones."""
    rng = random.Random(0)
    counts = {"Hot": 1500, "tiny": 5, "tight": 150, "é": 400, None: 400}
    rows = [
        (source, int(rng.lognormvariate(3, 1.2)))
        for source, count in counts.items()
        for _ in range(count)
    ]
    return [
        (doc_id, "w " * word_count, source)
        for doc_id, (source, word_count) in enumerate([*rows, ("blank", 0)])
    ]


def compute_expected_targets(sizes, weights, max_copies=3):
    capped = set()
    while True:
        remaining_size = sum(sizes.values()) - max_copies * sum(
            sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: (
                max_copies * sizes[s]
                if s in capped
                else remaining_size * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_limit := {
                source
                for source in sizes
                if targets[source] > max_copies * sizes[source]
            }
        ):
            return targets
        capped |= over_limit


def assert_balanced(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in docs) for source, docs in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )
    for source, docs in rows_by_source.items():
        assert {(row.source_size, round(row.target, 6)) for row in docs} == {
            (sizes[source], round(targets[source], 6))
        }
        assert sum(row.rate * row.size for row in docs) == pytest.approx(
            targets[source], abs=0.25, rel=1e-6
        )
        assert (
            abs(sum(row.copies * row.size for row in docs) - targets[source])
            <= max(row.size for row in docs) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in docs
        )
        tilts = [math.log(row.rate) / row.size for row in docs if 0 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_generated_sources_meet_targets_with_exponentially_tilted_rates(
    spark, medium_dir
):
    rows = source_mix(spark, medium_dir).collect()
    assert_balanced(rows)
    assert all(row.taken == row.size * row.copies for row in rows)


def test_skewed_sources_meet_targets_regardless_of_partitioning(spark):
    docs_df = create_source_documents_df(spark, make_skewed_source_rows())
    counts_df = compute_mix_counts(docs_df, rotating_weights)
    assert_balanced(counts_df.collect())
    expected_copies = {
        doc_id: copies
        for doc_id, copies in collect_sorted_tuples(counts_df, "doc_id", "copies")
        if copies
    }
    assert (
        Counter(
            row.doc_id
            for row in mix(docs_df.repartition(5), rotating_weights).collect()
        )
        == expected_copies
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs_df = create_source_documents_df(
        spark, [(1, "w", "a"), (2, "w " * 10, "b"), (3, "w " * 89, "c")]
    )
    weight_rows = [("a", 2), ("b", 1), ("b", 1), ("c", 2), ("absent", 5)]
    equal_weights_df = create_small_df(spark, weight_rows, "source string, weight int")
    assert collect_sorted_tuples(
        compute_mix_counts(docs_df, equal_weights_df), "source", "target"
    ) == [("a", 3), ("b", 30), ("c", 67)]
    assert collect_sorted_tuples(
        compute_mix_counts(docs_df, {"a": 1, "b": 0}), "source", "target"
    ) == [("a", 3), ("b", 0), ("c", 0)]


@pytest.mark.parametrize("weight", [-1.0, math.inf, math.nan])
def test_rejects_negative_or_non_finite_weights(spark, weight):
    with pytest.raises(ValueError, match="weights"):
        compute_mix_counts(
            create_source_documents_df(spark, [(1, "w", "a")]), {"a": weight}
        )


@pytest.mark.parametrize(("share", "max_copies"), [(0.001, 3), (0.5, 1), (2.999, 3)])
def test_extreme_shares_converge(spark, share, max_copies):
    hot_source_df = create_source_documents_df(
        spark, [row for row in make_skewed_source_rows() if row[2] == "Hot"]
    )
    rows = compute_mix_counts(hot_source_df, {"Hot": 1}, share, max_copies).collect()
    assert sum(row.rate * row.size for row in rows) == pytest.approx(
        share * rows[0].source_size, abs=0.25
    )
    assert max(row.copies for row in rows) <= max_copies


def test_counts_all_edge_case_rows_and_gives_unweighted_source_zero_copies(spark):
    rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS] + [
        (99, "left out", "unlisted")
    ]
    counts_df = compute_mix_counts(
        create_source_documents_df(spark, rows), {None: 1.0}, share=9.0
    )
    sizes = [
        (doc_id, len(brute_force.split_words(text)), source)
        for doc_id, text, source in rows
    ]
    expected = [
        (doc_id, size, 3 if size and not source else 0)
        for doc_id, size, source in sizes
    ]
    assert Counter(
        collect_sorted_tuples(counts_df, "doc_id", "size", "copies")
    ) == Counter(expected)


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(
    spark, monkeypatch, set_conf
):
    host_rows = [
        (10_000 + i, "w " * (1 + i % 17), f"host-{i % 200}") for i in range(1000)
    ]
    docs_df = create_source_documents_df(spark, make_skewed_source_rows() + host_rows)
    broadcast_result = collect_sorted_tuples(mix(docs_df, rotating_weights), "doc_id")

    monkeypatch.setattr(mixing, "MAX_BROADCAST_PLANS", 4)
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    counts = compute_mix_counts(docs_df, rotating_weights).collect()
    assert_balanced(counts)
    assert (
        sorted((row.doc_id,) for row in counts for _ in range(row.copies))
        == broadcast_result
    )
