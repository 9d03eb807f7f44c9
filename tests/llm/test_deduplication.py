"""Test document, line and substring deduplication against the brute-force reference implementations."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import similarity as similarity_module
from rollbook.llm.components import EDGE_SCHEMA, connected_components
from rollbook.llm.line_dedup import LINE_SIMILARITY, dedupe_lines
from rollbook.llm.near_dedup import (
    DOCUMENT_SIMILARITY,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from rollbook.llm.ragged import Ragged
from rollbook.llm.repeats import PartitionConfig, remove_duplicate_substrings
from rollbook.llm.shared_keys import find_shared_keys
from rollbook.llm.steps import IntermediateStore
from rollbook.operators.frames import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PASSAGE,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
    replace_words,
)
from tests.rows import collect_sorted_tuples


def assign_shuffled_ids(texts):
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))


def make_near_duplicate_docs():
    """Build variants above and below the threshold, a chain of successive edits, and texts sharing only a passage."""
    base_text = generate_text(150, 10)
    edit_chain = [generate_text(120, 11)]
    for step in range(40):
        edit_chain.append(replace_words(edit_chain[-1], 3, step))
    variants = [replace_words(base_text, seed % 8, seed) for seed in range(150)]
    return assign_shuffled_ids(
        variants
        + edit_chain
        + [
            f"{generate_text(8 + seed % 30, seed)} {PASSAGE}"
            for seed in range(100, 220)
        ]
    )


def make_near_threshold_docs():
    """Build short texts from a small vocabulary, so many pairs fall just above or below the similarity threshold."""
    rng = random.Random(5)
    words = generate_text(60, 12).split()
    excerpts = [words[rng.randrange(8) : -rng.randrange(1, 8)] for _ in range(400)]
    edited = [
        [
            rng.choice(["", "x", f"{word} y"]) if rng.random() < 0.06 else word
            for word in excerpt
        ]
        for excerpt in excerpts
    ]
    return assign_shuffled_ids(
        [" ".join(text) for text in edited]
        + [f"{PASSAGE} {generate_text(9 + n % 6, n)}" for n in range(20, 150)]
    )


SMALL_BLOCK_CONFIG = replace(DOCUMENT_SIMILARITY, block_weight=20_000)


@pytest.mark.parametrize(
    ("rows", "similarity"),
    [
        (EDGE_CASE_ROWS, DOCUMENT_SIMILARITY),
        (make_near_duplicate_docs(), DOCUMENT_SIMILARITY),
        (
            make_near_duplicate_docs(),
            replace(SMALL_BLOCK_CONFIG, tiles_per_bucket=10**6),
        ),
        (make_near_threshold_docs(), replace(SMALL_BLOCK_CONFIG, tiles_per_bucket=0)),
    ],
    ids=[
        "odd rows",
        "families",
        "families in tiny blocks",
        "crowds sorted by rare shingles",
    ],
)
def test_clusters_match_brute_force(spark, rows, similarity):
    clusters_df = cluster_near_duplicates(create_documents_df(spark, rows), similarity)
    assert Counter(collect_sorted_tuples(clusters_df)) == Counter(
        brute_force.near_duplicate_classes(rows)
    )


def test_templated_pages_just_below_threshold_avoid_pairwise_block_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = similarity_module._verify
    monkeypatch.setattr(
        similarity_module,
        "_verify",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    pages = [
        f"{PASSAGE} {' '.join([f'page{page_id}'] * 5)} {generate_text(6, page_id)}"
        for page_id in range(1000)
    ]
    assert cluster_near_duplicates(
        create_numbered_documents_df(spark, pages), SMALL_BLOCK_CONFIG
    ).where("kept").count() == len(pages)
    assert sum(candidate_counts) < 3 * len(pages)


def test_75_percent_threshold_is_inclusive_and_only_ascii_case_is_ignored(spark):
    texts = [
        "a b c d e f g h",
        "A  b c d\ne f g",
        "p q r s t u v",
        "p q r s t u",
        "é",
        "É",
    ]
    clusters_df = cluster_near_duplicates(create_numbered_documents_df(spark, texts))
    assert collect_sorted_tuples(clusters_df, "component_id") == [
        (0,),
        (0,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_ids(spark):
    rows = [
        (5, PASSAGE, "b"),
        (5, PASSAGE, "a"),
        (5, PASSAGE.upper()[:1] + PASSAGE[1:], "a"),
        (None, PASSAGE, "a"),
    ]
    rows += [
        (9, replace_words(PASSAGE, 1, 0), "a"),
        (None, "alone", "a"),
        (1, None, "a"),
        (2, None, "a"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_small_df(spark, rows, "doc_id long, text string, source string")
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "source") == [
        (1, "a"),
        (2, "a"),
        (5, "a"),
        (None, "a"),
    ]


def make_docs_with_similar_lines():
    rng = random.Random(1)
    base_lines = [
        generate_text(rng.choice([1, 4, 12, 40]), seed) for seed in range(40)
    ] + ["", "  "]
    lines = [
        rng.choice([line, line.upper(), f" {line}\r", replace_words(line, 1, n)])
        for n in range(8)
        for line in base_lines
    ]
    return assign_shuffled_ids(
        ["\n".join(rng.sample(lines, rng.randint(1, 9))) for _ in range(80)]
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, make_docs_with_similar_lines()],
    ids=["odd rows", "similar lines"],
)
def test_line_deduplication_matches_brute_force(spark, rows):
    assert Counter(
        collect_sorted_tuples(dedupe_lines(create_documents_df(spark, rows)))
    ) == Counter(brute_force.dedupe_lines(rows))


def test_line_deduplication_has_high_recall_at_threshold(spark):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=54)) for _ in range(2000)
    ]
    assert LINE_SIMILARITY.percent == 100 * (44 - 4) / (54 - 4)
    result_df = dedupe_lines(
        create_numbered_documents_df(spark, [f"{line}\n{line[:44]}" for line in lines])
    )
    assert (
        0.985 * len(lines) <= result_df.agg(F.sum("n_removed")).first()[0] <= len(lines)
    )


def make_docs_with_overlapping_passages():
    rng = random.Random(3)
    base_text = generate_text(400, 20)
    excerpts = [
        [
            base_text[start : start + rng.randint(30, 200)]
            for start in rng.sample(range(2500), 3)
        ]
        for _ in range(60)
    ]
    periodic_texts = ["ab" * 200, "ba" * 24, "ba" * 25, "é" * 99, "aab" * 70]
    return assign_shuffled_ids(
        [
            generate_text(seed % 4, seed).join(parts)
            for seed, parts in enumerate(excerpts)
        ]
        + periodic_texts * 2
    )


@pytest.mark.parametrize(
    ("rows", "window", "sizing"),
    [
        (EDGE_CASE_ROWS, 50, PartitionConfig()),
        (make_docs_with_overlapping_passages(), 50, PartitionConfig()),
        (
            make_docs_with_overlapping_passages(),
            50,
            PartitionConfig(
                pieces_per_group=100, shards_per_group=3, texts_per_anchor=4
            ),
        ),
        (
            make_docs_with_overlapping_passages(),
            17,
            PartitionConfig(pieces_per_group=100),
        ),
    ],
    ids=["odd rows", "passages", "frequent anchors", "short window"],
)
def test_substring_deduplication_matches_brute_force(spark, rows, window, sizing):
    result = remove_duplicate_substrings(
        create_documents_df(spark, rows), window, sizing
    ).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in result
    ]
    assert Counter(actual) == Counter(brute_force.remove_repeats(rows, window))


def test_merges_connected_components_across_partitions(spark):
    nodes = random.Random(4).sample(range(10_000), 400)
    edges = list(zip(nodes[:150], nodes[1:151])) + [
        (nodes[200], node) for node in nodes[201:]
    ]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    with IntermediateStore(spark, "test") as store:
        roots = dict(connected_components(edges_df, store, links_per_task=60).collect())
    expected_components = brute_force.components(nodes, edges)
    assert roots == {
        node: min(component)
        for node, component in expected_components.items()
        if node != min(component)
    }


def test_finds_all_rows_with_hot_key_without_partition_skew(spark, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    texts_df = spark.range(0, 9000, 1, 3).withColumn("text", F.lit("any"))

    def assign_constant_key(batch):
        return Ragged(np.full(len(batch), 2, np.uint64), np.arange(len(batch) + 1))

    shared_keys_df = find_shared_keys(texts_df, assign_constant_key, 9000)
    partition_sizes = [
        row_count
        for _, row_count in shared_keys_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 3000
