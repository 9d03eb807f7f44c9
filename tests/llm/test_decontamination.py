import random

import pytest

from rollbook.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from rollbook.llm.queries import benchmark_leaks
from tests.expected import run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PASSAGE,
    create_documents_df,
    items,
    create_numbered_documents_df,
    generate_text,
)
from tests.rows import collect_sorted_tuples


def apply_random_edits(text, num_edits, rng):
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", "q" + text[position]])
            + text[position + 1 :]
        )
    return text


def collect_leaks(df):
    return {(doc_id, *leak) for doc_id, _, leaks in df.collect() for leak in leaks}


def test_reports_exact_edit_distance_and_meets_target_recall_at_max_edit_rate(spark):
    rng, config = random.Random(0), LeakSearchConfig()
    benchmark = [generate_text(rng.choice([4, 8, 15, 30]), seed) for seed in range(100)]
    leaked_item_ids = [
        item_id
        for item_id, item in enumerate(benchmark)
        if len(item) >= config.min_item_chars
    ] * 5
    copies = [
        apply_random_edits(
            benchmark[item_id], int(config.edit_rate * len(benchmark[item_id])), rng
        )
        for item_id in leaked_item_ids
    ]
    texts = [
        " ".join(f"{generate_text(3, seed)} {copy} {generate_text(2, seed)}".split())
        for seed, copy in enumerate(copies, 1000)
    ]

    actual = collect_leaks(
        find_leaks(
            create_numbered_documents_df(spark, texts),
            items(spark, enumerate(benchmark)),
        )
    )

    expected = {
        (i, item_id, brute_force.min_edit_distance(benchmark[item_id], texts[i]))
        for i, item_id in enumerate(leaked_item_ids)
    }
    assert actual <= expected
    assert len(actual) >= (config.recall - 0.02) * len(expected)


@pytest.mark.parametrize("length", [20, 35, 36, 71, 72, 300])
def test_finds_exact_match_at_every_offset(spark, length):
    item = PASSAGE.replace(" ", "")[:length]
    texts = ["-" * offset + item + "-" * (offset % 2) for offset in range(17)]
    actual = collect_leaks(
        find_leaks(
            create_numbered_documents_df(spark, texts),
            items(spark, [(7, item)]),
            LeakSearchConfig(recall=0.0),
        )
    )
    assert actual == {(offset, 7, 0) for offset in range(17)}


def test_ignores_case_and_whitespace_and_rejects_partial_matches(spark):
    texts = [
        PASSAGE.upper().replace(" ", " \n\t"),
        PASSAGE[: len(PASSAGE) // 2],
        PASSAGE[len(PASSAGE) // 2 :],
    ]
    assert collect_leaks(
        find_leaks(
            create_numbered_documents_df(spark, texts), items(spark, [(1, PASSAGE)])
        )
    ) == {(0, 1, 0)}


def test_filters_edge_case_rows_by_text_with_multi_block_benchmark(spark):
    benchmark_df = items(
        spark,
        [
            (1, PASSAGE),
            (1, PASSAGE),
            (None, generate_text(30, 3)),
            (2, None),
            (3, ""),
            (4, "one"),
        ],
    )
    clean_df = drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS),
        benchmark_df,
        LeakSearchConfig(block_chars=250),
    )
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if PASSAGE not in (row[1] or "") and row[1] != generate_text(30, 3)
    ]
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        create_documents_df(spark, expected)
    )


def test_finds_periodic_item_in_long_periodic_text(spark):
    assert collect_leaks(
        find_leaks(
            create_numbered_documents_df(spark, ["ha " * 40_000]),
            items(spark, [(1, "ha " * 100)]),
        )
    ) == {(0, 1, 0)}


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_sorted_tuples(
        find_leaks(
            create_numbered_documents_df(spark, [PASSAGE, None]), items(spark, [])
        )
    ) == [(0, False, []), (1, False, [])]


def test_flags_exactly_the_generated_documents_containing_a_benchmark_item(
    spark, medium_dir
):
    contaminated_sql = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(lower(d.text), lower(b.text))"
    flagged = collect_sorted_tuples(
        benchmark_leaks(spark, medium_dir).where("contaminated"), "doc_id"
    )
    assert (
        [doc_id for (doc_id,) in flagged]
        == sorted(run_sql(contaminated_sql, medium_dir)["doc_id"].to_pylist())
        != []
    )
