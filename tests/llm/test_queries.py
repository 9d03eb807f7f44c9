"""Shared operator and pipeline tests: edge-case rows, empty tables, column name collisions and query plans."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm import queries, queries_sql
from rollbook.llm.frames import read_table
from rollbook.sources.scratch import job_scratch
from tests.expected import assert_matches_sql, plans_run
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PASSAGE,
    generate_text,
    replace_words,
    write_corpus,
)
from tests.rows import collect_sorted_tuples

BUILT_IN_ONLY = [queries.licence_scan, queries.shard_assignment, queries.source_mix]
QUERIES = [
    *BUILT_IN_ONLY,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.repeated_passages,
    queries.personal_data_spans,
    queries.quality_verdicts,
    queries.quality_scores,
]
STATEMENTS = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL,
    queries.repeated_passages: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.quality_verdicts: queries_sql.QUALITY_RULES_SQL,
}

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "id root digest order version size plan copy shard slot label score kept count _plan0 _ROW0 a.`b".split()


def name_of(query):
    return query.__name__


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write the edge-case rows plus a synthetic invalid UTF-8 row, with conflicting columns in all three tables."""
    base_dir = write_corpus(
        tmp_path_factory.mktemp("plain"),
        EDGE_CASE_ROWS,
        [(1, PASSAGE), (None, None)],
        [(6, 1), (9, 0)],
    )
    output_dir = tmp_path_factory.mktemp("odd")
    for table in ("documents", "benchmark", "labels"):
        df = read_table(spark, base_dir, table)
        if table == "documents":
            df = df.union(
                spark.sql("SELECT 12, repeat(string(X'61FF20C32031'), 30), 'web'")
            )
        df.select(
            "*",
            *(
                F.create_map(F.lit(1), F.lit(2)).alias(name)
                for name in CONFLICTING_COLUMN_NAMES
            ),
        ).write.parquet(str(output_dir / f"{table}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def no_documents_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("none"), [])


@pytest.mark.parametrize("query", STATEMENTS, ids=name_of)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), STATEMENTS[query], medium_dir)


@pytest.mark.parametrize("query", QUERIES, ids=name_of)
def test_query_returns_one_result_per_edge_case_row_with_scalable_plans(
    spark, odd_dir, query
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.iterdir())
    conf_before = spark.conf.getAll
    with job_scratch(spark), plans_run(spark) as plans:
        ids = query(spark, odd_dir).toArrow()["doc_id"].to_pylist()

    assert Counter(ids) == Counter([12, *(doc_id for doc_id, _ in EDGE_CASE_ROWS)])
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    assert query not in BUILT_IN_ONLY or not re.findall(
        "Python|Arrow|ExistingRDD", "".join(plans)
    )
    assert set(checkpoint_dir.iterdir()) == scratch_before
    assert conf_before.items() <= spark.conf.getAll.items()


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run], ids=name_of)
def test_returns_empty_result_for_empty_tables(spark, no_documents_dir, query):
    assert query(spark, no_documents_dir).collect() == []


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES[:-1],
    ids=dict(corpus_pipeline.STAGES[:-1]),
)
def test_stage_preserves_schema_and_values_of_retained_edge_case_rows(
    spark, odd_dir, name, stage
):
    docs_df = read_table(spark, odd_dir, "documents")
    result_df = stage(spark, docs_df, odd_dir)

    def collect_row_hashes(df):
        return set(
            collect_sorted_tuples(
                df.select(F.md5(F.to_json(F.struct("*"))).alias("row"))
            )
        )

    assert result_df.dtypes == docs_df.dtypes
    assert set() < collect_row_hashes(result_df) < collect_row_hashes(docs_df)


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_text(80, 100 + doc_id) for doc_id in range(60)}
    low_quality = {
        100: "too short",
        101: " | ".join(generate_text(80, 7).split()),
        102: f"{generate_text(80, 8)} stupid idiot",
    }
    duplicates = {200: clean[3], 201: replace_words(clean[4], 1, 0)}
    contaminated = {300: f"{generate_text(80, 9)} {replace_words(PASSAGE, 2, 0)}"}
    tables_dir = write_corpus(
        tmp_path,
        list((clean | low_quality | duplicates | contaminated).items()),
        [(1, PASSAGE)],
    )

    docs_df, id_counts_by_stage = read_table(spark, tables_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, tables_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id"))
        )

    *filtered, mixed, sharded = id_counts_by_stage
    assert filtered == [
        Counter(expected.keys())
        for expected in (clean | duplicates | contaminated, clean | contaminated, clean)
    ]
    assert (
        set(mixed) < set(clean) and max(mixed.values()) in (2, 3) and sharded == mixed
    )

    corpus_pipeline.main([tables_dir, str(tmp_path / "out")])
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/manifest"))
    ) == collect_sorted_tuples(docs_df)
    written_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/shards")), "doc_id", "shard", "text"
    )
    assert written_rows == [
        (doc_id, shard, clean[doc_id])
        for doc_id, shard in collect_sorted_tuples(docs_df, "doc_id", "shard")
    ]
