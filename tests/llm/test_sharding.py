import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rollbook.llm.frames import read_table
from rollbook.llm.sharding import assign_shards, load_slot_map, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PASSAGE,
    create_documents_df,
    create_numbered_documents_df,
    generate_text,
)
from tests.rows import collect_sorted_tuples


@pytest.fixture
def maps(tmp_path):
    return str(tmp_path / "maps")


@pytest.fixture
def corpus(spark, medium_dir):
    return read_table(spark, medium_dir, "documents")


def assert_shards_balanced_and_contiguous(rows, num_shards, spread=0.02):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    sizes = [
        sum(row.size for row in rows_by_shard[shard]) for shard in range(num_shards)
    ]
    assert (
        len(rows_by_shard) == num_shards
        and max(sizes) - min(sizes) <= spread * sum(sizes) / num_shards
    )
    assert all(
        sorted(row.position for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )


def test_shards_are_balanced_and_colocate_identical_texts(spark, corpus, maps):
    rows = assign_shards(corpus, 16, maps).collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    assert (
        len({(row.text_crc32, row.shard) for row in rows})
        == len({row.text_crc32 for row in rows})
        < len(rows)
    )


def test_assignment_is_deterministic_and_reuses_slot_map_version(
    spark, corpus, maps, tmp_path
):
    baseline = collect_sorted_tuples(assign_shards(corpus, 16, maps))
    assert collect_sorted_tuples(assign_shards(corpus, 16, maps)) == baseline
    assert (
        collect_sorted_tuples(
            assign_shards(corpus.repartition(5), 16, str(tmp_path / "other"))
        )
        == baseline
    )
    assert load_slot_map(spark, maps).version == 1


@pytest.mark.parametrize("shards", [17, 15])
def test_resharding_keeps_data_movement_near_minimum(spark, corpus, maps, shards):
    before = {row.doc_id: row for row in assign_shards(corpus, 16, maps).collect()}
    after = assign_shards(corpus, shards, maps).collect()

    assert_shards_balanced_and_contiguous(after, shards)
    assert all(row.virtual_slot == before[row.doc_id].virtual_slot for row in after)
    moved_bytes = sum(
        row.size for row in after if row.shard != before[row.doc_id].shard
    )
    assert moved_bytes < 1.5 / 16 * sum(row.size for row in after)
    assert [load_slot_map(spark, maps, version).shards for version in (1, 2)] == [
        16,
        shards,
    ]


def test_heavily_duplicated_text_is_spread_across_shards(spark, maps):
    texts = [PASSAGE if i % 3 == 0 else generate_text(60, 100 + i) for i in range(3000)]
    assert_shards_balanced_and_contiguous(
        assign_shards(create_numbered_documents_df(spark, texts), 16, maps).collect(),
        16,
    )
    assert len(load_slot_map(spark, maps).spread_slots) == 1


def test_edge_case_rows_are_assigned_and_round_trip_through_shard_files(
    spark, maps, tmp_path
):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    assignments = assign_shards(docs_df, 2, maps).collect()
    write_shards(docs_df, load_slot_map(spark, maps), str(tmp_path / "shards"))

    assert_shards_balanced_and_contiguous(assignments, 2, spread=0.5)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(
        EDGE_CASE_ROWS
    )
    encoded_rows = [
        (row.doc_id, (row.text or "").encode(), row.shard) for row in written_rows
    ]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), shard)
        for doc_id, data, shard in encoded_rows
    ]
    assert Counter(
        (row.doc_id, row.size, row.text_crc32, row.shard) for row in assignments
    ) == Counter(expected)


def test_position_matches_row_index_in_shard_files(
    spark, corpus, maps, tmp_path, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assignments = collect_sorted_tuples(
        assign_shards(corpus, 3, maps), "shard", "position", "doc_id"
    )
    write_shards(corpus, load_slot_map(spark, maps), str(tmp_path / "shards"))

    written_rows = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert len(files) > 1
        ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        written_rows += [
            (shard, position, doc_id) for position, doc_id in enumerate(ids)
        ]
    assert written_rows == assignments


def test_rejects_more_shards_than_slots(spark, corpus, maps):
    with pytest.raises(ValueError, match="slots"):
        assign_shards(corpus, 9, maps, slots=8)
