import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.errors import MergeConflictError, NotNullViolation
from rollbook.operators.frames import create_small_df
from rollbook.sources import parquet_folders
from rollbook.sources.files import Location
from rollbook.sources.lakehouse import POINTER_FILE, Lakehouse
from rollbook.sources.parquet_folders import BUCKETS_SETTING
from rollbook.table_spec import TableSpec
from tests.rows import collect_sorted_tuples

ROOMS = TableSpec(
    "rooms",
    StructType()
    .add("room", "integer")
    .add("use", "string", nullable=False)
    .add("seats", "long", nullable=False),
    key=("room",),
    bucketed=True,
)
INITIAL_ROWS = [(1, "lab", 10), (2, "gym", 20), (3, "hall", 30)]


@pytest.fixture
def rooms(spark):
    return lambda *rows: create_small_df(spark, rows, "room int, use string, seats int")


@pytest.fixture
def filled(lake, rooms):
    lake.replace(ROOMS, rooms(*INITIAL_ROWS))
    return lake


def read_after_reopen(lake):
    return collect_sorted_tuples(Lakehouse(lake.spark, lake.root).read(ROOMS))


def get_input_folders(lake):
    return {path.rpartition("/")[0] for path in lake.read(ROOMS).inputFiles()}


def test_upsert_writes_full_table_as_plain_parquet(spark, filled, rooms):
    metrics = filled.upsert(ROOMS, rooms((2, "art", 25), (4, "new", 5)))

    written_df = spark.read.parquet(filled.folder(ROOMS).path)
    assert (
        collect_sorted_tuples(written_df)
        == read_after_reopen(filled)
        == [(1, "lab", 10), (2, "art", 25), (3, "hall", 30), (4, "new", 5)]
    )
    assert (
        metrics.rows_inserted,
        metrics.rows_updated,
        metrics.rows_affected,
        metrics.total_rows,
    ) == (1, 1, 2, 4)


def test_upsert_applies_configured_bucket_count_with_one_file_per_bucket(
    filled, rooms, set_conf
):
    new_rows = [(10 + i, "new", i) for i in range(30)]
    for num_buckets in (2, 3, 3):
        set_conf({BUCKETS_SETTING: str(num_buckets)})
        filled.upsert(ROOMS, rooms(*new_rows))
        assert (
            len(filled.read(ROOMS).inputFiles())
            == filled.folder(ROOMS).buckets
            == num_buckets
        )
    assert read_after_reopen(filled) == INITIAL_ROWS + new_rows


def test_bucket_count_doubles_when_buckets_exceed_target_size(
    spark, filled, rooms, set_conf, monkeypatch
):
    set_conf({BUCKETS_SETTING: ""})
    filled.upsert(ROOMS, rooms((4, "new", 5)))
    assert filled.folder(ROOMS).buckets == 2

    monkeypatch.setattr(
        parquet_folders,
        "_BYTES_PER_BUCKET",
        0.4 * Location(spark, filled.folder(ROOMS).path).size(),
    )
    filled.upsert(ROOMS, rooms((4, "art", 6)))
    assert filled.folder(ROOMS).buckets == 4
    assert read_after_reopen(filled) == [*INITIAL_ROWS, (4, "art", 6)]


@pytest.mark.parametrize("recorded", [True, False])
def test_table_is_rebucketed_when_bucket_columns_change(
    spark, lake, rooms, tmp_path, recorded
):
    composite_key_spec = replace(ROOMS, key=("room", "use"))
    lake.replace(composite_key_spec, rooms(*((room, "lab", 1) for room in range(20))))
    if not recorded:
        pointer_path = tmp_path / "tables" / POINTER_FILE
        metadata = json.loads(pointer_path.read_text())
        del metadata["tables"][ROOMS.name]["bucket_key"]
        pointer_path.write_text(json.dumps(metadata))

    updated_rows = [(room, "lab", 2) for room in range(20)]
    Lakehouse(spark, lake.root).upsert(
        replace(composite_key_spec, bucketed_on=("room",)), rooms(*updated_rows)
    )
    assert read_after_reopen(lake) == updated_rows


def test_failed_upsert_restores_session_config(spark, filled, rooms):
    with pytest.raises(MergeConflictError):
        filled.upsert(ROOMS, rooms((1, "art", 1), (1, "gym", 2)))
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_upsert_updates_all_target_rows_with_duplicate_key(lake, rooms):
    lake.replace(ROOMS, rooms(*INITIAL_ROWS, (1, "old", 0), (None, "attic", 1)))
    lake.upsert(ROOMS, rooms((1, "art", 5), (None, "attic", 1)))
    assert read_after_reopen(lake) == [
        (1, "art", 5),
        (1, "art", 5),
        *INITIAL_ROWS[1:],
        (None, "attic", 1),
        (None, "attic", 1),
    ]


@pytest.mark.parametrize("change", [Lakehouse.upsert, Lakehouse.replace])
def test_not_null_violation_reports_null_counts_per_column(filled, rooms, change):
    with pytest.raises(NotNullViolation) as exc_info:
        change(filled, ROOMS, rooms((1, None, None), (2, None, 5)))
    assert exc_info.value.null_rows == {"use": 2, "seats": 1}
    assert read_after_reopen(filled) == INITIAL_ROWS


def test_upsert_rejects_conflicting_source_rows(filled, rooms):
    with pytest.raises(MergeConflictError):
        filled.upsert(ROOMS, rooms((1, "art", 1), (1, "gym", 2)))
    assert read_after_reopen(filled) == INITIAL_ROWS


@pytest.mark.parametrize("change", [Lakehouse.upsert, Lakehouse.replace])
def test_failed_write_leaves_table_readable(filled, change):
    failing_expr = F.when(
        F.col("room") == 3, F.raise_error("made-up failure")
    ).otherwise("art")
    with pytest.raises(Exception, match="made-up failure"):
        change(filled, ROOMS, filled.read(ROOMS).withColumn("use", failing_expr))
    assert read_after_reopen(filled) == INITIAL_ROWS


def test_staged_rows_are_visible_only_to_readers_opened_after_publish(filled, rooms):
    staged = filled.stage_replace(ROOMS, rooms((9, "new", 9)))
    pre_publish_reader = Lakehouse(filled.spark, filled.root)
    filled.publish(staged)
    assert collect_sorted_tuples(pre_publish_reader.read(ROOMS)) == INITIAL_ROWS
    assert read_after_reopen(filled) == [(9, "new", 9)]


def test_registered_table_reflects_publishes_but_not_failed_writes(
    spark, filled, rooms
):
    spark.sql("CREATE NAMESPACE other_school")
    rooms((9, "new", 9)).write.saveAsTable("other_school.rooms")
    for _ in range(2):
        filled.name_tables([ROOMS], "school")

    Lakehouse(spark, filled.root).upsert(ROOMS, rooms((4, "new", 4)))
    with pytest.raises(NotNullViolation):
        Lakehouse(spark, filled.root).replace(ROOMS, rooms((5, None, 5)))
    Lakehouse.for_job(spark, filled.root).upsert(ROOMS, rooms((6, "trial", 6)))

    assert collect_sorted_tuples(spark.sql("SELECT * FROM school.rooms")) == [
        *INITIAL_ROWS,
        (4, "new", 4),
    ]
    assert collect_sorted_tuples(spark.sql("SELECT * FROM other_school.rooms")) == [
        (9, "new", 9)
    ]


def test_supports_hadoop_only_file_systems(spark, tmp_path, rooms):
    spark.conf.set("fs.viewfs.mounttable.school.link./tables", tmp_path.as_uri())
    lake = Lakehouse(spark, "viewfs://school/tables/rooms")
    lake.replace(ROOMS, rooms(*INITIAL_ROWS))
    lake.upsert(ROOMS, rooms((4, "new", 4)))
    assert read_after_reopen(lake) == [*INITIAL_ROWS, (4, "new", 4)]


def test_only_missing_tables_are_created(filled, tmp_path):
    annex_spec = TableSpec("annex", ROOMS.schema)
    with pytest.raises(LookupError, match="annex"):
        filled.read(annex_spec)

    filled.create_missing([ROOMS, annex_spec])

    assert read_after_reopen(filled) == INITIAL_ROWS
    written_df = filled.spark.read.parquet(*filled.read(annex_spec).inputFiles())
    assert (written_df.dtypes, written_df.count()) == (
        [("room", "int"), ("use", "string"), ("seats", "bigint")],
        0,
    )


def test_corrupt_table_raises_instead_of_being_treated_as_empty(spark, tmp_path, rooms):
    (tmp_path / "rooms.parquet").write_text("made-up damage, not Parquet")
    lake = Lakehouse(spark, str(tmp_path))
    lake.create_missing([ROOMS])
    with pytest.raises(Exception, match="rooms.parquet"):
        lake.upsert(ROOMS, rooms(*INITIAL_ROWS))


def test_job_leaves_inputs_unchanged_and_writes_self_contained_output(
    spark, tmp_path, rooms
):
    input_dir = tmp_path / "inputs"
    rooms(*INITIAL_ROWS).write.parquet(str(input_dir / "rooms"))
    files_before = sorted(input_dir.rglob("*"))

    output_lake = Lakehouse.for_job(spark, str(input_dir))
    output_lake.upsert(ROOMS, rooms((1, "art", 1)))

    assert read_after_reopen(output_lake) == [(1, "art", 1), *INITIAL_ROWS[1:]]
    assert sorted(input_dir.rglob("*")) == files_before
    (folder,) = get_input_folders(output_lake)
    assert Path(folder.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_copied_lakehouse_reads_its_own_data_files(spark, filled, tmp_path):
    copied_lake = Lakehouse(
        spark, str(shutil.copytree(tmp_path / "tables", tmp_path / "copy"))
    )
    assert read_after_reopen(copied_lake) == INITIAL_ROWS and not get_input_folders(
        copied_lake
    ) & get_input_folders(filled)
