"""Parquet table snapshots updated with the write-audit-publish pattern.

Plain Parquet has no ``MERGE``, and overwriting a folder loses the table if the job fails. Each change is therefore
*staged* first: Spark writes a full snapshot of the table to a new folder. It is *published* by replacing a small
pointer file that records the current folder of every table and the progress of each load::

    <root>/_current.json
    <root>/data/<table>/<time and random id>/part-*.parquet

Each snapshot folder holds the complete table and can be read by any Parquet reader.
"""

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from rollbook.operators.frames import create_small_df
from rollbook.operators.merge import (
    MergeMetrics,
    action_counts,
    check_unique_source_keys,
    upsert,
)
from rollbook.operators.quality import check_not_null
from rollbook.session import run_concurrently
from rollbook.sources.files import Location
from rollbook.sources.parquet_folders import (
    TableFolder,
    bucket_count,
    repartition_by_bucket,
    joins_by_bucket,
    register_external_table,
    read_bucketed,
    read_unbucketed,
    write_folder,
)
from rollbook.sources.scratch import new_scratch_folder
from rollbook.table_spec import TableSpec

POINTER_FILE = "_current.json"

# Progress metadata, keyed by step name.
Progress = Mapping[str, object]


@dataclass(frozen=True)
class StagedTable:
    """A table snapshot that has been written and validated, but is not visible to readers until published."""

    table: TableSpec
    folder: TableFolder
    rows: DataFrame
    metrics: MergeMetrics | None = None


class Lakehouse:
    """A view of the tables under a root folder as of when it was opened, plus changes this instance publishes.

    A table that was never published here is read from the ``inputs`` lakehouse, if given, or otherwise from a plain
    Parquet file or folder named ``<table>`` or ``<table>.parquet``. These fallback sources are never modified.
    Concurrent readers are supported, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: str | None = None):
        self.spark = spark
        self._root = Location(spark, root)
        self._inputs = Lakehouse(spark, inputs) if inputs else None
        pointer_file = self._root / POINTER_FILE
        initial_state = {
            "tables": {},
            "names": {},
            "progress": self._inputs.progress if self._inputs else {},
        }
        self._current = (
            json.loads(pointer_file.read_text())
            if pointer_file.exists()
            else initial_state
        )

    @classmethod
    def for_job(
        cls, spark: SparkSession, tables_dir: str, output_dir: str | None = None
    ) -> "Lakehouse":
        """Open a lakehouse that reads ``tables_dir`` and publishes to ``output_dir`` (default: a new scratch folder)."""
        return cls(
            spark, output_dir or new_scratch_folder(spark, "tables"), inputs=tables_dir
        )

    @property
    def root(self) -> str:
        return self._root.uri

    @property
    def progress(self) -> Progress:
        return self._current["progress"]

    def folder(self, table: TableSpec) -> TableFolder | None:
        """Return the table's current folder, or ``None`` if the table does not exist."""
        if entry := self._current["tables"].get(table.name):
            # Treat the table as unbucketed if the stored bucket key differs from the one in the current spec.
            bucket_key_matches = (
                tuple(entry.get("bucket_key", table.key)) == table.bucket_key
            )
            return self._own_folder(
                table, entry["version"], entry["buckets"] if bucket_key_matches else 0
            )
        if self._inputs:
            return self._inputs.folder(table)
        candidates = (
            self._root / name for name in (f"{table.name}.parquet", table.name)
        )
        return next(
            (
                TableFolder(path.uri, str(path.modified_millis()))
                for path in candidates
                if path.exists()
            ),
            None,
        )

    def exists(self, table: TableSpec) -> bool:
        return self.folder(table) is not None

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table with a plain Parquet scan, ignoring bucketing."""
        if not (folder := self.folder(table)):
            raise LookupError(f"there is no table {table.name} in {self.root}")
        return self._scan(table, folder)

    def read_or_empty(self, table: TableSpec) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist. An unreadable table is still an error."""
        folder = self.folder(table)
        return (
            self._scan(table, folder)
            if folder
            else create_small_df(self.spark, [], table.schema.toNullable())
        )

    def read_by_bucket(self, table: TableSpec) -> DataFrame:
        """Read the table with one partition per bucket, if bucketed. Like a write, this uses the session catalog."""
        folder = self.folder(table)
        return read_bucketed(self.spark, table, folder) if folder else self.read(table)

    def buckets_for(
        self, tables: Sequence[TableSpec], *batch_folders: TableFolder
    ) -> int:
        """Return a common bucket count sized for all the tables and any incoming batches."""
        table_folders = [
            folder
            for table in tables
            if table.bucketed and (folder := self.folder(table))
        ]
        return bucket_count(self.spark, [*table_folders, *batch_folders])

    def stage_replace(
        self, table: TableSpec, rows: DataFrame, num_buckets: int | None = None
    ) -> StagedTable:
        """Stage a full overwrite with ``rows``. Raises ``NotNullViolation`` if a non-nullable column has nulls."""
        folder = self._next_folder(table, num_buckets)
        folder = write_folder(
            repartition_by_bucket(table.conform(rows), table, folder.buckets),
            table,
            folder,
        )
        staged_df = self._scan(table, folder)
        check_not_null(staged_df, table.not_null, table.name)
        return StagedTable(table, folder, staged_df)

    def stage_upsert(
        self, table: TableSpec, source_df: DataFrame, num_buckets: int | None = None
    ) -> StagedTable:
        """Stage an upsert of ``source_df`` on the table's merge key, creating the table if it does not exist.

        Duplicate keys or disallowed nulls in the source raise ``MergeConflictError`` or ``NotNullViolation`` before
        the target is read. A bucketed target is then read and written once, bucket by bucket, and only the source is
        shuffled. That shuffle is skipped too if the source is already partitioned into the target's ``num_buckets``.
        """
        with joins_by_bucket(self.spark):
            source_df = table.conform(source_df).persist()
            try:
                check_unique_source_keys(source_df, table.key, table.null_keys_match)
                check_not_null(source_df, table.not_null, table.name)
                current_folder, folder = self.folder(table), self._next_folder(
                    table, num_buckets
                )
                if current_folder and current_folder.buckets == folder.buckets > 0:
                    target_df = read_bucketed(self.spark, table, current_folder)
                else:
                    target_df = repartition_by_bucket(
                        self.read_or_empty(table), table, folder.buckets
                    )
                merged_df = upsert(
                    target_df,
                    repartition_by_bucket(source_df, table, folder.buckets),
                    table.key,
                    table.null_keys_match,
                )
                observation = Observation()
                folder = write_folder(
                    merged_df.observe(observation, *action_counts()).drop(
                        "merge_action"
                    ),
                    table,
                    folder,
                )
            finally:
                source_df.unpersist()
        return StagedTable(
            table, folder, self._scan(table, folder), MergeMetrics(**observation.get)
        )

    def publish(
        self,
        *staged_tables: StagedTable,
        progress: Progress | None = None,
        names: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically publish the staged tables and record the ``progress`` metadata.

        A restarted job uses that metadata to determine which steps were committed. ``names`` maps tables to qualified
        names in the session catalog. This and every later publish points those names at the tables' current folders.
        """
        table_entries = {
            staged.table.name: _build_pointer_entry(staged) for staged in staged_tables
        }
        updates = {
            "tables": table_entries,
            "names": names or {},
            "progress": progress or {},
        }
        new_state = {
            section: {**self._current[section], **updates[section]}
            for section in updates
        }
        (self._root / POINTER_FILE).replace_text(json.dumps(new_state, indent=1))
        self._current = new_state
        for table_name, qualified_name in new_state["names"].items():
            register_external_table(
                self.spark,
                qualified_name,
                self._data_path(table_name, new_state["tables"][table_name]["version"]),
            )

    def replace(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Stage and publish a full overwrite with ``rows``, and return the stored table."""
        staged = self.stage_replace(table, rows)
        self.publish(staged)
        return staged.rows

    def upsert(self, table: TableSpec, source_df: DataFrame) -> MergeMetrics:
        """Stage and publish an upsert."""
        staged = self.stage_upsert(table, source_df)
        self.publish(staged)
        return staged.metrics

    def create_missing(self, tables: Sequence[TableSpec]) -> None:
        """Create each missing table as an empty table with its declared schema."""
        if missing_tables := [table for table in tables if not self.exists(table)]:
            self.publish(
                *self._stage_as_they_are(missing_tables, self.buckets_for(tables))
            )

    def name_tables(self, tables: Sequence[TableSpec], namespace: str) -> None:
        """Register each table in the catalog as ``<namespace>.<table>``. Input-only tables are copied here first."""
        unpublished_tables = [
            table for table in tables if table.name not in self._current["tables"]
        ]
        names = {table.name: f"{namespace}.{table.name}" for table in tables}
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
        )
        self.publish(
            *self._stage_as_they_are(unpublished_tables, self.buckets_for(tables)),
            names=names,
        )

    def _stage_as_they_are(
        self, tables: Sequence[TableSpec], num_buckets: int
    ) -> list[StagedTable]:
        copy_tasks = [
            partial(self.stage_replace, table, self.read_or_empty(table), num_buckets)
            for table in tables
        ]
        return run_concurrently(self.spark, copy_tasks)

    def _scan(self, table: TableSpec, folder: TableFolder) -> DataFrame:
        return read_unbucketed(self.spark, table, folder)

    def _next_folder(
        self, table: TableSpec, num_buckets: int | None = None
    ) -> TableFolder:
        version = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid4().hex}"
        return self._own_folder(
            table,
            version,
            (num_buckets or self.buckets_for([table])) if table.bucketed else 0,
        )

    def _own_folder(
        self, table: TableSpec, version: str, num_buckets: int
    ) -> TableFolder:
        return TableFolder(self._data_path(table.name, version), version, num_buckets)

    def _data_path(self, table_name: str, version: str) -> str:
        return f"{self.root}/data/{table_name}/{version}"


def _build_pointer_entry(staged: StagedTable) -> dict[str, object]:
    folder = staged.folder
    return {
        "version": folder.version,
        "buckets": folder.buckets,
        "bucket_key": list(staged.table.bucket_key),
    }
