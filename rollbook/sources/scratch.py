"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive any executor, later steps read
only the columns they need, and Spark knows their true size when it chooses a join.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.files import Location
from rollbook.sources.parquet_folders import TableFolder, read_bucketed, write_folder
from rollbook.table_spec import TableSpec

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_OWNER_KEY = "rollbook.scratch.owner"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    sc = spark.sparkContext
    base_dir = (
        sc.getLocalProperty(_OWNER_KEY)
        or spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    )
    if not base_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        base_dir = _get_local_temp_dir().name
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid4().hex}"


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise ``df`` for the caller to read later. The files are kept until ``job_scratch`` exits."""
    return _write_and_read(
        df, new_scratch_folder(df.sparkSession, prefix), df.sparkSession
    )


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Place all scratch space allocated in this context under one folder, and delete it on exit.

    A job's result may read lazily from that folder, so write or collect it before the context exits.
    """
    sc = spark.sparkContext
    with Scratch(spark, "job") as scratch:
        previous_owner = sc.getLocalProperty(_OWNER_KEY)
        sc.setLocalProperty(_OWNER_KEY, scratch.new_path())
        try:
            yield
        finally:
            sc.setLocalProperty(_OWNER_KEY, previous_owner)


class Scratch:
    """Context manager that provides a new scratch folder and deletes it on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = Location(spark, new_scratch_folder(spark, prefix))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.delete()

    def new_path(self) -> str:
        """Return a unique path inside the scratch folder."""
        return f"{self._folder.uri}/{uuid4().hex}"

    def materialise(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the scratch folder and read it back, so it is computed only once."""
        return _write_and_read(df, self.new_path(), self._spark)

    def materialise_in_buckets(
        self, df: DataFrame, template_table: TableSpec, num_buckets: int
    ) -> DataFrame:
        """Materialise ``df``, already partitioned by the table's buckets, and return one partition per bucket."""
        table = replace(template_table, schema=df.schema)
        return read_bucketed(
            self._spark,
            table,
            write_folder(
                df, table, TableFolder(self.new_path(), "scratch", num_buckets)
            ),
        )


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback for local sessions with no checkpoint directory. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="rollbook-", ignore_cleanup_errors=True)


def _write_and_read(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
