"""Read and write a table as a single Parquet folder, optionally bucketed by all or part of its key.

A bucketed folder can be joined on that key without a shuffle. Spark only reads bucketing metadata from its catalog, so
the folder is temporarily registered as an external table during a merge. All other readers see ordinary Parquet.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.files import Location
from rollbook.table_spec import TableSpec

BUCKETS_SETTING = "spark.rollbook.buckets"

# Each bucket is sorted by a single task, and its rows take over ten times their Parquet size in memory.
_BYTES_PER_BUCKET = 2**25
_GROWTH_FACTOR = 4

_CO_PARTITION_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
_setting_lock = Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


class TableFolder(NamedTuple):
    """A table's path, version and bucket count (0 if unbucketed). ``version`` changes whenever the data may have."""

    path: str
    version: str
    buckets: int = 0


def bucket_count(spark: SparkSession, folders: Sequence[TableFolder]) -> int:
    """Return the configured bucket count, or enough buckets to keep the largest folder within 32 MB per bucket.

    The first write uses at least one bucket per core and leaves headroom for growth. Tables keep their bucket count
    until they outgrow it and then at least double it, so merges that shuffle existing rows become increasingly rare.
    """
    if configured_buckets := spark.conf.get(BUCKETS_SETTING, None):
        return int(configured_buckets)
    min_buckets = (
        max((Location(spark, folder.path).size() for folder in folders), default=0)
        / _BYTES_PER_BUCKET
    )
    num_buckets = max((folder.buckets for folder in folders), default=0)
    if not num_buckets:
        num_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(_GROWTH_FACTOR * min_buckets),
        )
    elif min_buckets > num_buckets:
        num_buckets = max(2 * num_buckets, math.ceil(min_buckets))
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def bucket_id_expr(table: TableSpec, buckets: int) -> Column:
    """Return an expression that computes a row's bucket ID from the table's bucket key."""
    return F.pmod(F.hash(*table.bucket_key), F.lit(buckets))


def repartition_by_bucket(rows: DataFrame, table: TableSpec, buckets: int) -> DataFrame:
    """Repartition to one partition per bucket, if bucketed. Spark skips the shuffle if already partitioned this way."""
    return rows.repartition(buckets, *table.bucket_key) if buckets else rows


@contextmanager
def joins_by_bucket(spark: SparkSession) -> Iterator[None]:
    """Allow joins in this context to avoid a shuffle when tables are bucketed on a subset of the join key.

    The setting is session-wide and contexts can run concurrently, so the last one to exit restores it.
    """
    with _setting_lock:
        if not _active_contexts[spark]:
            _original_settings[spark] = spark.conf.get(_CO_PARTITION_SETTING)
            spark.conf.set(_CO_PARTITION_SETTING, "false")
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _setting_lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                spark.conf.set(_CO_PARTITION_SETTING, _original_settings.pop(spark))


def write_folder(rows: DataFrame, table: TableSpec, folder: TableFolder) -> TableFolder:
    """Write ``rows`` to a new folder and return its metadata. Bucketed writes expect one partition per bucket."""
    spark = rows.sparkSession
    writer = rows.write.option("compression", "zstd")
    if folder.buckets:
        writer = writer.bucketBy(folder.buckets, *table.bucket_key)
        with _temp_external_table(spark) as name:
            writer = writer.sortBy(*table.sorted_by) if table.sorted_by else writer
            writer.saveAsTable(name, format="parquet", path=folder.path)
        if not spark.read.schema(rows.schema).parquet(folder.path).inputFiles():
            # An empty bucketed write produces no files. Write an empty file so other tools can infer the schema.
            rows.limit(0).write.mode("append").parquet(folder.path)
            return folder._replace(buckets=0)
    else:
        writer.parquet(folder.path)
    return folder


def read_unbucketed(
    spark: SparkSession, table: TableSpec, folder: TableFolder
) -> DataFrame:
    """Read a folder with a plain Parquet scan, ignoring bucketing."""
    return spark.read.schema(table.schema).parquet(folder.path)


def read_bucketed(
    spark: SparkSession, table: TableSpec, folder: TableFolder
) -> DataFrame:
    """Read a folder with one partition per bucket, falling back to a plain scan if it is unbucketed."""
    if not folder.buckets:
        return read_unbucketed(spark, table, folder)
    schema_ddl = table.schema.toNullable().toDDL()
    key_sql = ", ".join(f"`{name}`" for name in table.bucket_key)
    with _temp_external_table(spark) as name:
        ddl = f"CREATE TABLE {name} ({schema_ddl}) USING parquet CLUSTERED BY ({key_sql}) INTO {folder.buckets} BUCKETS"
        spark.sql(ddl + " LOCATION {path}", path=folder.path)
        return spark.table(name)


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a Parquet folder as an external table in the session catalog, or update the table's location."""
    if spark.catalog.tableExists(name):
        spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {path}", name=name, path=path
        )
    else:
        spark.catalog.createTable(name, path, "parquet")


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table does not delete its files."""
    name = f"rollbook_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
