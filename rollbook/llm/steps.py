"""Materialised intermediate results for multi-pass operators.

Each result is a Parquet table in the shared scratch folder, so losing an executor only affects the step in progress.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.files import Location
from rollbook.sources.scratch import Scratch, new_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROWS_PER_FILE = 500_000


class IntermediateStore(Scratch):
    """Intermediate tables for one operator call, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def save(self, df: DataFrame, about: int | None = None) -> DataFrame:
        """Materialise ``df`` and return a DataFrame that reads the saved files.

        For rows without text, pass an estimated row count as ``about`` to avoid writing one small file per task.
        """
        path = self.new_path()
        saved_df = _materialise(df, path, about)
        self._paths[saved_df] = path
        return saved_df

    def discard(self, *saved_dfs: DataFrame) -> None:
        """Delete intermediate tables that will not be read again."""
        for df in saved_dfs:
            Location(df.sparkSession, self._paths.pop(df)).delete()


def save_result(df: DataFrame, purpose: str, about: int | None = None) -> DataFrame:
    """Materialise data that backs an operator's output DataFrame and must therefore outlive its intermediate tables."""
    return _materialise(df, new_scratch_folder(df.sparkSession, purpose), about)


def with_position(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add a zero-based ``position`` ordered by a unique ``sort_key``. Each task numbers only its own partition."""
    index_columns = {
        "task": F.spark_partition_id(),
        "position": F.monotonically_increasing_id() % 2**33,
    }
    indexed = save_result(df.orderBy(sort_key).withColumns(index_columns), "ordered")
    counts = dict(indexed.groupBy("task").count().collect())
    offsets = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0))
            ),
            initial=0,
        )
    )
    return indexed.withColumn(
        "position", F.get(F.lit(offsets), F.col("task")) + F.col("position")
    ).drop("task")


def _materialise(df: DataFrame, path: str, about: int | None) -> DataFrame:
    spark = df.sparkSession
    if about is not None:
        df = df.repartition(max(1, math.ceil(about / _NARROW_ROWS_PER_FILE)))
    with _enable_shuffle_cleanup(spark):
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
