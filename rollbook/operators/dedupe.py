"""Deterministic deduplication by row or by key, independent of input partitioning."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.functions.compare import any_null


class KeyCounts(NamedTuple):
    """Counts of a table's rows, distinct keys and duplicate keys. Keys containing a null never count as duplicates."""

    rows: int
    keys: int
    repeated: int


def count_keys(df: DataFrame, keys: Sequence[str]) -> KeyCounts:
    """Compute ``KeyCounts`` from the key columns only, as a cheap check for whether deduplication is needed."""
    rows_per_key = F.col("key_rows")
    count_aggs = [
        F.coalesce(F.sum(rows_per_key), F.lit(0)),
        F.count("*"),
        F.count_if((rows_per_key > 1) & ~any_null(keys)),
    ]
    return KeyCounts(*_count_rows_per_key(df, keys).agg(*count_aggs).first())


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, treating null keys as equal."""
    return _count_rows_per_key(df, keys).where("key_rows > 1").drop("key_rows")


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Null equals null and NaN equals NaN."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate to one whole row per key, treating null keys as equal.

    Keeps the first row in ``prefer`` order. Ties are broken by the non-key columns from left to right, ascending
    with nulls last.

    Spark plans the filter as a window group limit on both sides of the shuffle, so each task emits at most one row
    per key and a skewed key costs no more than any other.
    """
    row_number = F.row_number().over(
        _key_window(keys).orderBy(*_survivor_order(df, keys, prefer))
    )
    return (
        df.withColumn("_position", row_number).where("_position = 1").drop("_position")
    )


def flag_survivors(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()
) -> DataFrame:
    """Return all rows, with ``is_survivor`` true on those that ``dedupe_by_key`` would keep.

    No rows can be dropped before the shuffle here, so skew is handled by ranking in two stages. Rows are first ranked
    per key, salted with their input partition ID, which spreads even exact duplicates. The salt is then cleared on
    only the top row of each group, and those candidates are ranked together.
    """
    is_first_in_group = (
        F.row_number().over(
            _key_window([*keys, "_salt"]).orderBy(*_survivor_order(df, keys, prefer))
        )
        == 1
    )
    salted_df = df.withColumn("_salt", F.spark_partition_id()).withColumn(
        "_finalist", is_first_in_group
    )
    second_stage_df = salted_df.withColumn(
        "_salt", F.when(~F.col("_finalist"), F.col("_salt"))
    )
    return second_stage_df.withColumn(
        "is_survivor", F.col("_finalist") & is_first_in_group
    ).drop("_salt", "_finalist")


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("key_rows"))


def _key_window(keys: Sequence[str]) -> WindowSpec:
    # Spark sorts on an 8-byte prefix before comparing full rows. IDs often share a prefix, so lead with their hash.
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def _survivor_order(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]
) -> list[Column]:
    non_key_columns = [name for name in df.columns if name not in keys]
    return [*prefer, *(F.asc_nulls_last(name) for name in non_key_columns or keys)]
