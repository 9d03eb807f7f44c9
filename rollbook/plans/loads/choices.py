"""Deduplicated daily records from the landing layer, bucketed to match their target tables.

Bucketing them is the only shuffle of full source rows in a load. They then flow through Bronze and Silver to the
fact table and student dimension without changing bucket.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.enrolment import BRONZE, LOADED_TABLES
from rollbook.plans.layers import dedupe_daily_records
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.parquet_folders import (
    TableFolder,
    bucket_id_expr,
    repartition_by_bucket,
    read_unbucketed,
    write_folder,
)
from rollbook.sources.scratch import Scratch

# A bucket is skewed if its row count would exceed this multiple of the average bucket size.
_SKEW_FACTOR = 2


class DailyRecords(NamedTuple):
    """Deduplicated daily records and the bucket count needed to merge them into the target tables without a shuffle."""

    rows: DataFrame
    buckets: int


def materialise_daily_records(
    lake: Lakehouse, landing_df: DataFrame, scratch: Scratch
) -> DailyRecords:
    """Apply ``dedupe_daily_records`` to ``landing_df`` and write the result to scratch space.

    Landed CSV is expensive to parse, so it is read once into a Parquet copy used to measure size and detect skew.
    """
    table = replace(BRONZE, schema=landing_df.schema)
    parquet_copy = write_folder(
        landing_df, table, TableFolder(scratch.new_path(), "landed")
    )
    num_buckets = lake.buckets_for(LOADED_TABLES, parquet_copy)
    bucketed_df = repartition_by_bucket(
        _dedupe_skewed_buckets(
            read_unbucketed(lake.spark, table, parquet_copy), num_buckets
        ),
        table,
        num_buckets,
    )
    return DailyRecords(
        scratch.materialise_in_buckets(
            dedupe_daily_records(bucketed_df), BRONZE, num_buckets
        ),
        num_buckets,
    )


def _dedupe_skewed_buckets(df: DataFrame, num_buckets: int) -> DataFrame:
    """Deduplicate skewed buckets before repartitioning, so a hot key's duplicates do not all end up in one task."""
    bucket_expr = bucket_id_expr(BRONZE, num_buckets)
    bucket_sizes = dict(df.groupBy(bucket_expr).count().collect())
    avg_size = sum(bucket_sizes.values()) / num_buckets
    if not (
        skewed_ids := [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > _SKEW_FACTOR * avg_size
        ]
    ):
        return df
    return df.where(~bucket_expr.isin(skewed_ids)).unionByName(
        dedupe_daily_records(df.where(bucket_expr.isin(skewed_ids)))
    )
