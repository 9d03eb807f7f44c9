"""DataFrame helpers shared by the corpus operators. All of them execute entirely in the JVM."""

import json
from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def doc_id_sort_key() -> Column:
    """Return a sort key that orders documents by ``doc_id``, nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing adaptive query execution (AQE) to split skewed keys.

    AQE cannot handle skew if the aggregate is already partitioned by the join key, so that side is rebalanced.
    """
    return df.join(agg_df.hint("rebalance"), key, how)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from a query plan literal. Unlike ``createDataFrame``, this starts no Python workers."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
