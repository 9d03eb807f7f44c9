"""Ranking and top-k operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_groups(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort aggregated chart rows and add a 1-based ``sort_rank``.

    The window runs in a single partition, so use this only on rows already aggregated by a category such as status or age.
    """
    return df.withColumn(
        "sort_rank", F.row_number().over(Window.orderBy(*order_by))
    ).orderBy("sort_rank")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_by: Sequence[Column],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``sort_rank``.

    Each task keeps only its local top ``k`` per group before the shuffle, so this is safe for skewed groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("sort_rank", row_number).where(F.col("sort_rank") <= k)
