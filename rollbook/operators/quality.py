"""Null profiling and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.errors import NotNullViolation
from rollbook.functions.compare import any_null
from rollbook.operators.dedupe import count_row_occurrences, find_duplicate_keys
from rollbook.operators.merge import semi_join_on_keys


def profile_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``checked_rows`` and ``null_rows`` for each ``column_name`` and group in a single pass."""
    null_counts = [
        F.expr(f"count_if(`{name}` IS NULL) AS `{name}`") for name in columns
    ]
    counts = df.groupBy(*by).agg(F.count("*").alias("checked_rows"), *null_counts)
    return counts.unpivot(
        [*by, "checked_rows"], list(columns), "column_name", "null_rows"
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position, data type, total row count and null count."""
    position = F.array_position(F.lit(df.columns), F.col("column_name")).cast("int")
    return profile_nulls(df, df.columns).select(
        "column_name",
        position.alias("column_position"),
        F.element_at(F.lit([data_type for _, data_type in df.dtypes]), position).alias(
            "data_type"
        ),
        F.col("checked_rows").alias("table_rows"),
        "null_rows",
    )


def check_not_null(df: DataFrame, columns: Sequence[str], table_name: str) -> None:
    """Raise ``NotNullViolation`` if any of the columns contains a null, listing all that do.

    For Parquet files without nulls, the check uses only footer statistics and scans no data.
    """
    if columns and not df.where(any_null(columns)).isEmpty():
        raise_on_nulls(profile_nulls(df, columns), table_name)


def raise_on_nulls(profile: DataFrame, table_name: str) -> None:
    """Raise ``NotNullViolation`` if an ungrouped ``profile_nulls`` result (one row per column) reports any nulls."""
    if violations := dict(
        profile.where("null_rows > 0").select("column_name", "null_rows").collect()
    ):
        raise NotNullViolation(table_name, violations)


def evaluate_daily_quality(
    df: DataFrame,
    date_col: str,
    columns: Sequence[str],
    required_columns: Sequence[str],
    max_null_rate: float,
    min_volume_ratio: float,
) -> DataFrame:
    """Profile nulls per day and column, and flag whether each day passes the quality thresholds for loading.

    A day fails if a required column's null rate exceeds ``max_null_rate``, or if its row count is below
    ``min_volume_ratio`` times that of the previous non-empty day.
    """
    null_rate = F.col("null_rows") / F.col("checked_rows")
    previous_row_count = F.lag("checked_rows", default=0).over(
        Window.partitionBy("column_name").orderBy(date_col)
    )
    daily_checks = profile_nulls(df, columns, by=[date_col]).select(
        date_col,
        "column_name",
        F.col("checked_rows").alias("day_rows"),
        "null_rows",
        null_rate.alias("null_rate"),
        (
            F.col("column_name").isin(*required_columns) & (null_rate > max_null_rate)
        ).alias("null_breach"),
        (F.col("checked_rows") < previous_row_count * min_volume_ratio).alias(
            "volume_breach"
        ),
    )
    any_breach = F.bool_or(F.col("null_breach") | F.col("volume_breach")).over(
        Window.partitionBy(date_col)
    )
    return daily_checks.withColumn("day_passed", ~any_breach)


def find_attribute_conflicts(
    df: DataFrame, group_cols: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the attributes that have more than one distinct value within a group, counting null as a value.

    Most groups have no conflicts, so only the conflicting groups are unpivoted and compared per attribute.
    """
    variants = count_row_occurrences(df.select(*group_cols, *attributes))
    # Spark's skew join optimisation only applies if neither side is already partitioned on the join key.
    conflicting_groups = find_duplicate_keys(variants, group_cols).hint("rebalance")
    return (
        semi_join_on_keys(variants, conflicting_groups, group_cols)
        .withColumns({name: F.col(name).cast("string") for name in attributes})
        .unpivot([*group_cols, "copies"], list(attributes), "attribute_name", "value")
        .groupBy(*group_cols, "attribute_name", "value")
        .agg(F.sum("copies").alias("value_rows"))
        .groupBy(*group_cols, "attribute_name")
        .agg(
            F.sum("value_rows").alias("source_rows"),
            F.count("*").alias("distinct_values"),
            F.max("value_rows").alias("commonest_rows"),
        )
        .where("distinct_values > 1")
    )
