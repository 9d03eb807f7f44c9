"""Operators for versioned records: change feeds, SCD Type 2 and as-of joins.

Inputs must have at most one version per key and date, so each key's window is bounded by the number of days rather
than by its event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.compare import differing_fields
from rollbook.operators.frames import union_all


def build_change_feed(
    versions_df: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Classify each version as first, unchanged or changed against the previous one, and list the changed columns."""
    tracked_columns = [
        name for name in versions_df.columns if name not in (*keys, date_column)
    ]
    version_window = Window.partitionBy(*keys).orderBy(date_column)
    lagged_df = versions_df.select(
        *keys, date_column, F.struct(*tracked_columns).alias("_now")
    ).withColumns(
        {
            "previous_date": F.lag(date_column).over(version_window),
            "_before": F.lag("_now").over(version_window),
        }
    )
    diff_expr = F.when(
        F.isnotnull("previous_date"),
        differing_fields("_before", "_now", tracked_columns),
    )
    changed_columns = F.col("changed_columns")
    change_type = (
        F.when(changed_columns.isNull(), "first")
        .when(changed_columns == "", "unchanged")
        .otherwise("changed")
    )
    return lagged_df.withColumn("changed_columns", diff_expr).select(
        *keys,
        date_column,
        "previous_date",
        change_type.alias("change_type"),
        changed_columns,
    )


def initialise_scd2(dimension_df: DataFrame) -> DataFrame:
    """Add SCD Type 2 columns to a dimension, marking each row as current version 1 with an unbounded validity range."""
    null_date = F.lit(None).cast("date")
    return dimension_df.withColumns(
        {
            "version_no": F.lit(1),
            "valid_from": null_date,
            "valid_to": null_date,
            "is_current": F.lit(True),
        }
    )


def compute_scd2_changes(
    history_df: DataFrame, updates_df: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Return the SCD Type 2 versions that the updates create or expire, to upsert on the keys and ``version_no``.

    An update creates a version if its key is new or its attributes differ from the version in effect. Updates older
    than the current version are ignored, so replaying the same dates is idempotent.
    """
    attributes = [
        name for name in updates_df.columns if name not in (*keys, date_column)
    ]
    current_df = history_df.where("is_current").select(
        *keys, *attributes, "version_no", "valid_from"
    )
    is_update = F.isnull("version_no")
    key_window = Window.partitionBy(*keys)
    version_window = key_window.orderBy("valid_from", is_update)
    attribute_struct = F.struct(*attributes)
    versions_df = (
        union_all([current_df, updates_df.withColumnRenamed(date_column, "valid_from")])
        .withColumn(
            "_current_since",
            F.max(F.when(~is_update, F.col("valid_from"))).over(key_window),
        )
        .where("_current_since IS NULL OR valid_from >= _current_since")
        .withColumn(
            "_repeats",
            attribute_struct.eqNullSafe(F.lag(attribute_struct).over(version_window)),
        )
        .where("NOT _repeats")
    )
    base_version_no = F.coalesce(F.max("version_no").over(key_window), F.lit(1))
    valid_to = F.lead("valid_from").over(version_window)
    numbered_df = versions_df.select(
        *keys,
        *attributes,
        (base_version_no + F.row_number().over(version_window) - 1).alias("version_no"),
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        is_update.alias("_opened"),
    )
    return numbered_df.where("_opened OR NOT is_current").drop("_opened")


def as_of_join(
    df: DataFrame, versions_df: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Left join each row to the latest version of its key with a ``since`` date on or before the row's ``at`` date.

    A version with a null date has no lower bound. Rows with a null date or no matching version get nulls.

    Only the distinct lookup dates of each key are sorted together with its versions. The matches are joined back to
    the input with an equi-join, which Spark can split if a key is skewed.
    """
    version_columns = [name for name in versions_df.columns if name not in keys]
    version_structs_df = versions_df.select(
        *keys, F.col(since).alias(at), F.struct(*version_columns).alias("_version")
    )
    lookup_dates_df = df.select(*keys, at).where(F.isnotnull(at)).distinct()
    is_lookup = F.isnull("_version")
    forward_fill_window = (
        Window.partitionBy(*keys)
        .orderBy(at, is_lookup)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_versions_df = (
        union_all([version_structs_df, lookup_dates_df])
        .withColumn(
            "_in_force", F.last("_version", ignorenulls=True).over(forward_fill_window)
        )
        .where(is_lookup)
        .select(*keys, at, "_in_force.*")
    )
    return df.join(effective_versions_df, [*keys, at], "left")
