"""Keyed upserts as DataFrame operators, following SQL ``MERGE`` semantics.

A matched target row is overwritten with all values from its source row, including nulls. Unmatched source rows are
inserted and unmatched target rows are left unchanged. Null keys never match unless ``null_keys_match`` is set.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import MergeConflictError
from rollbook.functions.compare import all_of, any_null
from rollbook.operators.dedupe import count_row_occurrences, find_duplicate_keys


@dataclass(frozen=True)
class MergeMetrics:
    """Row counts for an upsert. A matched row counts as updated even if no value changes."""

    rows_inserted: int
    rows_updated: int
    rows_untouched: int
    rows_deleted: int = 0

    @property
    def rows_affected(self) -> int:
        return self.rows_inserted + self.rows_updated + self.rows_deleted

    @property
    def total_rows(self) -> int:
        return self.rows_inserted + self.rows_updated + self.rows_untouched

    def __str__(self) -> str:
        return (
            f"{self.rows_inserted} inserted, {self.rows_updated} updated, {self.rows_deleted} deleted, "
            f"{self.rows_affected} affected, {self.total_rows} in total"
        )


def semi_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], null_keys_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return df.join(
        _select_prefixed_keys(other, keys),
        _build_join_condition(keys, null_keys_match),
        "left_semi",
    )


def anti_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], null_keys_match: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return df.join(
        _select_prefixed_keys(other, keys),
        _build_join_condition(keys, null_keys_match),
        "left_anti",
    )


def drop_stale_rows(
    df: DataFrame, other: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Drop rows for which ``other`` has a row with the same key and a greater ``version_col`` value."""
    is_newer = _build_join_condition(keys, False) & (
        F.col(f"_other_{version_col}") > F.col(version_col)
    )
    return df.join(
        _select_prefixed_keys(other, [*keys, version_col]), is_newer, "left_anti"
    )


def check_unique_source_keys(
    source: DataFrame, keys: Sequence[str], null_keys_match: bool = False
) -> None:
    """Raise ``MergeConflictError`` if the upsert source has duplicate keys, whether or not they exist in the target."""
    if duplicate_count := find_duplicate_keys(
        source if null_keys_match else source.where(~any_null(keys)), keys
    ).count():
        raise MergeConflictError(
            f"the source has several rows for {duplicate_count} values of ({', '.join(keys)})"
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    null_keys_match: bool = False,
) -> DataFrame:
    """Return the upserted target, with each row tagged by ``merge_action``: kept, updated or inserted.

    The source must have one row per key, which ``check_unique_source_keys`` verifies. The target may have duplicate
    keys, in which case every matching row is updated. Uses a single join, so inputs that are co-partitioned on the
    key are not shuffled.
    """
    prefixed_source = _select_prefixed_keys(
        source.withColumn("_offered", F.lit(True)), [*target.columns, "_offered"]
    )
    joined_df = target.withColumn("_stored", F.lit(True)).join(
        prefixed_source, _build_join_condition(keys, null_keys_match), "full"
    )
    return joined_df.selectExpr(
        *(
            f"if(_other__offered, `_other_{name}`, `{name}`) AS `{name}`"
            for name in target.columns
        ),
        "CASE WHEN _stored IS NULL THEN 'inserted' WHEN _other__offered THEN 'updated' ELSE 'kept' END AS merge_action",
    )


def action_counts() -> list[Column]:
    """Return aggregates that count ``upsert`` output rows by action, aliased to the ``MergeMetrics`` field names."""
    fields = {
        "inserted": "rows_inserted",
        "updated": "rows_updated",
        "kept": "rows_untouched",
    }
    return [
        F.count_if(F.col("merge_action") == action).alias(field)
        for action, field in fields.items()
    ]


def find_duplicate_source_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that would fail ``check_unique_source_keys``, treating each ``per`` group as a separate source.

    A duplicate key would cause an ambiguous update if it exists in the target, or a double insert if it does not.
    """
    duplicate_keys = (
        count_row_occurrences(source.where(~any_null(keys)))
        .groupBy(*per, *keys)
        .agg(
            F.sum("copies").alias("source_rows"),
            F.count("*").alias("distinct_versions"),
        )
        .where("source_rows > 1")
    )
    target_counts = target.groupBy(*keys).agg(F.count("*").alias("target_rows"))
    return duplicate_keys.join(target_counts, list(keys), "left").select(
        *duplicate_keys.columns,
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.when(F.isnull("target_rows"), "double_insert")
        .otherwise("ambiguous_update")
        .alias("conflict_kind"),
    )


def _select_prefixed_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).toDF(*(f"_other_{name}" for name in columns))


def _build_join_condition(keys: Sequence[str], null_keys_match: bool) -> Column:
    pairs = [(F.col(name), F.col(f"_other_{name}")) for name in keys]
    return all_of(
        left.eqNullSafe(right) if null_keys_match else left == right
        for left, right in pairs
    )
