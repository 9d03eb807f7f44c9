"""Transformations between the landing, Bronze, Silver and Gold layers. This module performs no writes."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.enrolment import (
    EXTRACT_COLUMNS,
    FACT,
    KEY_COLUMNS,
    REQUIRED_COLUMNS,
    STANDARD_RULES,
    CleaningRules,
)
from rollbook.functions.compare import any_null
from rollbook.functions.metrics import (
    completion_category,
    completion_days,
    performance_score,
)
from rollbook.functions.parsing import parse_date
from rollbook.operators.cleaning import (
    drop_missing_required,
    fill_defaults,
    parse_dates,
)
from rollbook.operators.dedupe import count_keys, dedupe_by_key
from rollbook.operators.merge import semi_join_on_keys
from rollbook.table_spec import TableSpec

DATE_COLUMNS = ("enrollment_date", "completion_date")

# Deduplication key: each daily load keeps one row per combination of these columns.
DAILY_KEY = (*KEY_COLUMNS, "processing_date")


def add_processing_date(df: DataFrame, day: date) -> DataFrame:
    """Add a ``processing_date`` column set to the given run date."""
    return df.withColumn("processing_date", F.lit(day))


def on_days(days: Collection[date]) -> Column:
    """Return a predicate for ``processing_date`` in ``days``. Parquet statistics let scans skip non-matching files."""
    return F.col("processing_date").isin(list(days))


def collect_processing_dates(df: DataFrame) -> list[date]:
    """Collect the distinct processing dates in ascending order."""
    return sorted(day for (day,) in df.select("processing_date").distinct().collect())


def drop_columns_after(df: DataFrame, last_column: str) -> DataFrame:
    """Drop the extract columns after ``last_column`` so that deduplication does not shuffle them.

    Duplicates are compared from left to right, so those columns only break ties between rows equal up to that point.
    """
    return df.drop(*EXTRACT_COLUMNS[EXTRACT_COLUMNS.index(last_column) + 1 :])


def dedupe_daily_records(df: DataFrame) -> DataFrame:
    """Deduplicate to one row per enrolment and day, keeping the first in sort order regardless of validity."""
    return dedupe_by_key(df, DAILY_KEY)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the rows that would remain after upserting the deduplicated daily records in date order.

    This keeps the latest record per key, plus every daily record with a null id, since null keys never match.
    """
    null_key_date = F.when(any_null(KEY_COLUMNS), F.col("processing_date"))
    df = versions.withColumn("_unmatched_day", null_key_date)
    return dedupe_by_key(
        df, [*KEY_COLUMNS, "_unmatched_day"], prefer=[F.desc("processing_date")]
    ).drop("_unmatched_day")


def distinct_enrolment_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the Bronze rows that have both ids, with exact duplicates removed.

    Bronze normally has one row per enrolment, so keys are counted first and full rows compared only if a key repeats.
    """
    df = drop_missing_required(bronze_df, KEY_COLUMNS)
    return df.distinct() if count_keys(df, KEY_COLUMNS).repeated else df


def rejection_reason(date_format: str = STANDARD_RULES.date_format) -> Column:
    """Return the first ``clean_bronze_rows`` validation rule that a raw row fails, or null if the row is valid."""
    enrolment_date, completion_date = (
        parse_date(F.col(name), date_format) for name in DATE_COLUMNS
    )
    missing_reasons = [
        F.when(F.isnull(name), f"missing_{name}") for name in REQUIRED_COLUMNS
    ]
    date_reason = F.when(enrolment_date.isNull(), "bad_enrollment_date").when(
        completion_date < enrolment_date, "completion_before_enrollment"
    )
    return F.coalesce(
        *missing_reasons, F.when(completion_date.isNotNull(), date_reason)
    )


def is_valid(date_format: str = STANDARD_RULES.date_format) -> Column:
    """Return a predicate for the raw rows that ``clean_bronze_rows`` keeps.

    Required columns must be non-null, and the parsed completion date must be null or on or after the enrolment date.
    """
    enrolment_date, completion_date = (
        parse_date(F.col(name), date_format) for name in DATE_COLUMNS
    )
    return ~any_null(REQUIRED_COLUMNS) & F.coalesce(
        completion_date >= enrolment_date, completion_date.isNull()
    )


def with_timeliness(
    bronze_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Filter to valid rows, parse their dates, and add the completion time and category.

    Unfinished courses keep a null completion date so that they are excluded from the average completion time.
    """
    return (
        parse_dates(
            bronze_df.where(is_valid(rules.date_format)),
            DATE_COLUMNS,
            rules.date_format,
        )
        .withColumn("completion_time_days", completion_days(*DATE_COLUMNS))
        .withColumn(
            "course_completion_rate",
            completion_category(F.col("completion_time_days"), rules.on_time_days),
        )
    )


def clean_bronze_rows(
    bronze_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Transform valid Bronze rows into Silver rows: parse dates, fill defaults and compute the three metrics."""
    filled_df = fill_defaults(with_timeliness(bronze_df, rules), rules.defaults)
    return filled_df.withColumn(
        "performance_score", performance_score(rules.score_weights)
    )


def get_latest_valid_records(
    df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the latest valid daily record per enrolment, cleaned. This matches Silver after sequential daily loads."""
    return get_latest_versions(clean_bronze_rows(dedupe_daily_records(df), rules))


def get_rejected_keys(
    bronze_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the non-null enrolment keys of the Bronze rows that ``clean_bronze_rows`` rejects."""
    return (
        drop_missing_required(bronze_df, KEY_COLUMNS)
        .where(~is_valid(rules.date_format))
        .select(*KEY_COLUMNS)
    )


def filter_to_enrolments(
    df: DataFrame, enrolment_keys: DataFrame, in_buckets: bool = False
) -> DataFrame:
    """Filter ``df`` to the given enrolment keys ahead of ranking. Both ids in each key must be non-null.

    Set ``in_buckets`` if ``df`` is already bucketed, to preserve its partitioning.
    """
    # After a plain join, Spark would reuse the join partitioning for the ranking, leaving a hot key in a single task.
    return semi_join_on_keys(
        df, enrolment_keys, KEY_COLUMNS, null_keys_match=not in_buckets
    )


def newest_first() -> list[Column]:
    """Return the sort order for selecting a dimension's Silver row: latest processing date, then latest enrolment."""
    return [
        F.desc("processing_date"),
        F.desc_nulls_last("enrollment_date"),
        *(F.asc(name) for name in KEY_COLUMNS),
    ]


def get_daily_dimension_rows(silver_df: DataFrame, dimension: TableSpec) -> DataFrame:
    """Return one dimension row per id and ``processing_date``, with all attributes taken from the same Silver row."""
    return _get_latest_dimension_rows(
        silver_df, dimension, [*dimension.key, "processing_date"]
    )


def build_dimension_rows(silver_df: DataFrame, dimension: TableSpec) -> DataFrame:
    """Build one dimension row per id from its latest ``processing_date``."""
    return _get_latest_dimension_rows(silver_df, dimension, dimension.key)


def build_gold_rows(silver_df: DataFrame, table: TableSpec) -> DataFrame:
    """Build the rows for a Gold table from Silver rows with unique keys."""
    return (
        silver_df.select(*FACT.columns)
        if table is FACT
        else build_dimension_rows(silver_df, table)
    )


def _get_latest_dimension_rows(
    silver_df: DataFrame, dimension: TableSpec, dedupe_keys: Sequence[str]
) -> DataFrame:
    candidates = silver_df.select(
        *KEY_COLUMNS, *dimension.attributes, "processing_date", "enrollment_date"
    )
    return dedupe_by_key(candidates, dedupe_keys, prefer=newest_first()).select(
        *dimension.columns, "processing_date"
    )
