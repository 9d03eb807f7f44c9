"""Backfills for date ranges and out-of-order days.

The result is identical to running the daily load for each day in date order, but each table is merged once per batch
instead of once per day. This works because upserts are last-write-wins: Bronze keeps each key's latest daily record,
Silver keeps its latest valid one, and all rows from a student's or course's latest day are still in Silver.
When filling a gap, later days that are already loaded are also read, so an old version never overwrites a newer one.

Each batch is published atomically, so an interrupted job resumes from the first unfinished batch.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.enrolment import (
    BRONZE,
    GOLD_TABLES,
    KEY_COLUMNS,
    LOADED_TABLES,
    SILVER,
    STANDARD_RULES,
    CleaningRules,
)
from rollbook.operators.dedupe import count_keys
from rollbook.operators.frames import union_all
from rollbook.operators.merge import drop_stale_rows
from rollbook.plans.layers import (
    clean_bronze_rows,
    dedupe_daily_records,
    collect_processing_dates,
    filter_to_enrolments,
    build_gold_rows,
    get_latest_valid_records,
    get_latest_versions,
    on_days,
    get_rejected_keys,
)
from rollbook.plans.loads.choices import DailyRecords, materialise_daily_records
from rollbook.plans.loads.daily_load import stage_gold_table
from rollbook.plans.loads.progress import (
    RELEASED,
    PendingDays,
    get_bronze_fingerprints,
    get_loaded_days,
    build_gate_progress,
    get_days_by_gate_status,
    build_load_progress,
    get_changed_fingerprints,
)
from rollbook.session import run_concurrently
from rollbook.sources.lakehouse import Lakehouse, Progress, StagedTable
from rollbook.sources.parquet_folders import (
    repartition_by_bucket,
    joins_by_bucket,
    read_bucketed,
)
from rollbook.sources.scratch import Scratch

log = logging.getLogger(__name__)

DAYS_PER_BATCH = 31


def backfill(
    lake: Lakehouse,
    landing_df: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
    rules: CleaningRules = STANDARD_RULES,
    days_per_pass: int = DAYS_PER_BATCH,
    landed_days: Sequence[date] | None = None,
) -> list[date]:
    """Load the landed days from ``first_day`` to ``last_day`` into all five tables and return the days loaded.

    Days that are already loaded and unchanged are skipped. Quarantined days are skipped with a warning. Pass
    ``landed_days`` if they are known from the partitions, so that ``landing_df`` is only scanned once.
    """
    days = [
        day
        for day in sorted(landed_days or collect_processing_dates(landing_df))
        if first_day <= day <= last_day
    ]
    batches = _split_into_batches(lake, days, days_per_pass)
    return [
        day
        for batch_days in batches
        for day in _load_batch(lake, landing_df, batch_days, rules)
    ]


def release_day(
    lake: Lakehouse,
    landing_df: DataFrame,
    day: date,
    rules: CleaningRules = STANDARD_RULES,
) -> bool:
    """Release and load a quarantined day without overwriting newer data. Return whether the day was quarantined."""
    if day not in get_days_by_gate_status(lake):
        log.warning("%s is not held back, so there is nothing to release", day)
        return False
    if not _load_batch(
        lake, landing_df, [day], rules, build_gate_progress(day, RELEASED)
    ):
        lake.publish(progress=build_gate_progress(day, RELEASED))
    return True


def merge_days_into_bronze(
    lake: Lakehouse, landing_df: DataFrame, days: Sequence[date]
) -> None:
    """Merge the given landed days into Bronze only. Use ``catch_up`` to propagate them downstream."""
    for batch_days in _split_into_batches(lake, days, DAYS_PER_BATCH):
        with Scratch(lake.spark, "choices") as scratch:
            records = materialise_daily_records(
                lake, landing_df.where(on_days(batch_days)), scratch
            )
            if changed_fingerprints := get_changed_fingerprints(lake, records.rows):
                records, _ = _include_later_days(
                    lake, landing_df, records, batch_days, scratch
                )
                _publish(
                    lake,
                    [_stage_bronze(lake, records, changed_fingerprints)],
                    {BRONZE.name: changed_fingerprints},
                    changed_fingerprints,
                )


def catch_up(
    lake: Lakehouse,
    rules: CleaningRules = STANDARD_RULES,
    days_per_pass: int = DAYS_PER_BATCH,
) -> list[date]:
    """Propagate all pending days from Bronze or Silver to Gold and return those days.

    Days are left pending by an outage, and all days become pending after a layer is rebuilt or repaired. Each
    enrolment resolves to its latest version in either layer, with Bronze taking precedence when the dates are equal.
    """
    stored_days = collect_processing_dates(
        union_all(
            lake.read_or_empty(table).select("processing_date")
            for table in (BRONZE, SILVER)
        )
    )
    eligible_days = [
        day for day in stored_days if day not in get_days_by_gate_status(lake)
    ]
    processed_days = []
    for batch_days in _split_into_batches(
        lake,
        _union_pending_days(_get_pending_days(lake, stored_days, {})),
        days_per_pass,
    ):
        pending_days = _get_pending_days(lake, batch_days, {})
        days_to_read = [day for day in eligible_days if day >= batch_days[0]]
        pending_df = _to_silver(
            lake.read_or_empty(BRONZE).where(on_days(pending_days[SILVER.name])), rules
        )
        newer_silver_df = lake.read_or_empty(SILVER).where(
            F.col("processing_date") > batch_days[0]
        )
        updates_df = drop_stale_rows(
            pending_df, newer_silver_df, KEY_COLUMNS, "processing_date"
        )
        _publish(
            lake,
            _stage_silver_and_gold(
                lake,
                updates_df,
                days_to_read,
                pending_days,
                lake.buckets_for(LOADED_TABLES),
            ),
            pending_days,
        )
        processed_days += batch_days
    return processed_days


def _split_into_batches(
    lake: Lakehouse, days: Sequence[date], days_per_pass: int
) -> list[list[date]]:
    quarantined_days = get_days_by_gate_status(lake)
    for day in set(days).intersection(quarantined_days):
        log.warning("%s is refused: it is held back until it is released", day)
    eligible_days = [day for day in days if day not in quarantined_days]
    return [
        eligible_days[start : start + days_per_pass]
        for start in range(0, len(eligible_days), days_per_pass)
    ]


def _get_pending_days(
    lake: Lakehouse, days: Collection[date], bronze_days: Collection[date]
) -> PendingDays:
    """Return the days each table needs to load, including those to reload because they are pending upstream."""
    silver_days = (set(days) - get_loaded_days(lake, SILVER)).union(bronze_days)
    gold_days = {
        table.name: (set(days) - get_loaded_days(lake, table)) | silver_days
        for table in GOLD_TABLES
    }
    return {BRONZE.name: set(bronze_days), SILVER.name: silver_days} | gold_days


def _union_pending_days(pending_days: PendingDays) -> list[date]:
    return sorted(set().union(*pending_days.values()))


def _load_batch(
    lake: Lakehouse,
    landing_df: DataFrame,
    days: Sequence[date],
    rules: CleaningRules,
    extra_progress: Progress | None = None,
) -> list[date]:
    """Merge a batch of landed days once into each of the five tables and return the days pending for any table.

    For most enrolments the latest daily record is valid and moves from Bronze to Silver as in a daily load. Earlier
    days are searched only for rejected keys. Every step reuses the bucketing of the daily records.
    """
    with Scratch(lake.spark, "choices") as scratch:
        records = materialise_daily_records(
            lake, landing_df.where(on_days(days)), scratch
        )
        changed_fingerprints = get_changed_fingerprints(lake, records.rows)
        pending_days = _get_pending_days(lake, days, changed_fingerprints)
        if not _union_pending_days(pending_days):
            return []
        records, days = _include_later_days(lake, landing_df, records, days, scratch)
        bronze_folder = lake.folder(BRONZE)
        buckets_match = (
            bronze_folder is not None and bronze_folder.buckets == records.buckets
        )
        bronze_df = (
            lake.read_by_bucket(BRONZE) if buckets_match else lake.read_or_empty(BRONZE)
        ).where(on_days(days))
        staged_tables = (
            [_stage_bronze(lake, records, changed_fingerprints)]
            if changed_fingerprints
            else []
        )
        changed_df = (
            _read_staged_bucketed(staged_tables[0]).where(on_days(days))
            if changed_fingerprints
            else bronze_df
        )
        # A hash join on each bucket's rejected keys avoids re-sorting all of its daily records.
        rejected_keys = get_rejected_keys(changed_df, rules).hint("shuffle_hash")
        fallback_versions = _get_silver_source_versions(
            filter_to_enrolments(records.rows, rejected_keys, in_buckets=True),
            filter_to_enrolments(bronze_df, rejected_keys, buckets_match),
        )
        valid_dfs = (
            _to_silver(changed_df, rules),
            get_latest_versions(clean_bronze_rows(fallback_versions, rules)),
        )
        # A union loses bucketing metadata, and materialising the rows takes far less space than shuffling them.
        updates_df = union_all(
            repartition_by_bucket(df, SILVER, records.buckets) for df in valid_dfs
        )
        with joins_by_bucket(lake.spark):
            updates_df = scratch.materialise_in_buckets(
                updates_df, SILVER, records.buckets
            )
        _publish(
            lake,
            staged_tables
            + _stage_silver_and_gold(
                lake, updates_df, days, pending_days, records.buckets
            ),
            pending_days,
            changed_fingerprints,
            extra_progress,
        )
    return _union_pending_days(pending_days)


def _include_later_days(
    lake: Lakehouse,
    landing_df: DataFrame,
    records: DailyRecords,
    days: Sequence[date],
    scratch: Scratch,
) -> tuple[DailyRecords, list[date]]:
    """Extend ``records`` and ``days`` with any days after ``days[0]`` that are already loaded into Bronze."""
    if later_days := [
        day
        for day in get_bronze_fingerprints(lake)
        if day > days[0] and day not in days
    ]:
        records = materialise_daily_records(
            lake, landing_df.where(on_days([*days, *later_days])), scratch
        )
    return records, [*days, *later_days]


def _stage_bronze(
    lake: Lakehouse, records: DailyRecords, changed_days: Collection[date]
) -> StagedTable:
    return lake.stage_upsert(
        BRONZE,
        get_latest_versions(records.rows).where(on_days(changed_days)),
        records.buckets,
    )


def _read_staged_bucketed(staged: StagedTable) -> DataFrame:
    return read_bucketed(staged.rows.sparkSession, staged.table, staged.folder)


def _to_silver(bronze_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the equivalent of ``get_latest_valid_records`` for Bronze rows, skipping ranking if keys are unique."""
    return (
        get_latest_valid_records(bronze_df, rules)
        if count_keys(bronze_df, KEY_COLUMNS).repeated
        else clean_bronze_rows(bronze_df, rules)
    )


def _get_silver_source_versions(daily_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return the versions of the delivered enrolments that sequential daily loads would pass to Silver.

    These are the daily records, plus any rows in ``bronze_df`` dated before the enrolment's first daily record.
    """
    day = F.col("processing_date")
    is_delivered = F.col("delivered")
    sources = ((daily_df, True), (dedupe_daily_records(bronze_df), False))
    versions = union_all(
        df.withColumn("delivered", F.lit(flag)) for df, flag in sources
    )
    first_delivery_date = F.min(F.when(is_delivered, day)).over(
        Window.partitionBy(*KEY_COLUMNS)
    )
    source_versions = versions.withColumn(
        "passed_on", is_delivered | (day < first_delivery_date)
    ).where("passed_on")
    return source_versions.drop("delivered", "passed_on")


def _stage_silver_and_gold(
    lake: Lakehouse,
    updates_df: DataFrame,
    days: Sequence[date],
    pending_days: PendingDays,
    num_buckets: int,
) -> list[StagedTable]:
    staged_silver = (
        [
            lake.stage_upsert(
                SILVER,
                updates_df.where(on_days(pending_days[SILVER.name])),
                num_buckets,
            )
        ]
        if pending_days[SILVER.name]
        else []
    )
    changed_df = (
        _read_staged_bucketed(staged_silver[0])
        if staged_silver
        else lake.read_by_bucket(SILVER)
    ).where(on_days(days))
    gold_tasks = [
        partial(
            stage_gold_table,
            lake,
            table,
            build_gold_rows(changed_df, table).where(on_days(pending_days[table.name])),
            num_buckets,
        )
        for table in GOLD_TABLES
        if pending_days[table.name]
    ]
    return staged_silver + run_concurrently(lake.spark, gold_tasks)


def _publish(
    lake: Lakehouse,
    staged_tables: Sequence[StagedTable],
    pending_days: PendingDays,
    fingerprints: Mapping[date, str] | None = None,
    extra_progress: Progress | None = None,
) -> None:
    lake.publish(
        *staged_tables,
        progress={
            **build_load_progress(lake, staged_tables, pending_days, fingerprints),
            **(extra_progress or {}),
        },
    )
    for staged in staged_tables:
        days = pending_days[staged.table.name]
        log.info(
            "%s to %s: merged into %s: %s",
            min(days),
            max(days),
            staged.table.name,
            staged.metrics,
        )
