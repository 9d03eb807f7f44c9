"""Load one day of extracts through Bronze and Silver into the star schema.

Stages exchange data only through stored tables and checkpoint their progress as they publish, so an interrupted load
can be resumed by rerunning it with the same arguments. Rerunning a stage for a day merges that day's current rows.
Every stage rejects a day that is held by the quality gate.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.enrolment import (
    BRONZE,
    EXTRACT_SCHEMA,
    FACT,
    GOLD_TABLES,
    KEY_COLUMNS,
    LOADED_TABLES,
    REQUIRED_COLUMNS,
    SILVER,
    STANDARD_RULES,
    CleaningRules,
)
from rollbook.errors import MergeConflictError
from rollbook.operators.cleaning import drop_missing_required
from rollbook.operators.dedupe import count_keys
from rollbook.operators.frames import union_all
from rollbook.operators.merge import MergeMetrics
from rollbook.plans.gold_model import read_joined_star
from rollbook.plans.layers import (
    clean_bronze_rows,
    dedupe_daily_records,
    build_gold_rows,
    get_latest_versions,
    on_days,
)
from rollbook.plans.loads.choices import materialise_daily_records
from rollbook.plans.loads.gate import QualityThresholds, check_landed_day
from rollbook.plans.loads.ingest import MIN_ROWS, land_new_extracts
from rollbook.plans.loads.progress import (
    get_loaded_days,
    build_load_progress,
    get_changed_fingerprints,
    build_ingest_progress,
    get_ingest_times,
    check_days_not_held,
)
from rollbook.session import run_concurrently
from rollbook.sources.drop_folder import as_utc
from rollbook.sources.lakehouse import Lakehouse, StagedTable
from rollbook.sources.landing import LandingFolder
from rollbook.sources.parquet_folders import repartition_by_bucket
from rollbook.sources.scratch import Scratch
from rollbook.table_spec import TableSpec

log = logging.getLogger(__name__)

# Metrics for each merge executed by a call, keyed by table name. Previously completed merges are omitted.
LoadReport = dict[str, MergeMetrics]


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed stage and the delay before each retry."""

    times: int = 2
    pause_seconds: float = 120


DEFAULT_RETRY = RetryPolicy()
NO_RETRY = RetryPolicy(times=0)


def run_daily_load(
    lake: Lakehouse,
    drop_dir: str,
    landing_dir: str,
    run_time: datetime,
    rules: CleaningRules = STANDARD_RULES,
    retry: RetryPolicy = DEFAULT_RETRY,
    min_rows: int = MIN_ROWS,
    limits: QualityThresholds | None = None,
) -> LoadReport:
    """Ingest the day's new extracts and load that landing partition, if it has rows, into all five tables.

    Every stage derives its date from ``run_time``, so the processing date stays fixed if the load runs past midnight.
    If ``limits`` is set, a day that breaches them is landed but held, and ``QualityGateError`` is raised.
    """
    run_time = as_utc(run_time)
    day = run_time.date()
    if run_time not in get_ingest_times(lake):
        ingest_report = land_new_extracts(
            lake.spark, drop_dir, landing_dir, run_time, min_rows
        )
        lake.publish(
            progress=build_ingest_progress(run_time, sum(ingest_report.landed.values()))
        )
    landing = LandingFolder(lake.spark, landing_dir, EXTRACT_SCHEMA)
    if day not in landing.days():
        log.warning("%s: nothing has landed", day)
        lake.create_missing(LOADED_TABLES)
        return {}
    if limits:
        check_landed_day(lake, landing, day, limits)
    return load_day(lake, landing.read([day]), day, rules, retry)


def run_schedule(
    lake: Lakehouse,
    drop_dir: str,
    landing_dir: str,
    runs_df: DataFrame,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> DataFrame:
    """Run the daily load for each ``run_id`` and ``started_at`` in a schedule, in chronological order.

    Returns the joined star schema with the ``first_run_id`` that inserted each fact, or null for pre-existing facts.
    """
    keys_by_run = [
        lake.read_or_empty(FACT).select(*KEY_COLUMNS, F.lit(-1).alias("turn"))
    ]
    schedule = sorted(runs_df.select("started_at", "run_id").collect())
    for run_index, (started_at, _) in enumerate(schedule):
        if FACT.name in run_daily_load(
            lake, drop_dir, landing_dir, started_at, retry=retry
        ):
            merged_df = lake.read(FACT).where(on_days([as_utc(started_at).date()]))
            keys_by_run.append(
                merged_df.select(*KEY_COLUMNS, F.lit(run_index).alias("turn"))
            )
    lake.create_missing(LOADED_TABLES)
    run_ids = F.lit([run_id for _, run_id in schedule]).cast("array<long>")
    bucketed_keys_df = repartition_by_bucket(
        union_all(keys_by_run), FACT, lake.folder(FACT).buckets
    )
    return read_joined_star(
        lake,
        bucketed_keys_df.groupBy(*KEY_COLUMNS).agg(
            F.get(run_ids, F.min("turn")).alias("first_run_id")
        ),
    )


def load_day(
    lake: Lakehouse,
    landed: DataFrame,
    day: date,
    rules: CleaningRules = STANDARD_RULES,
    retry: RetryPolicy = DEFAULT_RETRY,
    stop_after: TableSpec = LOADED_TABLES[-1],
) -> LoadReport:
    """Load one day of ``landed`` through Bronze, Silver and Gold, up to and including the ``stop_after`` table.

    Each stage starts after the previous one succeeds, and is skipped if it has already processed all of its input.
    """
    check_days_not_held(lake, [day])
    tables = LOADED_TABLES[: LOADED_TABLES.index(stop_after) + 1]
    report = _with_retry(partial(load_bronze, lake, landed, day), retry)
    if SILVER in tables and day not in get_loaded_days(lake, SILVER):
        report |= _with_retry(partial(load_silver, lake, day, rules), retry)
    if pending_tables := [
        table
        for table in tables
        if table in GOLD_TABLES and day not in get_loaded_days(lake, table)
    ]:
        report |= _with_retry(partial(load_gold, lake, day, pending_tables), retry)
    return report


def load_bronze(lake: Lakehouse, landed: DataFrame, day: date) -> LoadReport:
    """Upsert one row per enrolment from one day of ``landed`` into Bronze, without validation.

    Rows with a null id never match, so the merge is skipped if Bronze has already loaded exactly these rows.
    """
    check_days_not_held(lake, [day])
    with Scratch(lake.spark, "choices") as scratch:
        deduped_df, buckets = materialise_daily_records(
            lake, landed.where(on_days([day])), scratch
        )
        if not (changed_fingerprints := get_changed_fingerprints(lake, deduped_df)):
            log.info("%s: nothing has landed that Bronze lacks", day)
            lake.create_missing([BRONZE])
            return {}
        return _publish(
            lake,
            day,
            [lake.stage_upsert(BRONZE, deduped_df, buckets)],
            changed_fingerprints,
        )


def load_silver(
    lake: Lakehouse, day: date, rules: CleaningRules = STANDARD_RULES
) -> LoadReport:
    """Clean one day of Bronze rows and upsert them into Silver.

    Invalid rows are dropped, leaving the enrolment's existing Silver row unchanged.
    """
    check_days_not_held(lake, [day])
    changed_df = lake.read_by_bucket(BRONZE).where(on_days([day]))
    counts = count_keys(changed_df, KEY_COLUMNS)
    complete_df = drop_missing_required(
        dedupe_daily_records(changed_df) if counts.repeated else changed_df,
        REQUIRED_COLUMNS,
    )
    merge_task = partial(
        lake.stage_upsert,
        SILVER,
        clean_bronze_rows(complete_df, rules),
        lake.buckets_for(LOADED_TABLES),
    )
    staged, complete_count = run_concurrently(
        lake.spark, [merge_task, complete_df.count]
    )
    row_counts = (counts.rows, counts.keys, complete_count)
    log.info(
        "%s: %d Bronze rows, %d without duplicates, %d with all required columns",
        day,
        *row_counts,
    )
    return _publish(lake, day, [staged])


def load_gold(
    lake: Lakehouse, day: date, tables: Sequence[TableSpec] = GOLD_TABLES
) -> LoadReport:
    """Upsert one day of Silver rows into both dimensions and then the fact table.

    The three merges are staged and validated concurrently, and none is published unless all succeed.
    """
    check_days_not_held(lake, [day])
    changed_df = lake.read_by_bucket(SILVER).where(on_days([day]))
    buckets = lake.buckets_for(LOADED_TABLES)
    merge_tasks = [
        partial(
            stage_gold_table, lake, table, build_gold_rows(changed_df, table), buckets
        )
        for table in tables
    ]
    return _publish(lake, day, run_concurrently(lake.spark, merge_tasks))


def stage_gold_table(
    lake: Lakehouse, table: TableSpec, rows: DataFrame, buckets: int | None = None
) -> StagedTable:
    """Stage an upsert of the ``build_gold_rows`` output for a table, with one source row per key.

    Silver has duplicate keys only if rebuilt from a Bronze table that has them. Facts are deduplicated only then.
    """
    try:
        return lake.stage_upsert(table, rows, buckets)
    except MergeConflictError as conflict:
        log.warning(
            "%s takes the least of each enrolment's rows, as %s", table.name, conflict
        )
        return lake.stage_upsert(table, get_latest_versions(rows), buckets)


def _publish(
    lake: Lakehouse,
    day: date,
    staged_tables: Sequence[StagedTable],
    landed: dict[date, str] | None = None,
) -> LoadReport:
    for staged in staged_tables:
        lake.publish(
            staged,
            progress=build_load_progress(
                lake, [staged], {staged.table.name: [day]}, landed
            ),
        )
        log.info("%s: merged into %s: %s", day, staged.table.name, staged.metrics)
    return {staged.table.name: staged.metrics for staged in staged_tables}


def _with_retry(stage: Callable[[], LoadReport], retry: RetryPolicy) -> LoadReport:
    for _ in range(retry.times):
        try:
            return stage()
        except Exception:
            log.exception(
                "a stage failed and is tried again in %s seconds", retry.pause_seconds
            )
            time.sleep(retry.pause_seconds)
    return stage()
