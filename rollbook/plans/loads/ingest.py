"""Ingest extracts from the drop folder into the landing folder."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrolment import EXTRACT_SCHEMA
from rollbook.operators.frames import union_all
from rollbook.plans.layers import add_processing_date
from rollbook.sources.drop_folder import DropFolder, as_utc, utc_midnight
from rollbook.sources.landing import LandingFolder

log = logging.getLogger(__name__)

# An extract with fewer data rows than this is treated as a failed export.
MIN_ROWS = 2


@dataclass(frozen=True)
class IngestReport:
    """Data row counts for each extract in a run, split into those landed and those skipped for too few rows."""

    landed: Mapping[str, int]
    skipped: Mapping[str, int]


def land_new_extracts(
    spark: SparkSession,
    drop_dir: str,
    landing_dir: str,
    run_time: datetime,
    min_rows: int = MIN_ROWS,
) -> IngestReport:
    """Append the extracts modified between UTC midnight and ``run_time`` to that day's landing partition.

    Fields are stored as raw strings so that nothing is lost before they are cast on read. Landing is append-only:
    a second run on the same day ingests the earlier extracts again, and the Bronze load removes the duplicates.
    """
    day = as_utc(run_time).date()
    extracts_df, report = _read_day_extracts(spark, drop_dir, day, run_time, min_rows)
    if report.landed:
        LandingFolder(spark, landing_dir, EXTRACT_SCHEMA).append(extracts_df)
    return report


def reland_days(
    spark: SparkSession,
    drop_dir: str,
    landing_dir: str,
    days: Iterable[date],
    min_rows: int = MIN_ROWS,
) -> dict[date, IngestReport]:
    """Overwrite each day's landing partition with all extracts modified at any time on that day.

    This undoes duplicate ingestion and recovers extracts that arrived after the day's last run. A day with no usable
    extract is left unchanged, so emptying the drop folder cannot erase the history.
    """
    extracts_by_day = {
        day: _read_day_extracts(
            spark, drop_dir, day, utc_midnight(day + timedelta(days=1)), min_rows
        )
        for day in days
    }
    replacement_dfs = [df for df, report in extracts_by_day.values() if report.landed]
    if replacement_dfs:
        LandingFolder(spark, landing_dir, EXTRACT_SCHEMA).replace_days(
            union_all(replacement_dfs)
        )
    return {day: report for day, (_, report) in extracts_by_day.items()}


def _read_day_extracts(
    spark: SparkSession, drop_dir: str, day: date, until: datetime, min_rows: int
) -> tuple[DataFrame, IngestReport]:
    extracts = DropFolder(spark, drop_dir, EXTRACT_SCHEMA, utc_midnight(day), until)
    row_counts = extracts.row_counts()
    report = IngestReport(
        landed={
            name: row_count
            for name, row_count in row_counts.items()
            if row_count >= min_rows
        },
        skipped={
            name: row_count
            for name, row_count in row_counts.items()
            if row_count < min_rows
        },
    )
    log.info(
        "%s: landing %d rows from %d extracts",
        day,
        sum(report.landed.values()),
        len(report.landed),
    )
    for name, row_count in report.skipped.items():
        log.warning("%s: skipping %s, which has %d data rows", day, name, row_count)
    return add_processing_date(extracts.read(skip=report.skipped), day), report
