"""Command-line interface: run ``python -m rollbook <command>``, or pass the same arguments to ``spark-submit``.

Each command is a function that takes a SparkSession and the command's options. Its docstring is used as the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrolment import EXTRACT_SCHEMA, LOADED_TABLES
from rollbook.errors import LoadAbortedError
from rollbook.jobs import JOBS, TABLES, parse_arguments
from rollbook.plans.loads.backfill import backfill, catch_up, release_day
from rollbook.plans.loads.catalogue import catalogue_folders
from rollbook.plans.loads.daily_load import (
    load_bronze,
    load_gold,
    load_silver,
    run_daily_load,
)
from rollbook.plans.loads.gate import DEFAULT_THRESHOLDS
from rollbook.plans.loads.ingest import MIN_ROWS, land_new_extracts, reland_days
from rollbook.plans.loads.refresh import refresh_from_extract
from rollbook.plans.reports.explore import sql_over_layers
from rollbook.session import get_session
from rollbook.sources.csv_files import read_csv_inferred
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.landing import LandingFolder
from rollbook.sources.scratch import job_scratch
from rollbook.streaming.loads import land_extracts, load_extracts, upsert_silver
from rollbook.streaming.monitors import count_defects, track_course_measures


def _run_landing(
    spark: SparkSession, drop: str, landing: str, run_time: datetime, min_rows: int
) -> None:
    """Append the day's new extracts to the landing folder."""
    land_new_extracts(spark, drop, landing, run_time, min_rows)


def _replace_landing_days(
    spark: SparkSession, drop: str, landing: str, days: list[date], min_rows: int
) -> None:
    """Overwrite the given days in the landing folder."""
    reland_days(spark, drop, landing, days, min_rows)


def _load_bronze(
    spark: SparkSession, landing: str, tables: str, run_date: date
) -> None:
    """Merge one day of landing data into Bronze."""
    landing_df = LandingFolder(spark, landing, EXTRACT_SCHEMA).read([run_date])
    load_bronze(Lakehouse(spark, tables), landing_df, run_date)


def _load_silver(spark: SparkSession, tables: str, run_date: date) -> None:
    """Clean one day of Bronze and merge it into Silver."""
    load_silver(Lakehouse(spark, tables), run_date)


def _load_gold(spark: SparkSession, tables: str, run_date: date) -> None:
    """Merge one day of Silver into the star schema."""
    load_gold(Lakehouse(spark, tables), run_date)


def _run_daily_load(
    spark: SparkSession,
    drop: str,
    landing: str,
    tables: str,
    run_time: datetime,
    min_rows: int,
    gate: bool,
) -> None:
    """Ingest the day's extracts and load them through all layers."""
    thresholds = DEFAULT_THRESHOLDS if gate else None
    run_daily_load(
        Lakehouse(spark, tables),
        drop,
        landing,
        run_time,
        min_rows=min_rows,
        limits=thresholds,
    )


def _backfill(
    spark: SparkSession, landing: str, tables: str, first_day: date, last_day: date
) -> None:
    """Backfill a date range from the landing folder."""
    folder = LandingFolder(spark, landing, EXTRACT_SCHEMA)
    days = [day for day in folder.days() if day >= first_day]
    backfill(
        Lakehouse(spark, tables),
        folder.read(days),
        first_day,
        last_day,
        landed_days=days,
    )


def _release_day(spark: SparkSession, landing: str, tables: str, day: date) -> None:
    """Load a day blocked by the quality gate, without overwriting data from later days."""
    folder = LandingFolder(spark, landing, EXTRACT_SCHEMA)
    release_day(
        Lakehouse(spark, tables),
        folder.read(landed_day for landed_day in folder.days() if landed_day >= day),
        day,
    )


def _catch_up(spark: SparkSession, tables: str) -> None:
    """Load pending days from Bronze or Silver through to Gold."""
    catch_up(Lakehouse(spark, tables))


def _run_full_refresh(
    spark: SparkSession, extract: str, tables: str, run_date: date
) -> None:
    """Rebuild all tables from one extract."""
    refresh_from_extract(Lakehouse(spark, tables), extract, run_date)


def _stream_landing(
    spark: SparkSession, drop: str, landing: str, checkpoint: str, max_files: int | None
) -> None:
    """Ingest all unprocessed extracts into the landing folder."""
    land_extracts(spark, drop, landing, checkpoint, max_files)


def _stream_load(spark: SparkSession, drop: str, tables: str, checkpoint: str) -> None:
    """Load all unprocessed extracts through all layers."""
    load_extracts(Lakehouse(spark, tables), drop, checkpoint)


def _stream_silver(
    spark: SparkSession, landing: str, tables: str, checkpoint: str
) -> None:
    """Merge unprocessed landing rows into Silver."""
    upsert_silver(
        Lakehouse(spark, tables),
        LandingFolder(spark, landing, EXTRACT_SCHEMA),
        checkpoint,
    )


def _stream_quality(
    spark: SparkSession,
    landing: str,
    tables: str,
    checkpoint: str,
    max_files: int | None,
) -> None:
    """Update the defect counts from unprocessed landing rows."""
    folder = LandingFolder(spark, landing, EXTRACT_SCHEMA)
    count_defects(
        Lakehouse(spark, tables), folder, checkpoint, max_files_per_batch=max_files
    )


def _stream_measures(
    spark: SparkSession, feed: str, tables: str, checkpoint: str, max_files: int | None
) -> None:
    """Merge unprocessed Silver files into the fact table and the course measures."""
    track_course_measures(Lakehouse(spark, tables), feed, checkpoint, max_files)


def _build_catalogue(spark: SparkSession, drop: str, landing: str, tables: str) -> None:
    """Store the drop and landing folders as tables for the audits."""
    catalogue_folders(Lakehouse(spark, tables), drop, landing)


def _register_tables(spark: SparkSession, tables: str, namespace: str) -> None:
    """Register the five tables in the session catalog. Later loads keep the entries up to date."""
    Lakehouse(spark, tables).name_tables(LOADED_TABLES, namespace)


def _preview_extract(spark: SparkSession, extract: str) -> None:
    """Show the inferred schema and the first rows of an extract."""
    extract_df = read_csv_inferred(spark, extract)
    extract_df.printSchema()
    extract_df.show()


def _run_sql(spark: SparkSession, statement: str, tables: str, out: str | None) -> None:
    """Run a SQL statement against the stored tables."""
    _write_or_show(sql_over_layers(spark, tables, statement, TABLES), out)


def _run_job(
    spark: SparkSession,
    job: str,
    tables: str,
    param: list[str],
    publish_to: str | None,
    out: str | None,
) -> None:
    """Run a report, audit, repair or model by name."""
    if publish_to and "output_dir" not in inspect.signature(JOBS[job]).parameters:
        raise SystemExit(f"{job} stores no table, so it takes no --publish-to")
    try:
        kwargs = parse_arguments(JOBS[job], param)
    except ValueError as error:
        raise SystemExit(f"{job}: {error}") from error
    _write_or_show(
        JOBS[job](
            spark, tables, **kwargs | ({"output_dir": publish_to} if publish_to else {})
        ),
        out,
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(100, truncate=60)


_COMMANDS = {
    "daily-load": _run_daily_load,
    "land": _run_landing,
    "bronze": _load_bronze,
    "silver": _load_silver,
    "gold": _load_gold,
    "reland": _replace_landing_days,
    "backfill": _backfill,
    "release": _release_day,
    "catch-up": _catch_up,
    "refresh": _run_full_refresh,
    "stream-landing": _stream_landing,
    "stream-load": _stream_load,
    "stream-silver": _stream_silver,
    "stream-quality": _stream_quality,
    "stream-measures": _stream_measures,
    "catalogue": _build_catalogue,
    "name-tables": _register_tables,
    "peek": _preview_extract,
    "sql": _run_sql,
    "run": _run_job,
}

_POSITIONAL_ARGS = {
    "statement": {"help": "Spark SQL that uses the tables by their names"},
    "job": {"choices": list(JOBS), "metavar": "job", "help": "one of %(choices)s"},
}


def _options(now: datetime) -> dict[str, dict]:
    return {
        "drop": {
            "required": True,
            "help": "folder into which the extracts are dropped",
        },
        "landing": {"required": True, "help": "landing folder"},
        "tables": {
            "required": True,
            "help": "folder of the Bronze, Silver and Gold tables",
        },
        "checkpoint": {
            "required": True,
            "help": "folder in which the stream records its progress",
        },
        "extract": {"required": True, "help": "CSV file or folder"},
        "feed": {
            "required": True,
            "help": "folder into which Silver rows arrive as Parquet files",
        },
        "run_time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "in UTC unless it has a zone (now)",
        },
        "run_date": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "processing date (today in UTC)",
        },
        "day": {"type": date.fromisoformat, "required": True},
        "days": {"type": date.fromisoformat, "nargs": "+", "required": True},
        "first_day": {"type": date.fromisoformat, "default": date.min},
        "last_day": {"type": date.fromisoformat, "default": date.max},
        "min_rows": {
            "type": int,
            "default": MIN_ROWS,
            "help": "skip extracts with fewer data rows (%(default)s)",
        },
        "gate": {
            "action": "store_true",
            "help": "fail if the day has too many missing keys or too few rows",
        },
        "max_files": {
            "type": int,
            "help": "most files in one micro-batch (all that are waiting)",
        },
        "namespace": {
            "required": True,
            "help": "catalog namespace, which is created if it is missing",
        },
        "param": {
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "an argument of the job: a date, text, or JSON for numbers, lists, selections and rules",
        },
        "publish_to": {
            "help": "where the job's tables go; the --tables folder changes them in place (scratch)"
        },
        "out": {
            "help": "write the result to this new Parquet folder instead of showing its first rows"
        },
    }


def _build_parser(now: datetime) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Load and report on course enrolments."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    options = _options(now)
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters)[1:]:
            if parameter in _POSITIONAL_ARGS:
                subparser.add_argument(parameter, **_POSITIONAL_ARGS[parameter])
            else:
                subparser.add_argument(
                    "--" + parameter.replace("_", "-"), **options[parameter]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser(datetime.now(UTC)).parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = get_session(f"rollbook {command}")
    try:
        with job_scratch(spark):
            _COMMANDS[command](spark, **options)
    except LoadAbortedError as error:
        raise SystemExit(f"refused: {error}") from error
