"""Track load progress: ingested extracts, days held by the quality gate, and days merged into each table.

A checkpoint is published together with its merge, so it exists if and only if the merge was committed. It identifies
the input that was consumed and is valid only while that input is unchanged:

- Bronze records a fingerprint of each day's rows. A day with new or changed rows becomes pending again.
- Silver and Gold record the version of the upstream layer. A load that changes that layer invalidates only the days it
  loaded. Any other change, such as a rebuild or a repair, invalidates all days.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.enrolment import BRONZE, EXTRACT_COLUMNS, GOLD_TABLES, SILVER
from rollbook.errors import QualityGateError
from rollbook.sources.lakehouse import Lakehouse, Progress, StagedTable
from rollbook.table_spec import TableSpec

HELD = "held"
PASSED = "passed"
RELEASED = "released"

# The days that a load merges into each table, keyed by table name.
PendingDays = Mapping[str, Collection[date]]

_PICKUP = "pickup/"
_GATE = "gate/"
_LANDED = f"loaded/{BRONZE.name}"
_SOURCES = {SILVER.name: BRONZE} | {table.name: SILVER for table in GOLD_TABLES}


def fingerprints(choices: DataFrame) -> dict[date, str]:
    """Compute a fingerprint of each day's deduplicated records, independent of row and file order."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*EXTRACT_COLUMNS, *map(F.isnull, EXTRACT_COLUMNS))
    digests_df = (
        BRONZE.conform(choices)
        .groupBy("processing_date")
        .agg(F.count("*"), F.hex(F.bit_xor(row_hash)))
    )
    return {
        day: f"{row_count} rows, {digest}"
        for day, row_count, digest in digests_df.collect()
    }


def get_bronze_fingerprints(lake: Lakehouse) -> dict[date, str]:
    """Return the fingerprint recorded for each day when it was loaded into Bronze."""
    return {
        date.fromisoformat(day): fingerprint
        for day, fingerprint in lake.progress.get(_LANDED, {}).items()
    }


def get_changed_fingerprints(lake: Lakehouse, choices: DataFrame) -> dict[date, str]:
    """Return the fingerprints of days in ``choices`` that are new or have changed since they were loaded into Bronze."""
    bronze_fingerprints = get_bronze_fingerprints(lake)
    return {
        day: fingerprint
        for day, fingerprint in fingerprints(choices).items()
        if bronze_fingerprints.get(day) != fingerprint
    }


def get_loaded_days(lake: Lakehouse, table: TableSpec) -> set[date]:
    """Return the days for which a Silver or Gold table is up to date with its upstream layer."""
    checkpoint = lake.progress.get(f"loaded/{table.name}")
    is_current = checkpoint and checkpoint["source"] == _get_table_version(
        lake, _SOURCES[table.name]
    )
    return set(map(date.fromisoformat, checkpoint["days"])) if is_current else set()


def build_load_progress(
    lake: Lakehouse,
    staged_tables: Sequence[StagedTable],
    pending_days: PendingDays,
    new_fingerprints: Mapping[date, str] | None = None,
    afresh: bool = False,
) -> Progress:
    """Build the checkpoints to publish with the merges of ``pending_days``, including Bronze's ``new_fingerprints``.

    Set ``afresh`` to discard all previously recorded days when the tables have been replaced.
    """
    bronze_fingerprints = ({} if afresh else get_bronze_fingerprints(lake)) | dict(
        new_fingerprints or {}
    )
    checkpoints = {
        _LANDED: {
            str(day): fingerprint for day, fingerprint in bronze_fingerprints.items()
        }
    }
    versions = {staged.table.name: staged.folder.version for staged in staged_tables}
    for table in (SILVER, *GOLD_TABLES):
        source = _SOURCES[table.name]
        up_to_date_days = (
            set()
            if afresh
            else get_loaded_days(lake, table) - set(pending_days.get(source.name, ()))
        )
        checkpoints[f"loaded/{table.name}"] = {
            "source": versions.get(source.name) or _get_table_version(lake, source),
            "days": sorted(
                map(str, up_to_date_days.union(pending_days.get(table.name, ())))
            ),
        }
    return checkpoints


def build_gate_progress(day: date, status: str) -> Progress:
    """Build the checkpoint for a day's quality gate status: held, passed or released."""
    return {f"{_GATE}{day}": status}


def get_days_by_gate_status(lake: Lakehouse, status: str = HELD) -> list[date]:
    """Return the days with the given quality gate status, in ascending order."""
    keys = [
        key
        for key, value in lake.progress.items()
        if key.startswith(_GATE) and value == status
    ]
    return sorted(date.fromisoformat(key.removeprefix(_GATE)) for key in keys)


def check_days_not_held(lake: Lakehouse, days: Collection[date]) -> None:
    """Raise ``QualityGateError`` if any of the days is held by the quality gate."""
    if held_days := [str(day) for day in get_days_by_gate_status(lake) if day in days]:
        raise QualityGateError(
            f"{', '.join(held_days)} is held back until it is released"
        )


def build_ingest_progress(run_time: datetime, landed_row_count: int) -> Progress:
    """Build the checkpoint to publish once a run has ingested its extracts."""
    return {_PICKUP + run_time.isoformat(): {"landed_rows": landed_row_count}}


def get_ingest_times(lake: Lakehouse) -> list[datetime]:
    """Return the start time of every run that has ingested its extracts, in ascending order."""
    keys = [key for key in lake.progress if key.startswith(_PICKUP)]
    return sorted(datetime.fromisoformat(key.removeprefix(_PICKUP)) for key in keys)


def _get_table_version(lake: Lakehouse, table: TableSpec) -> str | None:
    folder = lake.folder(table)
    return folder and folder.version
