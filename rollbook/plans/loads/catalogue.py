"""Catalogue tables for the drop and landing folders, so audits can query them without re-parsing the CSV files.

Timestamps are stored in UTC without a time zone.
"""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.enrolment import EXTRACT_SCHEMA, LANDING
from rollbook.operators.frames import create_small_df
from rollbook.plans.loads.progress import get_ingest_times
from rollbook.sources.drop_folder import DropFolder
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.landing import LandingFolder
from rollbook.table_spec import TableSpec

LOAD_RUNS = TableSpec(
    "load_runs", StructType().add("run_id", "long").add("started_at", "timestamp_ntz")
)
EXTRACT_FILES = TableSpec(
    "extract_files",
    StructType()
    .add("file_id", "long")
    .add("file_name", "string")
    .add("modified_at", "timestamp_ntz")
    .add("header_line", "string"),
)
EXTRACT_LINES = TableSpec(
    "extract_lines",
    StructType()
    .add("line_id", "long")
    .add("file_id", "long")
    .add("line_text", "string"),
)


def catalogue_folders(lake: Lakehouse, drop_dir: str, landing_dir: str) -> None:
    """Overwrite the tables of extract files and headers, data lines, daily load start times and landed rows."""
    drop_folder = DropFolder(lake.spark, drop_dir, EXTRACT_SCHEMA)
    file_id = F.xxhash64("extract_name")
    files_df = drop_folder.listing().withColumns(
        {"file_id": file_id, "file_name": F.col("extract_name")}
    )
    lines_df = drop_folder.lines().withColumns(
        {"file_id": file_id, "line_id": F.monotonically_increasing_id()}
    )
    runs = enumerate(
        (started_at.replace(tzinfo=None) for started_at in get_ingest_times(lake)),
        start=1,
    )
    lake.publish(
        lake.stage_replace(EXTRACT_FILES, files_df),
        lake.stage_replace(EXTRACT_LINES, lines_df),
        lake.stage_replace(
            LOAD_RUNS, create_small_df(lake.spark, runs, LOAD_RUNS.schema)
        ),
        lake.stage_replace(
            LANDING, LandingFolder(lake.spark, landing_dir, EXTRACT_SCHEMA).read()
        ),
    )
