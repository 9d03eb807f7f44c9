"""Daily deduplication and upsert for feeds other than enrolments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.cleaning import drop_missing_required
from rollbook.operators.dedupe import dedupe_by_key
from rollbook.sources.lakehouse import Lakehouse
from rollbook.table_spec import TableSpec

EVENTS = TableSpec(
    "events",
    StructType()
    .add("user_id", "long")
    .add("event_type", "string")
    .add("event_id", "long")
    .add("ts", "timestamp_ntz")
    .add("value", "double")
    .add("props", "string"),
)
LATEST_EVENTS = TableSpec(
    "latest_events",
    StructType([*EVENTS.schema]).add("processing_date", "date"),
    key=("user_id", "event_type"),
    bucketed=True,
)


def load_feed(
    lake: Lakehouse,
    table: TableSpec,
    rows: DataFrame,
    required: Sequence[str],
    prefer: Sequence[Column] = (),
) -> None:
    """Upsert a feed on the table's key as if each ``processing_date`` were loaded in order.

    Rows missing a ``required`` value are dropped, and within a day the first row per key in ``prefer`` order is kept.
    Later days fully overwrite earlier rows, so a single merge of the latest row per key covers all days.
    """
    complete_df = drop_missing_required(rows, required).select(*table.columns)
    latest_df = dedupe_by_key(
        complete_df, table.key, prefer=[F.desc("processing_date"), *prefer]
    )
    lake.upsert(table, latest_df)


def upsert_other_schema(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest event per user and event type, and return the table published to ``output_dir``."""
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    events_df = lake.read(EVENTS).withColumn("processing_date", F.to_date("ts"))
    load_feed(
        lake,
        LATEST_EVENTS,
        events_df,
        required=[*LATEST_EVENTS.key, "ts"],
        prefer=[F.desc("ts")],
    )
    return lake.read(LATEST_EVENTS)
