"""Incremental loads built on file streams.

Each call processes the files not yet recorded in its checkpoint and returns when none are pending, so it can run on
any schedule. No time window is involved, so no file is missed or processed twice. Each micro-batch rewrites its target
tables, so let files accumulate between calls. A batch containing a date held by the quality gate fails the stream,
which retries that batch once the date is released.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrolment import (
    EXTRACT_SCHEMA,
    GOLD_TABLES,
    LOADED_TABLES,
    SILVER,
    STANDARD_RULES,
    CleaningRules,
)
from rollbook.operators.cleaning import cast_to_schema
from rollbook.plans.layers import (
    clean_bronze_rows,
    dedupe_daily_records,
    build_gold_rows,
    get_latest_valid_records,
    get_latest_versions,
)
from rollbook.session import run_concurrently
from rollbook.sources.drop_folder import DropFolder
from rollbook.sources.lakehouse import Lakehouse, StagedTable
from rollbook.sources.landing import LandingFolder
from rollbook.sources.scratch import Scratch
from rollbook.streaming.micro_batches import (
    run_available_now,
    publish_batches,
    check_batch_not_held,
)


def land_extracts(
    spark: SparkSession,
    drop_dir: str,
    landing_dir: str,
    checkpoint_dir: str,
    max_files_per_batch: int | None = None,
) -> None:
    """Append every new extract, even if undersized or late, to the landing partition for its modification date."""
    extracts_df = DropFolder(spark, drop_dir, EXTRACT_SCHEMA).read_stream(
        max_files_per_batch
    )
    landing = LandingFolder(spark, landing_dir, EXTRACT_SCHEMA)
    run_available_now(
        landing.stream_writer(
            extracts_df.withColumnRenamed("modified_on", "processing_date")
        ),
        checkpoint_dir,
    )


def load_extracts(
    lake: Lakehouse,
    drop_dir: str,
    checkpoint_dir: str,
    rules: CleaningRules = STANDARD_RULES,
) -> None:
    """Load every new extract into Bronze, Silver and Gold, using its modification date as the processing date.

    A batch may span several days, which are applied in date order. Days should arrive complete and in order, since a
    later batch overwrites an earlier one. Each batch publishes all five tables atomically.
    """
    raw_df = (
        DropFolder(lake.spark, drop_dir, EXTRACT_SCHEMA)
        .read_stream()
        .drop("extract_name")
    )
    typed_df = cast_to_schema(raw_df, EXTRACT_SCHEMA).withColumnRenamed(
        "modified_on", "processing_date"
    )
    publish_batches(
        typed_df, lake, checkpoint_dir, partial(_stage_all_tables, lake, rules)
    )
    lake.create_missing(LOADED_TABLES)


def upsert_silver(
    lake: Lakehouse,
    landing: LandingFolder,
    checkpoint_dir: str,
    rules: CleaningRules = STANDARD_RULES,
) -> None:
    """Deduplicate new landing rows per day and upsert each enrolment's latest valid record into Silver.

    Days should arrive complete and in order, since a later batch overwrites an earlier one.
    """

    def stage_batch(batch: DataFrame) -> list[StagedTable]:
        check_batch_not_held(lake, batch)
        return [lake.stage_upsert(SILVER, get_latest_valid_records(batch, rules))]

    publish_batches(landing.read_stream(), lake, checkpoint_dir, stage_batch)


def _stage_all_tables(
    lake: Lakehouse, rules: CleaningRules, batch: DataFrame
) -> list[StagedTable]:
    with Scratch(lake.spark, "batch") as scratch:
        deduped_df = scratch.materialise(dedupe_daily_records(batch))
        check_batch_not_held(lake, deduped_df)
        cleaned_df = scratch.materialise(
            get_latest_versions(clean_bronze_rows(deduped_df, rules))
        )
        source_dfs = [
            get_latest_versions(deduped_df),
            cleaned_df,
            *(build_gold_rows(cleaned_df, table) for table in GOLD_TABLES),
        ]
        upsert_tasks = [
            partial(lake.stage_upsert, *args)
            for args in zip(LOADED_TABLES, source_dfs, strict=True)
        ]
        return run_concurrently(lake.spark, upsert_tasks)
