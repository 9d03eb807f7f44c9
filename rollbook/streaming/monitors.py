"""Streaming jobs that maintain small summary tables for dashboards and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.enrolment import FACT, REQUIRED_COLUMNS, SILVER, STANDARD_RULES
from rollbook.functions.compare import any_null, any_of
from rollbook.functions.parsing import parse_date
from rollbook.plans.gold_model import compute_course_measures
from rollbook.plans.layers import DATE_COLUMNS, get_latest_versions
from rollbook.sources.file_streams import create_file_stream_reader
from rollbook.sources.lakehouse import Lakehouse, StagedTable
from rollbook.sources.landing import LandingFolder
from rollbook.streaming.micro_batches import publish_batches, check_batch_not_held
from rollbook.table_spec import TableSpec

QUALITY_COUNTS = TableSpec(
    "quality_counts",
    StructType()
    .add("processing_date", "date")
    .add("course_id", "string")
    .add("landed_rows", "long")
    .add("missing_required", "long")
    .add("unparsable_dates", "long")
    .add("reversed_dates", "long"),
    key=("processing_date", "course_id"),
    null_keys_match=True,
)

COURSE_MEASURES = TableSpec(
    "course_measures",
    StructType()
    .add("course_id", "string")
    .add("total_students", "long")
    .add("average_score", "double")
    .add("average_completion_days", "double")
    .add("average_quiz_score", "double"),
    key=("course_id",),
)


def count_defects(
    lake: Lakehouse,
    landing: LandingFolder,
    checkpoint_dir: str,
    date_format: str = STANDARD_RULES.date_format,
    max_files_per_batch: int | None = None,
    state_partitions: int = 8,
) -> None:
    """Update ``quality_counts`` with counts of landed rows with missing keys or invalid dates, per day and course.

    There is no watermark, so late-arriving rows are always counted. The state is one small row per day and course, and
    each batch upserts only the counts that changed.
    """
    parsed_dates = {
        f"parsed_{name}": parse_date(F.col(name), date_format) for name in DATE_COLUMNS
    }
    has_unparsable_date = any_of(
        F.isnotnull(name) & F.isnull(f"parsed_{name}") for name in DATE_COLUMNS
    )
    counts_df = (
        landing.read_stream(max_files_per_batch)
        .withColumns(parsed_dates)
        .groupBy(*QUALITY_COUNTS.key)
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_if(any_null(REQUIRED_COLUMNS)).alias("missing_required"),
            F.count_if(has_unparsable_date).alias("unparsable_dates"),
            F.count_if(
                F.col("parsed_completion_date") < F.col("parsed_enrollment_date")
            ).alias("reversed_dates"),
        )
    )

    def stage_batch(updated_counts_df: DataFrame) -> list[StagedTable]:
        return [lake.stage_upsert(QUALITY_COUNTS, updated_counts_df)]

    publish_batches(counts_df, lake, checkpoint_dir, stage_batch, state_partitions)


def track_course_measures(
    lake: Lakehouse,
    silver_feed_dir: str,
    checkpoint_dir: str,
    max_files_per_batch: int | None = None,
) -> None:
    """Upsert a stream of Silver Parquet files into the fact table, recomputing ``course_measures`` for each batch.

    The merge scans the fact table once, and the measures read four columns of its output. Maintaining running sums
    instead would read just as much to find the replaced facts to subtract, and one extreme value would permanently
    corrupt a sum.
    """

    def stage_batch(batch_df: DataFrame) -> list[StagedTable]:
        check_batch_not_held(lake, batch_df)
        staged_facts = lake.stage_upsert(
            FACT, get_latest_versions(batch_df.select(*FACT.columns))
        )
        return [
            staged_facts,
            lake.stage_replace(
                COURSE_MEASURES, compute_course_measures(staged_facts.rows)
            ),
        ]

    silver_df = create_file_stream_reader(
        lake.spark, SILVER.schema, max_files_per_batch
    ).parquet(silver_feed_dir)
    publish_batches(silver_df, lake, checkpoint_dir, stage_batch)
    if not lake.exists(COURSE_MEASURES):
        lake.replace(COURSE_MEASURES, compute_course_measures(lake.read_or_empty(FACT)))
