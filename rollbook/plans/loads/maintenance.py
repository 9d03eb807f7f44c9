"""One-off jobs that rebuild or repair a whole table.

Each reads ``tables_dir`` and publishes to ``output_dir``, which defaults to a new scratch folder. Set it to
``tables_dir`` to update the table in place; the previous version stays readable until the new one is complete.
Run ``catch_up`` afterwards to propagate Bronze or Silver changes to Gold.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rollbook.enrolment import (
    BRONZE,
    FACT,
    KEY_COLUMNS,
    LANDING,
    SCORE_WEIGHTS,
    SILVER,
    STANDARD_RULES,
    CleaningRules,
)
from rollbook.functions.metrics import IN_PROGRESS, performance_score
from rollbook.operators.dedupe import dedupe_by_key
from rollbook.plans.layers import (
    clean_bronze_rows,
    collect_processing_dates,
    distinct_enrolment_rows,
    on_days,
)
from rollbook.plans.loads.progress import get_days_by_gate_status, build_load_progress
from rollbook.sources.lakehouse import Lakehouse
from rollbook.table_spec import TableSpec

# Sentinel completion date that a legacy load wrote for unfinished courses.
PLACEHOLDER_COMPLETION = date(9999, 12, 31)

_RENAMED = {"course_completion_rate": "completion_timeliness"}

# Use a separate table so that loads and reports keep working on the old one until they are migrated.
MIGRATED_FACT = TableSpec(
    "fact_enrolment_v2",
    StructType(
        [
            StructField(
                _RENAMED.get(field.name, field.name), field.dataType, field.nullable
            )
            for field in FACT.schema
        ]
    ),
    KEY_COLUMNS,
)


def rebuild_bronze_from_landing(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild Bronze from the full landing history, keeping the latest record per enrolment, valid or not.

    Days held by the quality gate are excluded.
    """
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    eligible_df = lake.read(LANDING).where(~on_days(get_days_by_gate_status(lake)))
    return lake.replace(
        BRONZE,
        dedupe_by_key(eligible_df, KEY_COLUMNS, prefer=[F.desc("processing_date")]),
    )


def rebuild_silver_from_bronze(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = STANDARD_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild Silver by cleaning every distinct Bronze row. Required after the ``rules`` change."""
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    bronze_df = lake.read(BRONZE)
    staged = lake.stage_replace(
        SILVER, clean_bronze_rows(distinct_enrolment_rows(bronze_df), rules)
    )
    lake.publish(
        staged,
        progress=build_load_progress(
            lake, [staged], {SILVER.name: collect_processing_dates(bronze_df)}
        ),
    )
    return staged.rows


def repair_placeholder_completions(
    spark: SparkSession,
    tables_dir: str,
    placeholder: date = PLACEHOLDER_COMPLETION,
    output_dir: str | None = None,
) -> DataFrame:
    """Mark Silver rows with the placeholder completion date as in progress. Returns all rows with a ``repaired`` flag.

    Each placeholder row has a completion time of about three million days, which skews the average.
    """
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    is_repaired = F.col("repaired")
    corrections = {
        "completion_date": None,
        "completion_time_days": None,
        "course_completion_rate": IN_PROGRESS,
    }
    silver_df = (
        lake.read(SILVER)
        .withColumn("repaired", F.col("completion_date").eqNullSafe(placeholder))
        .withColumns(
            {
                name: F.when(is_repaired, value).otherwise(F.col(name))
                for name, value in corrections.items()
            }
        )
    )
    lake.upsert(SILVER, silver_df.where(is_repaired))
    return silver_df


def migrate_fact_scores(
    spark: SparkSession,
    tables_dir: str,
    weights: Mapping[str, float] = SCORE_WEIGHTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the facts with a score out of 100 and the completion category renamed to ``completion_timeliness``.

    The score is recomputed from the marks rather than the stored score, so a rerun cannot scale it twice.
    """
    lake = Lakehouse.for_job(spark, tables_dir, output_dir)
    rescored_df = lake.read(FACT).withColumn(
        "performance_score", performance_score(weights) / sum(weights.values())
    )
    return lake.replace(MIGRATED_FACT, rescored_df.withColumnsRenamed(_RENAMED))
