"""Full refresh of all five tables from a single extract, ignoring their previous state."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from rollbook.enrolment import (
    BRONZE,
    EXTRACT_SCHEMA,
    FACT,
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
    add_processing_date,
)
from rollbook.plans.loads.progress import (
    fingerprints,
    build_load_progress,
    check_days_not_held,
)
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import CsvFiles
from rollbook.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Row counts for the extract (keyed as ``raw``) and each table, and fact counts per completion category."""

    row_counts: Mapping[str, int]
    facts_per_category: Mapping[str, int]


def refresh_from_extract(
    lake: Lakehouse,
    extract_path: str,
    run_date: date,
    rules: CleaningRules = STANDARD_RULES,
) -> RefreshReport:
    """Rebuild Bronze, Silver and Gold from the CSV file or folder at ``extract_path``.

    Each layer is built from the staged output of the previous one, so the extract is parsed once. Readers see the old
    tables until all five new ones are published together.
    """
    check_days_not_held(lake, [run_date])
    extract = CsvFiles(lake.spark, extract_path, EXTRACT_SCHEMA)
    typed_df = cast_to_schema(extract.rows(), EXTRACT_SCHEMA)
    bronze = lake.stage_replace(
        BRONZE, dedupe_daily_records(add_processing_date(typed_df, run_date))
    )
    silver = lake.stage_replace(SILVER, clean_bronze_rows(bronze.rows, rules))
    write_tasks = [
        partial(lake.stage_replace, table, build_gold_rows(silver.rows, table))
        for table in GOLD_TABLES
    ]
    bronze_fingerprints, *gold = run_concurrently(
        lake.spark, [partial(fingerprints, bronze.rows), *write_tasks]
    )
    staged_tables = [bronze, silver, *gold]
    pending_days = {table.name: [run_date] for table in LOADED_TABLES}
    lake.publish(
        *staged_tables,
        progress=build_load_progress(
            lake, staged_tables, pending_days, bronze_fingerprints, afresh=True
        )
    )

    category_counts_df = lake.read(FACT).groupBy("course_completion_rate").count()
    category_counts, *table_counts = run_concurrently(
        lake.spark,
        [category_counts_df.collect, *(staged.rows.count for staged in staged_tables)],
    )
    row_counts = {"raw": sum(extract.row_counts.values())} | dict(
        zip(pending_days, table_counts, strict=True)
    )
    report = RefreshReport(row_counts, dict(sorted(category_counts)))
    log.info(
        "%s: rows per layer %s, facts per category %s",
        run_date,
        report.row_counts,
        report.facts_per_category,
    )
    return report
