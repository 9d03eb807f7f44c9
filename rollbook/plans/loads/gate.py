"""The data quality gate that a landed day must pass before it is loaded.

A failing day is marked as held, and every load rejects it until it passes a later check or is released.
Released days are not re-evaluated.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.enrolment import REQUIRED_COLUMNS
from rollbook.errors import QualityGateError
from rollbook.operators.quality import evaluate_daily_quality
from rollbook.plans.loads.progress import (
    HELD,
    PASSED,
    RELEASED,
    build_gate_progress,
    get_days_by_gate_status,
)
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.landing import PARTITION_COLUMN, LandingFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityThresholds:
    """The maximum null rate for a required column and the minimum row count relative to the previous landed day."""

    max_null_rate: float = 0.05
    min_volume_ratio: float = 0.5

    def profile(
        self, landed: DataFrame, columns: tuple[str, ...] = REQUIRED_COLUMNS
    ) -> DataFrame:
        """Return null statistics per day and column, with threshold breaches and whether the day passed."""
        return evaluate_daily_quality(
            landed,
            PARTITION_COLUMN,
            columns,
            REQUIRED_COLUMNS,
            self.max_null_rate,
            self.min_volume_ratio,
        )


DEFAULT_THRESHOLDS = QualityThresholds()


def check_landed_day(
    lake: Lakehouse, landing: LandingFolder, day: date, limits: QualityThresholds
) -> None:
    """Hold the day and raise ``QualityGateError`` on a threshold breach. Reads only this and the previous landed day."""
    recent_df = landing.read_text(
        [landed_day for landed_day in landing.days() if landed_day <= day][-2:]
    )
    failed_day_stats = (
        limits.profile(recent_df)
        .where((F.col(PARTITION_COLUMN) == day) & ~F.col("day_passed"))
        .collect()
    )
    _record_gate_results(lake, {day: not failed_day_stats})
    if day in get_days_by_gate_status(lake):
        breaches = [
            f"{row.null_rate:.1%} of {row.column_name} is null"
            for row in failed_day_stats
            if row.null_breach
        ]
        if failed_day_stats[0].volume_breach:
            breaches.append(f"it has only {failed_day_stats[0].day_rows} rows")
        raise QualityGateError(f"{day} is held back: {'; '.join(breaches)}")


def hold_failing_days(lake: Lakehouse, profile_df: DataFrame) -> list[date]:
    """Record the gate status of each day in a ``QualityThresholds.profile`` and return the days that may be loaded."""
    passed_by_day = dict(
        profile_df.select(PARTITION_COLUMN, "day_passed").distinct().collect()
    )
    _record_gate_results(lake, passed_by_day)
    held_days = get_days_by_gate_status(lake)
    for day in held_days:
        log.warning("%s is held back: too many missing keys or too few rows", day)
    return sorted(set(passed_by_day).difference(held_days))


def _record_gate_results(lake: Lakehouse, passed_by_day: Mapping[date, bool]) -> None:
    checkpoints = {}
    for day in set(passed_by_day).difference(get_days_by_gate_status(lake, RELEASED)):
        checkpoints |= build_gate_progress(day, PASSED if passed_by_day[day] else HELD)
    lake.publish(progress=checkpoints)
