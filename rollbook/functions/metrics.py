"""Derived metrics for each enrolment."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_TIME = "On-Time"
DELAYED = "Delayed"
IN_PROGRESS = "In-Progress"


def completion_days(start: Column | str, end: Column | str) -> Column:
    """Return the days from enrolment to completion, or null if either date is null."""
    return F.date_diff(end, start)


def performance_score(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the score columns, added in the order given."""
    return reduce(
        operator.add, (weight * F.col(column) for column, weight in weights.items())
    )


def completion_category(days: Column, on_time_days: int) -> Column:
    """Classify ``days`` as on time (at most ``on_time_days``), delayed (more than that) or in progress (null)."""
    return (
        F.when(days <= on_time_days, ON_TIME)
        .when(days > on_time_days, DELAYED)
        .otherwise(IN_PROGRESS)
    )


def is_finite(value: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")
