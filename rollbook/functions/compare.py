"""Multi-column predicates and comparison expressions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Sequence[str]) -> Column:
    """Check whether any of the columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def differing_fields(left: str, right: str, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns.

    The comparison is null-safe and NaN equals NaN. The result is an empty string if all fields match.
    """
    names = [
        F.when(~F.equal_null(f"{left}.{name}", f"{right}.{name}"), name)
        for name in fields
    ]
    return F.concat_ws(",", *names)
