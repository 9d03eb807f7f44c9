"""Exceptions that abort a load."""

from collections.abc import Mapping


class LoadAbortedError(Exception):
    """A load was aborted before publishing, leaving the stored tables unchanged."""


class NotNullViolation(LoadAbortedError):
    """Rows contain nulls in columns that are declared NOT NULL."""

    def __init__(self, table: str, null_counts: Mapping[str, int]):
        self.null_rows = dict(null_counts)
        details = ", ".join(
            f"{column} ({count} rows)" for column, count in null_counts.items()
        )
        super().__init__(f"{table} would hold nulls in NOT NULL columns: {details}")


class MergeConflictError(LoadAbortedError):
    """The source of an upsert has multiple rows for the same key."""


class QualityGateError(LoadAbortedError):
    """A day of landing data has too many missing keys or too few rows, and has not been released."""
