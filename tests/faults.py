"""Fault injection helpers for the recovery tests."""

from rollbook.sources.lakehouse import Lakehouse
from rollbook.table_spec import TableSpec


class Outage(Exception):
    pass


def fail_publishes(
    lake: Lakehouse, table: TableSpec, times: int = 1, after: int = 0
) -> None:
    """Let the first ``after`` publishes of the table succeed, then fail the next ``times`` publishes."""
    original_publish = lake.publish
    failure_schedule = iter([False] * after + [True] * times)

    def flaky_publish(*staged, **options):
        if any(change.table is table for change in staged) and next(
            failure_schedule, False
        ):
            raise Outage(table.name)
        original_publish(*staged, **options)

    lake.publish = flaky_publish


def fail_after_publishing(lake: Lakehouse) -> None:
    """Make publish raise after it commits, so the caller sees a failure even though the write succeeded."""
    original_publish = lake.publish

    def publish_and_fail(*staged, **options):
        original_publish(*staged, **options)
        raise Outage("after publishing")

    lake.publish = publish_and_fail
