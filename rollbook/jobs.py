"""Registry of jobs that take a tables folder and return a DataFrame, and of all tables that jobs can write."""

import inspect
import json
from collections.abc import Callable, Iterable
from dataclasses import is_dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from rollbook.models import completion, course_effects, dropout, segments
from rollbook.plans.audits import consistency, data_quality, extracts, load_history
from rollbook.plans.loads import catalogue, dimensions, feeds, maintenance, rehearsals
from rollbook.plans.reports import analysis, estimates, explore, page
from rollbook.streaming import monitors

_LOAD_MODULES = (rehearsals, dimensions, maintenance, feeds)
_AUDIT_MODULES = (extracts, data_quality, consistency, load_history)
_REPORT_MODULES = (page, analysis, estimates, explore)
_MODEL_MODULES = (course_effects, dropout, completion, segments)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _LOAD_MODULES + _AUDIT_MODULES + _REPORT_MODULES + _MODEL_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]
}

TABLES = (
    *explore.LAYERS,
    catalogue.LOAD_RUNS,
    catalogue.EXTRACT_FILES,
    catalogue.EXTRACT_LINES,
    dimensions.STUDENT_HISTORY,
    dimensions.GRADE_LEVEL_BRIDGE,
    maintenance.MIGRATED_FACT,
    feeds.LATEST_EVENTS,
    data_quality.QUARANTINE,
    data_quality.VALIDATED_CANDIDATE,
    estimates.STUDENT_SKETCHES,
    monitors.QUALITY_COUNTS,
    monitors.COURSE_MEASURES,
)


def parse_arguments(
    job: Callable[..., DataFrame], assignments: Iterable[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into job keyword arguments. Raises ``ValueError`` for an invalid name or value.

    Dates use ISO format and strings are passed through. Everything else is parsed as JSON. For a dataclass parameter,
    such as the cleaning rules, the JSON object only needs the fields that override the default.
    """
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise ValueError(
                f"there is no parameter {name}; it has {', '.join(parameters) or 'none'}"
            )
        try:
            kwargs[name] = _parse_value(parameters[name], raw_value)
        except (TypeError, ValueError) as error:
            raise ValueError(f"{name} cannot be {raw_value}: {error}") from error
    return kwargs


def _parse_value(parameter: inspect.Parameter, raw_value: str) -> object:
    if parameter.annotation in (date, date | None):
        return date.fromisoformat(raw_value)
    if parameter.annotation in (str, str | None):
        return raw_value
    value = json.loads(raw_value)
    return (
        replace(parameter.default, **value)
        if is_dataclass(parameter.default)
        else value
    )
