"""Helpers for running DuckDB queries over a directory of tables and asserting on results and query plans."""

import contextlib
import io
import math
import re
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollbook.enrolment import LOADED_TABLES
from rollbook.sources.lakehouse import Lakehouse


def run_sql(query: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query with each ``<table>.parquet`` in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, tables_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(query, tables_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert left.keys() == right.keys()
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not differences, f"(actual, expected) {differences} in {left}"


def assert_lakehouse_tables_match(
    lake: Lakehouse, expected: dict[str, list[dict]]
) -> None:
    """Assert that a new reader of the lakehouse sees exactly the expected Bronze, Silver and Gold rows."""
    reopened_lake = Lakehouse(lake.spark, lake.root)
    for table in LOADED_TABLES:
        expected_rows = [
            {name: row[name] for name in table.columns} for row in expected[table.name]
        ]
        assert_same_rows(reopened_lake.read(table).toArrow().to_pylist(), expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive query execution (AQE) plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextlib.contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    conf_overrides = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    plans = []
    last_execution_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        yield plans
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    for execution in list_executions():
        if execution.executionId() > last_execution_id:
            plans.append(
                re.sub(
                    r"(?m)^([ :]*)\+- == Initial Plan ==(\n\1 .*)*",
                    "",
                    execution.physicalPlanDescription(),
                )
            )


@contextlib.contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the shuffle write record count of every stage run in the block. The yielded list is populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()

    def list_stages() -> list:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, []
        )
        return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages))

    counts = []
    last_stage_id = max((stage.stageId() for stage in list_stages()), default=-1)
    yield counts
    counts.extend(
        stage.shuffleWriteRecords()
        for stage in list_stages()
        if stage.stageId() > last_stage_id
    )


def find_file_scans(plans: list[str], path_fragment: str) -> list[str]:
    """Return the file scans whose location contains ``path_fragment``, given plans captured by ``plans_run``."""
    return re.findall(
        rf"FileScan .*Location: \S+ paths\)\[[^\]]*{re.escape(path_fragment)}.*",
        "\n".join(plans),
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins, or Python or pandas UDFs."""
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", get_physical_plan(df)
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sort_key(row: dict) -> tuple:
    values = [value for _, value in sorted(row.items())]
    non_float_keys = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_keys, [
        f"{value + 0.0:.9g}" for value in values if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
