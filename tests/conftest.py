import os

import pytest
from pyspark.sql import SparkSession

from rollbook.session import get_session
from rollbook.sources.lakehouse import Lakehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    if session := SparkSession.getActiveSession():
        return session
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.rollbook.buckets": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Spark retains past query plans even with the UI disabled, and a test run executes thousands of queries.
        "spark.sql.ui.retainedExecutions": "150",
    }
    session = get_session("rollbook tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "tables"))


def generated_tables(scale):
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(data_dir, scale)


@pytest.fixture(scope="session")
def small_dir():
    return generated_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return generated_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return generated_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)
