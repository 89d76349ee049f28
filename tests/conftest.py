"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from lakesync import Namespace, Table, build_session
from lakesync.operators.skew import SEGMENT_ROWS_SETTING
from lakesync.session import session_settings
from lakesync.sources.inline import create_inline_dataframe
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import sample_dir

# These settings make small inputs exercise the code paths for skewed keys and large tables.
LARGE_SCALE_SETTINGS = {
    SEGMENT_ROWS_SETTING: 4,
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def class_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory on the driver classpath for classes compiled by tests."""
    return str(tmp_path_factory.mktemp("classes"))


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, class_folder: str
) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.extraClassPath": class_folder,
        "spark.driver.memory": "3g",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny queries, so planning overhead dominates the runtime.
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("lakesync tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Builds a DataFrame from a schema and rows: ``frame("id int, name string", (1, "a"))``."""
    return lambda schema, *rows: create_inline_dataframe(spark, rows, schema)


@pytest.fixture
def table(spark: SparkSession, tmp_path) -> Callable[[str], Table]:
    """Return a factory that opens a table by name in the test's temporary directory."""
    return lambda name: Table(spark, str(tmp_path / name))


@pytest.fixture
def namespace(spark: SparkSession, tmp_path) -> Namespace:
    """Create a catalog namespace in the test's temporary directory."""
    return Namespace.create(spark, f"test_{uuid4().hex}", str(tmp_path / "namespace"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield each dataset's directory. The edge-case dataset uses large-scale settings and a non-UTC time zone."""
    if request.param == "awkward":
        with session_settings(
            spark,
            {**LARGE_SCALE_SETTINGS, "spark.sql.session.timeZone": "America/New_York"},
        ):
            yield request.getfixturevalue("awkward_dir")
    else:
        yield (
            sample_dir("sf0.01")
            if request.param == "sample"
            else request.getfixturevalue("empty_dir")
        )
