import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tickloom.operators.skew import MIN_SPLIT_ROWS_SETTING
from tickloom.session import TASK_ROWS_SETTING, build_session, default_setting


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(output_dir)
    return output_dir


@pytest.fixture
def small_pieces(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    with default_setting(spark, MIN_SPLIT_ROWS_SETTING, "3"):
        yield


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[int]:
    """Set and yield a low per-task row limit, so small tables are partitioned like large ones."""
    with default_setting(spark, TASK_ROWS_SETTING, "200"):
        yield 200


@pytest.fixture(params=["sample", "awkward"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on the sample tables as is, then on the edge-case tables with hot keys split."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("small_pieces")
    return request.getfixturevalue("awkward_dir")
