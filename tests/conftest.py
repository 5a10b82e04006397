import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brewline.session import configure_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

# "awkward" (edge cases) and "empty" are generated; any other name is a directory in TEST_DATA_DIR.
DEFAULT_DATA_SETS = "awkward,sf0.01"

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    # Hadoop spawns a subprocess for every local file it creates.
    FAST_STARTUP_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets", default=DEFAULT_DATA_SETS, help="comma-separated table sets"
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption(
            "--data-sets", DEFAULT_DATA_SETS
        ).split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark's Python workers need to import the library and the tests' fake services.
    paths = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The inputs are too small to justify the overhead of JIT optimisation or call-site capture.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return configure_session(session)


@pytest.fixture(scope="session")
def given_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(given_tables) -> str:
    return str(given_tables / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(Path(small_dir), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def data_dir(request, given_tables, small_dir, tmp_path_factory) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    if request.param == "empty":
        return write_empty_tables(Path(small_dir), tmp_path_factory.mktemp("empty"))
    return str(given_tables / request.param)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
