import os
import sys

import pytest
from pyspark import cloudpickle

from clausemill.session import build_session
from tests import odd_tables

# Pickle by value so that models defined in tests are available on the Python workers.
cloudpickle.register_pickle_by_value(sys.modules["tests"])

SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.buffer.pageSize": "1m",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Prevent Python workers from importing this package, to simulate a cluster where it is not installed.
    "spark.executorEnv.PYTHONSAFEPATH": "1",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Return a directory of small synthetic tables that cover edge cases."""
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
