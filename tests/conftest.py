import os
import tempfile

import pytest

from tillstar.session import build_session

from .oracle import duckdb_views


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="tillstar-tests", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duckdb_views(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duckdb_views(odd)


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tillstar-test-")
