import os
import tempfile

import pytest

from holdwise.session import build_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a job over a whole data set")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="holdwise-tests", shuffle_partitions=4)
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdwise-test-ckpt-"))
    sc.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="holdwise-test-")
