import tempfile

import pytest

from frames import data_dir
from tickvault.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tickvault-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickvault-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture
def work_dir():
    return tempfile.mkdtemp(prefix="tickvault-test-run-")
