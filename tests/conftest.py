import os
import tempfile

import pytest

from tradecredit.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tradecredit-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
