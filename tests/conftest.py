import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from gridwright.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app="gridwright-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="gridwright-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="gridwright-case-")
