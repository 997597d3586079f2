import os
import tempfile

import pytest

from gapwise.config import OUTPUT_DIR_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gapwise-tests-")
    session = build_session(
        app_name="gapwise-tests",
        master="local[*]",
        **{"spark.sql.shuffle.partitions": "8", OUTPUT_DIR_CONF: scratch},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="gapwise-case-")
