import os
import tempfile

import pytest

from macrotrade.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="macrotrade-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="macrotrade-test-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def root_smoke():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
