import os
import tempfile

import pytest

from tourcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    if not session.conf.get("spark.checkpoint.dir", None):
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(base)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(spark):
    from tourcast.session import shared_dir
    return shared_dir(spark, "test")
