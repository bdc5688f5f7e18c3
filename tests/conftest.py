import os
import tempfile

import pytest

from wardstat.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    shared = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="wardstat-ckpt-")}
    session = build_session(master="local[8]", app_name="wardstat-tests", shuffle_partitions=8, extra=shared)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("wardstat.output.dir", tempfile.mkdtemp(prefix="wardstat-out-"))
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path
