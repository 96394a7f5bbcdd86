import os
import tempfile

import pytest

from cormorant.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="cormorant-test-ckpt-")
    s = build_session("local[4]", 4, "cormorant-tests", {"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="cormorant-test-out-")
