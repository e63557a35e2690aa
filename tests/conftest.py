import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from catalign.session import build_session

    scratch = tempfile.mkdtemp(prefix="catalign-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"catalign.output.dir": f"{scratch}/out",
                                   "spark.checkpoint.dir": f"{scratch}/ckpt"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
