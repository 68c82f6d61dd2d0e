import os
import tempfile

import pytest

from millistat.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="millistat-tests-")
    s = build_session(
        "millistat-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
               "spark.millistat.workDir": os.path.join(work, "work")},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="millistat-scratch-")
