import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from keyledger.session import build_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="keyledger-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session("local[4]", "keyledger-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.python.unix.domain.socket.enabled": "true",
    })
    s.sparkContext.setLogLevel("ERROR")
    # Tests name their own shared folder; a cluster names it in its settings.
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root
