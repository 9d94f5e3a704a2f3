import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from topicflow.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="run-")
    s = build_session(
        "topicflow-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints},
    )
    s.sparkContext.setCheckpointDir(checkpoints)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch(spark):
    from topicflow.session import fresh_path

    return fresh_path(spark, "test")
