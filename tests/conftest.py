import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from feedlab.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="feedlab-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedlab-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="feedlab-test-")


def line_table(spark, files):
    """A line table from {file_name: [line, ...]}."""
    rows, line_id = [], 0
    for name, lines in files.items():
        for no, value in enumerate(lines, start=1):
            rows.append((line_id, name, no, value))
            line_id += 1
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")
