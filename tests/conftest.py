import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from reelframe.session import make_session  # the package under test


def data_dir(scale: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1) under $TEST_DATA_DIR."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8"}
    # Tests run on one machine with no cluster setting: give the session its
    # own checkpoint folder.
    conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="reelframe-checkpoints-")
    session = make_session("local[8]", app_name="reelframe-tests", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(tmp_path):
    """A fresh folder for files one test writes."""
    return str(tmp_path)
