import os
import tempfile

import pytest

from crateledger.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crateledger-tests-")
    session = build_session(
        "local[4]",
        app_name="crateledger-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # A test session names no shared checkpoint folder, so one is set here.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_dir(), "odd")
