import os
import tempfile

import pytest

from tidings.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="tidings-tests-")
    session = build_session(
        "local[4]",
        app_name="tidings-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": ck,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
