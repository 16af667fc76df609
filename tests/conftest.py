import os
import tempfile

import pytest

from censolake.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="censolake-test-")
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4",
                                              "spark.checkpoint.dir": scratch})
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
