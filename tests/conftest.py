import os
import tempfile

import pytest

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A private checkpoint folder for the test session (the setting is unset in tests).
    ckpt = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    session = build_session(
        "local[4]",
        app_name="ledgerflow-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false", "spark.checkpoint.dir": ckpt},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf01(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"
