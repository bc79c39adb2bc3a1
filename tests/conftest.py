import os
import tempfile

import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-test-")
    session = build_session(
        master="local[*]", app_name="quarry-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g",
                    "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                    "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="quarry-run-")
