import os
import tempfile

import pytest

from ledgerlake.session import get_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app_name="ledgerlake-tests", shuffle_partitions=4,
                          extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="ledgerlake-warehouse-")})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
