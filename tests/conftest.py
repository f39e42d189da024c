import os
import tempfile

import pytest

from salesmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="salesmart-tests-")
    session = build_session(
        app_name="salesmart-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoints},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def tmp_store(spark):
    from salesmart.session import scratch_dir
    from salesmart.sinks.tables import TableStore

    return TableStore(spark, scratch_dir(spark, "test"))
