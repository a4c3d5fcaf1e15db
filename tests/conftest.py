import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from tideflow.session import local_session

    s = local_session(cores=8, shuffle_partitions=8)
    yield s


@pytest.fixture()
def small_chunks(spark):
    """Force many chunks so the split (skew-safe) scan path is exercised."""
    spark.conf.set("tideflow.scan.rowsPerChunk", "7")
    yield
    spark.conf.unset("tideflow.scan.rowsPerChunk")
