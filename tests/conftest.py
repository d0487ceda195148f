import os

import pytest

from flatledger.session import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_TASK_CONF,
    build_session,
    local_settings,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    # A half-hour UTC offset exposes any job that depends on the session time zone.
    session = build_session(
        "flatledger tests",
        local_settings(3) | {"spark.sql.session.timeZone": "Asia/Kolkata"},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def split_everything(spark):
    """Lower the thresholds so that the library broadcasts no lookup table and treats most keys as hot keys."""
    spark.conf.set(ROWS_PER_TASK_CONF, "7")
    spark.conf.set(BROADCAST_BYTES_CONF, "0")
    yield
    spark.conf.unset(ROWS_PER_TASK_CONF)
    spark.conf.unset(BROADCAST_BYTES_CONF)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small tables of mostly edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
