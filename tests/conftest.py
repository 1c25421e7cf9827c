import os
from pathlib import Path

import pytest

from metricloom.session import create_local_session
from metricloom.sources.inputs import SCHEMAS
from tests.awkward import EdgeCaseFleet, write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    # Results must not depend on the session time zone, so run the tests in one that is far from UTC.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def ordinary_fleet(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> str:
    return str(
        write_tables(tmp_path_factory.mktemp("awkward"), EdgeCaseFleet(seed=1).tables())
    )


@pytest.fixture(scope="module", params=["ordinary_fleet", "awkward_fleet"])
def fleet(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Return a factory that builds an input DataFrame from dicts. Missing columns default to null."""
    return lambda name, *rows: spark.createDataFrame(list(rows), SCHEMAS[name])
