from __future__ import annotations

import os

import pytest

from changeflow.session import build_session, session_settings
from changeflow.storage.warehouse import Warehouse
from tests.helpers import LARGE_SCALE_SETTINGS, SETTINGS_BY_LAKE
from tests.odd_lake import EdgeCaseLakeGenerator, add_to_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # Limit JIT compilation: optimising generated code takes longer than running it on small test data.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_lake() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory) -> str:
    return add_to_lake(
        tmp_path_factory.mktemp("odd"), EdgeCaseLakeGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0)
        for name, table in EdgeCaseLakeGenerator(seed=1).tables().items()
    }
    return add_to_lake(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=SETTINGS_BY_LAKE)
def any_lake(request, spark):
    with session_settings(spark, SETTINGS_BY_LAKE[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
