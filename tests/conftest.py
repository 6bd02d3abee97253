import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from evenmark.operators.skew import MAX_GROUP_ROWS_CONF, SMALL_INPUT_BYTES_CONF
from evenmark.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Test data is too small for the optimising JIT compiler (C2) to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        # Fail any query plan that introduces an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Return a session that treats every group of more than two rows as skewed (too large for one task).

    To mimic a cluster, joins shuffle, partitions are not coalesced, and the time zone is not UTC.
    """
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES_CONF, "0")
    session.conf.set(MAX_GROUP_ROWS_CONF, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Chicago")
    return session


@pytest.fixture(params=["spark", "crowded"], ids=["ordinary", "crowded"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default session and the skew-handling session."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
