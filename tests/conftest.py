from __future__ import annotations

import os

import pytest

from newsbeat.session import build_session
from newsbeat.workspace import session_settings
from tests.hostile import EdgeCaseGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The suite runs thousands of query plans in a single JVM.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional UTC offset exposes code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark, monkeypatch):
    """Run a test with broadcast joins, then with broadcasting disabled and most keys salted."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr("newsbeat.operators.distribution.ROWS_PER_SLICE", 3)
    monkeypatch.setattr("newsbeat.operators.relevance.MOST_COPIES_GATHERED", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def hostile_tables():
    return EdgeCaseGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, hostile_tables):
    return write_tables(tmp_path_factory.mktemp("hostile"), hostile_tables)


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
