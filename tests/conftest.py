"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from pagemill.operators import running
from pagemill.session import build_session
from tests import odd_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to catch results that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("local[4, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_dir):
    """Return the path of a dataset large enough to evaluate a model on held-out data."""
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in odd_tables.TABLES.items():
        write_table(rows, table_name, base_dir / f"{table_name}.parquet")
    return str(base_dir)


@pytest.fixture
def cluster_plans(spark, monkeypatch):
    """Force large-input query plans: no auto-broadcast, no partition coalescing, many buckets."""
    monkeypatch.setattr(running, "BUCKET_ROWS", 5)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize over the sample tables and the edge-case tables (with ``cluster_plans``)."""
    if request.param == "odd":
        request.getfixturevalue("cluster_plans")
    return request.getfixturevalue(f"{request.param}_dir")
