"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.tables import write_tables
from yearmark.session import build_session

# Test tables are too small to benefit from the optimising JIT compiler or a concurrent GC.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)

# Simulate large tables by disabling automatic broadcast joins and partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with task retries and a non-UTC time zone to expose time zone bugs."""
    session = build_session(
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Force the query plans that Spark would choose for large tables."""
    settings(LARGE_TABLE_CONF)


@pytest.fixture
def unusual_arrow(settings):
    """Send rows to Python in very small Arrow batches, using the ``large_string`` type."""
    prefix = "spark.sql.execution.arrow"
    settings(
        {f"{prefix}.maxRecordsPerBatch": "7", f"{prefix}.useLargeVarTypes": "true"}
    )


@pytest.fixture(scope="session")
def large_lenient_spark(spark):
    """Create a second session with large-table query plans and ANSI mode disabled."""
    session = spark.newSession()
    for key, value in {**LARGE_TABLE_CONF, "spark.sql.ansi.enabled": "false"}.items():
        session.conf.set(key, value)
    return session


def get_sample_path(name):
    """The path of one folder of sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_data():
    """The sample tables with about 500 profiles."""
    return get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    """The sample tables with about 5,000 profiles."""
    return get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Write a small dataset in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Write a dataset in which all tables are empty except the lemma and word vector lookups."""
    tables = {name: [] for name in awkward.TABLES} | awkward.DICTIONARIES
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
