"""Fixtures for a Spark session, an empty lake and the extracts used as plan inputs."""

import os

import pytest

from footfall import Lake, build_session
from tests.support import shop

# The tests run many tiny jobs, which finish before the JVM's optimizing compiler would pay off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A small local session with a time zone far from UTC, to expose time zone dependencies."""
    session = build_session(
        "footfall-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_extract():
    """Path to a sample extract of about 22,000 clicks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_extract():
    """Path to a sample extract of about 220,000 clicks, enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory):
    return shop.write(shop.generate_edge_case_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return shop.write({}, tmp_path_factory.mktemp("empty"))
