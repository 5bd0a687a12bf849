"""Shared fixtures for the Spark session and source data."""

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import write_source
from tests.small_firm import SMALL_FIRM

pytest.register_assert_rewrite("tests.comparison")

# Test queries are too short to benefit from the optimizing JIT compiler.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Without its native library, Hadoop spawns a process for every local file it creates.
_PROCESS_LAUNCH_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{_FAST_JVM_OPTIONS} {_PROCESS_LAUNCH_OPTIONS}",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(spark_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(spark_dir / "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def new_session(spark):
    """Return a factory for sessions with isolated views, variables and configuration."""

    def create_session(settings=()):
        session = spark.newSession()
        for key, value in dict(settings).items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_firm(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("small_firm"), **SMALL_FIRM)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
