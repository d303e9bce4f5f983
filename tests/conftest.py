"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from barwright.session import build_session, overridden
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.support import SMALL_PARTITION_SETTINGS

# The optimising JIT compiler does not pay off for thousands of tiny jobs, and each file write spawns a process.
_SHORT_JOB_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def finely_split(spark):
    with overridden(spark, SMALL_PARTITION_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample tables with default settings, then the edge-case tables with small partitions."""
    if request.param == "awkward":
        request.getfixturevalue("finely_split")
    return request.getfixturevalue(f"{request.param}_dir")
