import os
from pathlib import Path

import pytest

from isotherm.session import build_session
from tests.awkward_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, so they benefit from codegen caching and stable heap sizing.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xmn512m"
TEST_SPARK_CONF = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        settings={
            **TEST_SPARK_CONF,
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={scratch_folder}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_folder / "warehouse"),
            "spark.checkpoint.dir": str(scratch_folder / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a folder of realistic raw tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small raw tables dense with nulls, duplicates and malformed input; return their folder."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)
