import os
from pathlib import Path

import pytest

from scoretape import Warehouse, build_session
from tests import awkward
from tests.helpers import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Tests are too short to benefit from the JVM's optimising JIT compiler (C2).
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark, "test")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return dataset directories by name: the sample tables, synthetic edge cases, and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sf0.001": str(samples_dir / "sf0.001"),
        "sf0.01": str(samples_dir / "sf0.01"),
        "sf0.1": str(samples_dir / "sf0.1"),
        "awkward": write_datasets(
            tmp_path_factory.mktemp("awkward"), awkward.build_datasets()
        ),
        "awkward copy": write_datasets(
            tmp_path_factory.mktemp("awkward"), awkward.build_datasets()
        ),
        "empty": write_datasets(tmp_path_factory.mktemp("empty"), {}),
    }
