import os
from pathlib import Path

import pytest

from tarnflow import Lake, build_session
from tarnflow.plans.layers import Layers
from tests.shop import make_edge_case_tables, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # The tests run many short jobs, which finish before the optimizing JIT compiler would pay off.
    java_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
    ]
    java_options.append(f"-Dderby.stream.error.file={temp_dir / 'derby.log'}")
    session = build_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def layers(lake):
    return Layers(lake)
