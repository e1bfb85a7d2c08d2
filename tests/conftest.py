"""Shared fixtures: a local Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("landreel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Results must not depend on the session time zone, so the tests use an unusual one.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", target_dir)
    return str(target_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_root / "sf0.001", target_dir)
    return str(target_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
