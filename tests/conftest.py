"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from civitome.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from civitome.plans.settings import session_settings
from civitome.schemas import TABLES
from tests.awkward import generate_edge_case_rows
from tests.support import Tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("civitome-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.default.parallelism", "8")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone far from UTC to expose unintended time zone conversions.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """The sample tables at the medium scale factor (sf0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the table folders sf0.001, sf0.01 and sf0.1",
            4,
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Small edge-case tables with nulls, malformed values, ties, duplicates and hot keys."""
    return Tables.write(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, ()))


@pytest.fixture
def as_if_large(spark):
    """Force small inputs onto the large-scale code paths: hot key salting, shuffle joins and many partitions."""
    large_scale_conf = {
        HOT_KEY_ROWS_SETTING: "20",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_scale_conf):
        yield


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Parametrize over the sample tables (default config) and the edge-case tables (large-scale config)."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_tables")
