"""Shared fixtures for the local Spark session and sample data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shotwise.session import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    MATRIX_ROWS,
    TILE_ROWS,
    build_session,
)
from tests.support import get_sample_dir, settings, write_skewed_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Thousands of tiny Spark jobs gain nothing from the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one that observes daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    """Write a copy of the smallest dataset with skewed keys, duplicates, nulls and infinities, and return its path."""
    return write_skewed_dirty_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["roomy", "tight"])
def limits(request, spark) -> Iterator[str]:
    """Run a test twice: with the default size limits, and with limits low enough to force group splitting."""
    low_limits = {
        GROUP_ROWS.setting: 40,
        MATRIX_ROWS.setting: 40,
        TILE_ROWS.setting: 24,
    }
    with settings(spark, low_limits if request.param == "tight" else {}):
        yield request.param


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    with settings(
        spark,
        {
            BROADCAST_BYTES.setting: 0,
            GROUP_ROWS.setting: 40,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield
