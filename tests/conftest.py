"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory of sample data sets."""

import os
from pathlib import Path

import pytest

from martwright.session import build_session
from tests.awkward_data import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "martwright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with daylight saving exposes unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataSets(dict):
    """Map data set names to directories, resolving unknown names under ``TEST_DATA_DIR``."""

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            raise LookupError(
                f"set TEST_DATA_DIR to the folder that holds the data set {name}"
            )
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_sets(tmp_path_factory):
    """Provide the directories of the sample, edge-case and empty data sets."""
    return DataSets(
        awkward=str(write_edge_case_tables(tmp_path_factory.mktemp("awkward"))),
        empty=str(write_empty_tables(tmp_path_factory.mktemp("empty"))),
    )


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable auto-broadcast and partition coalescing so small tables behave like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
