"""Fixtures for the local Spark session shared by all tests."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallybarn.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Without its native library, Hadoop spawns a process per local file. VFORK is the fastest launch mechanism.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
        * (sys.platform == "linux"),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session options for one test and restore them afterwards."""
    original_options: dict[str, str] = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_options.items():
        spark.conf.set(name, value)
