from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortkeep.session import build_session
from cohortkeep.tuning import IntSetting
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tuned(spark):
    """Return a factory for sessions with tuning overrides, so small inputs act like large ones."""

    def make_session(overrides: Mapping[IntSetting, int]) -> SparkSession:
        session = spark.newSession()
        for setting, value in overrides.items():
            session.conf.set(setting.key, str(value))
        return session

    return make_session


def _get_dataset_dir(name: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the tables {name}.",
            pytrace=False,
        )
    return str(Path(data_root) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows to tables in a per-test directory and returns its path."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
