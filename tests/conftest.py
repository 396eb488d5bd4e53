"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import contextlib
import logging
import os
from pathlib import Path

import pytest

from tailback.session import SHARED_FOLDER_SETTING, build_session
from tailback.sources.tables import read_gold
from tests import odd_tables, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Some tests inspect skipped stages, which Spark evicts immediately above this limit.
        "spark.ui.retainedStages": "100000",
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start outside the repo so workers cannot import the package, as on a cluster without it.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("tailback tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]).resolve() / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path of a dataset large enough to measure held-out accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]).resolve() / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, small_data) -> str:
    """Write a small dataset of mostly edge cases, with the saved models from ``small_data``."""
    return odd_tables.write_dataset(
        tmp_path_factory.mktemp("odd"), models_from=small_data
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data) -> str:
    """Write a dataset of empty tables, with the saved models from ``small_data``."""
    return odd_tables.write_dataset(
        tmp_path_factory.mktemp("empty"), small_data, empty=True
    )


@pytest.fixture
def gold_of(spark, tmp_path_factory):
    """Return a factory that builds a gold DataFrame from window records."""

    def create_gold_df(windows: list[dict]):
        return read_gold(
            spark,
            rows.append_parquet_file(
                tmp_path_factory.mktemp("gold"), windows, rows.GOLD_SCHEMA
            ),
        )

    return create_gold_df


@pytest.fixture
def logged(caplog):
    """Capture the library's logs at INFO level and above."""
    caplog.set_level(logging.INFO, "tailback")
    return caplog
