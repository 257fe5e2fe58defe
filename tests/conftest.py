"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.hostile import generate_adversarial_tables
from tests.support import write_tables
from twinledger.operators import skew
from twinledger.session import build_session, run_concurrently
from twinledger.sources.database import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The tables are tiny, so the optimizing JIT compiler would cost more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            # Fail on codegen errors instead of silently falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_all_tables(spark, samples, hostile_dir, empty_dir) -> Callable:
    """Return a function that runs a check on the sample, adversarial and empty datasets."""

    def run_check(check: Callable[[str], None], sample: str = "sf0.01") -> None:
        data_dirs = (str(samples / sample), hostile_dir, empty_dir)
        run_concurrently(spark, (partial(check, data_dir) for data_dir in data_dirs))

    return run_check


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_hot_keys(monkeypatch) -> None:
    """Lower the hot key threshold so that small tables exercise the skew handling code paths."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 3)
