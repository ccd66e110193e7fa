"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blotter.queries.common import FEED_END_VARIABLE, RUN_TIME_VARIABLE, WEEK
from blotter.session import build_session
from tests.limits import lowered_limits
from tests.made_up import NOW


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def pinned_clock() -> Iterator[None]:
    """Pin the clock to the sample data: a snapshot taken at `NOW`, with feeds covering the following week."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_TIME_VARIABLE, NOW.isoformat())
        patch.setenv(FEED_END_VARIABLE, (NOW + WEEK).isoformat())
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that a few hundred rows exercise the code paths meant for billions."""
    with lowered_limits(spark):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default thresholds and with `as_if_large`."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
