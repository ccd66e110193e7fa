"""Tests that clustering shuffles and returns only the data the caller needs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from blotter.operators.dbscan import dbscan, drop_noise
from blotter.plans.correlations import DEFAULTS, FEATURES, with_spacetime_features
from tests.workload import workload


def sites(spark: SparkSession, count: int, degrees: float) -> DataFrame:
    rng = np.random.default_rng(0)
    coordinates = {
        name: rng.uniform(-degrees, degrees, count)
        for name in ("latitude", "longitude")
    }
    time_slots = {
        "day_of_week": rng.integers(0, 7, count),
        "hour_of_day": rng.integers(0, 24, count),
    }
    return spark.createDataFrame(
        pd.DataFrame({"id": range(count), **coordinates, **time_slots})
    )


def test_weighted_coordinates_are_computed_after_the_shuffle(spark):
    df = sites(spark, 5_000, degrees=1)
    neighborhood = DEFAULTS.neighborhood
    with workload(spark) as precomputed_metrics:
        expected = (
            dbscan(with_spacetime_features(df), neighborhood, 3, label=None)
            .drop(*FEATURES)
            .collect()
        )
    with workload(spark) as deferred_metrics:
        actual = dbscan(df, neighborhood, 3, label=None).collect()
    assert sorted(actual) == sorted(expected)
    assert deferred_metrics.shuffled_bytes < 0.75 * precomputed_metrics.shuffled_bytes


@pytest.mark.parametrize("tile_rows", [1_000, 100], ids=["roomy", "crowded"])
def test_excluding_noise_does_not_change_clusters(spark, monkeypatch, tile_rows):
    df = sites(spark, 400, degrees=0.3)
    neighborhood = DEFAULTS.neighborhood
    expected = (
        drop_noise(dbscan(with_spacetime_features(df), neighborhood, 3, label=None))
        .drop(*FEATURES)
        .collect()
    )
    monkeypatch.setattr("blotter.operators.tiles.TILE_ROWS", tile_rows)
    assert sorted(
        dbscan(df, neighborhood, 3, label=None, keep_noise=False).collect()
    ) == sorted(expected)
    assert 0 < len(expected) < 400
