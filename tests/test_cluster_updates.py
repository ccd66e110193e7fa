"""Test that incremental updates avoid shuffling unaffected rows."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.operators.dbscan import dbscan
from blotter.operators.incremental import update_clusters
from blotter.operators.space import euclidean_space
from blotter.sources.tables import KeyedTable
from blotter.workspace import materialize, write_and_reload
from tests import brute_force
from tests.limits import settings
from tests.points import make_points_df
from tests.workload import workload

EUCLIDEAN_2D = euclidean_space(("x", "y"), 1)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_affected_cluster_rows_are_found_without_shuffle(spark, monkeypatch):
    positions = np.random.default_rng(0).uniform(4, 24, (5_000, 2))
    previous_df = materialize(
        dbscan(make_points_df(spark, positions), EUCLIDEAN_2D, 5, label=None)
    )
    added_df = make_points_df(spark, np.array([[14.0, 14.0]]), id=np.array([5_000]))
    monkeypatch.setattr("blotter.workspace.BROADCAST_BYTES", 1_000)
    with settings(spark, NO_BROADCAST_CONF), workload(spark) as metrics:
        changed_rows = update_clusters(
            previous_df, previous_df.filter("id = 7"), added_df, EUCLIDEAN_2D, 5
        ).collect()
    assert [(row.id, row.root_id) for row in changed_rows] == [(5_000, 0)]
    assert metrics.shuffled_rows < 1.1 * len(positions)


def test_single_scan_finds_affected_clusters_and_label_conflicts(spark, tmp_path):
    positions = np.random.default_rng(0).uniform(-20, 20, (2_000, 2))
    previous_df = write_and_reload(
        dbscan(make_points_df(spark, positions), EUCLIDEAN_2D, 5, label=None),
        str(tmp_path),
    )
    added_df = make_points_df(spark, np.zeros((1, 2)), id=np.array([2_000]))
    with workload(spark) as metrics:
        update_clusters(
            previous_df,
            previous_df.limit(0),
            added_df,
            EUCLIDEAN_2D,
            5,
            around=lambda _: previous_df,
        ).collect()
    assert metrics.read_rows < 2.1 * len(positions)


@pytest.mark.parametrize("words", [1, 5])
def test_block_collisions_in_bitmap_do_not_change_labels(spark, monkeypatch, words):
    monkeypatch.setattr("blotter.operators.incremental.MOST_WORDS", words)
    positions = np.random.default_rng(words).uniform(-20, 20, (1_700, 2))
    ids = np.arange(1_700)
    previous_df = materialize(
        dbscan(make_points_df(spark, positions[:-2]), EUCLIDEAN_2D, 5, label=None)
    )
    monkeypatch.setattr("blotter.workspace.BROADCAST_BYTES", 0)
    changed_df = update_clusters(
        previous_df,
        previous_df.filter("id < 2"),
        make_points_df(spark, positions[-2:], id=ids[-2:]),
        EUCLIDEAN_2D,
        5,
    )

    actual = {
        row.id: (row.is_core, row.near_roots)
        for row in previous_df.collect() + changed_df.collect()
        if row.id >= 2
    }
    adjacency = brute_force.squared_distances(positions[2:], positions[2:]) <= 1
    assert actual == {
        id: label[:2]
        for id, label in brute_force.dbscan(
            ids[2:].tolist(), adjacency, 5, None
        ).items()
    }


def test_reading_sparse_changes_does_not_shuffle_base_table(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["id"], sparse_changes=True)
    table.upsert(spark.range(5_000).selectExpr("id", "0 AS value"), 0)
    table.upsert(spark.range(20).selectExpr("id", "1 AS value"), 1)
    table.upsert(
        spark.range(10).selectExpr("id", "2 AS value"), 2, removed=spark.range(15, 25)
    )
    monkeypatch.setattr("blotter.workspace.BROADCAST_BYTES", 0)
    with settings(spark, NO_BROADCAST_CONF), workload(spark) as metrics:
        rows = sorted(table.read().collect())
    assert rows == [
        (id, (id < 20) + (id < 10)) for id in range(5_000) if not 15 <= id < 25
    ]
    assert metrics.shuffled_rows < 500
