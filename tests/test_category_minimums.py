"""Tests for the minimum incident counts required to publish a category's clusters, and the cost of checking them."""

from __future__ import annotations

import pytest

from blotter.plans.correlations import eligible_categories, number_clusters
from blotter.workspace import write_and_reload
from tests.workload import workload

NUM_SITES = 3_000


def test_both_thresholds_are_checked_in_single_scan(spark, tmp_path, at_any_size):
    sites_df = spark.range(NUM_SITES).selectExpr(
        "if(id < 4, 'fraud', 'theft') AS category", "1L AS incident_count"
    )
    sites_df = write_and_reload(sites_df, str(tmp_path))
    stats_df = spark.createDataFrame(
        [("fraud", 0, 4), ("theft", 4, 9)], ["category", "root_id", "incident_count"]
    )
    with workload(spark) as metrics:
        assert [
            cluster.category
            for cluster in number_clusters(stats_df, sites_df).collect()
        ] == ["theft"]
    assert metrics.read_rows < 1.1 * NUM_SITES


@pytest.mark.parametrize(
    ("sites", "eligible"),
    [
        ([], set()),
        ([("theft", 9), ("fraud", None)], set()),
        ([("theft", 3), ("theft", 3), ("fraud", 4)], {"theft"}),
        ([("theft", 5), (None, 5), ("", None)], {"theft", None}),
    ],
)
def test_duplicates_and_null_categories_count_towards_thresholds(
    spark, at_any_size, sites, eligible
):
    actual = eligible_categories(
        spark.createDataFrame(sites, "category string, incident_count bigint")
    ).collect()
    assert (
        len(actual) == len(eligible)
        and {category for (category,) in actual} == eligible
    )
