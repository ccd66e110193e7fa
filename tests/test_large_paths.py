"""End-to-end query tests that force edge-case tables through the large-data code paths."""

from __future__ import annotations

import pytest

from blotter.queries import (
    maps,
    quality,
)
from tests import promises
from tests.made_up import make_edge_case_tables, write_tables


def test_analysis_delay_counts_every_analysis_of_skewed_report(
    spark, tmp_path, as_if_large
):
    source = write_tables(tmp_path, **make_edge_case_tables(seed=2))
    promises.approx_analysis_delay(
        quality.approx_analysis_delay(spark, source).toArrow(), source
    )


def test_patrol_sites_are_ranked_across_partitions(spark, tmp_path, as_if_large):
    source = write_tables(tmp_path, **make_edge_case_tables(seed=2))
    promises.patrol_coverage(maps.patrol_coverage(spark, source).toArrow(), source)
