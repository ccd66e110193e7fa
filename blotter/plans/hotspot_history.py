"""Hotspot history: past snapshots, lifecycle tracking, and backtesting against the following week's incidents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import timestamp
from blotter.functions.geo import chord_length, unit_vector
from blotter.functions.rules import NOMINAL_RADIUS_KM
from blotter.operators.boxes import BoxTree
from blotter.operators.components import connected_components
from blotter.operators.dbscan import NOISE, drop_noise
from blotter.operators.ordering import sort_rows
from blotter.operators.proximity import deduplicate_points
from blotter.operators.space import euclidean_space
from blotter.plans.hotspot_profiles import hotspot_centers
from blotter.plans.hotspots import (
    LOOKBACK_DAYS,
    HOTSPOT_SUMMARY_SCHEMA,
    hotspot_reports,
    aggregate_hotspot_sites,
    hotspot_stats,
    label_hotspots,
    neighborhood,
)
from blotter.plans.incidents import (
    POINT_KWARGS,
    LOCATION_COLUMNS,
    filter_historical_lookback,
    most_frequent_value,
    filter_located,
    aggregate_incidents,
    filter_lookback,
)
from blotter.schemas import Schema, conform_output
from blotter.workspace import materialize

HOTSPOT_HISTORY_SCHEMA: Schema = {"run_time": "timestamp_ntz", **HOTSPOT_SUMMARY_SCHEMA}


def weekly_run_times(last_run_time: datetime, count: int) -> list[datetime]:
    """Return `count` weekly run times in ascending order, ending at `last_run_time`."""
    return [last_run_time - timedelta(weeks=weeks) for weeks in reversed(range(count))]


def explode_by_run(
    incidents: DataFrame, run_times: Sequence[datetime], days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Explode located incidents into one row per run whose lookback window contains them.

    `run` is the index into `run_times`.
    """
    in_range = filter_lookback(filter_located(incidents), days, min(run_times))
    in_range = in_range.filter(F.col("created_at") <= timestamp(max(run_times)))
    exploded = in_range.select(
        "*", F.posexplode(_timestamp_array(run_times)).alias("run", "run_time")
    )
    in_lookback = (
        f"created_at > run_time - INTERVAL {days} DAYS AND created_at <= run_time"
    )
    return exploded.filter(in_lookback).drop("run_time")


def hotspot_snapshots(incidents: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Compute the hotspots that each run would have published. All runs are clustered in one job."""
    labelled = label_hotspots(
        aggregate_hotspot_sites(explode_by_run(incidents, run_times), "run"),
        by=["run"],
        label=None,
    )
    numbered = sort_rows(
        hotspot_stats(labelled, ["run", "root_id"]), ["root_id"], ["run"]
    ).with_rank("hotspot_id")
    return conform_output(
        numbered.to_frame().withColumn(
            "run_time", _timestamp_array(run_times)[F.col("run")]
        ),
        HOTSPOT_HISTORY_SCHEMA,
    )


def compute_lifecycle(
    incidents: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """Classify how hotspots changed between two runs.

    Returns one row per pair of earlier and later hotspots that share reports, plus one row per unmatched hotspot.
    """
    sizes, overlaps = _compute_sizes_and_overlaps(incidents, [earlier, later])
    transitions = overlaps.drop("run")
    for run, side in enumerate(("earlier", "later")):
        hotspots = sizes.filter(F.col("run") == run).selectExpr(
            f"hotspot_id AS {side}_id", f"size AS {side}_count"
        )
        overlap_counts = overlaps.groupBy(f"{side}_id").agg(
            F.count("*").alias(f"{side}_links")
        )
        transitions = transitions.join(
            hotspots.join(overlap_counts, f"{side}_id", "left"), f"{side}_id", "full"
        )
    change_kind = F.expr("""
        CASE WHEN earlier_id IS NULL THEN 'new'
             WHEN later_id IS NULL THEN 'ended'
             WHEN earlier_links = 1 THEN if(later_links = 1, 'continued', 'merged')
             ELSE if(later_links = 1, 'split', 'regrouped') END
    """)
    id_columns = ["earlier_id", "later_id"]
    count_columns = ["earlier_count", "later_count", "shared_reports"]
    return (
        transitions.select(
            *id_columns, *count_columns, change_kind.alias("change_kind")
        )
        .fillna(NOISE, id_columns)
        .fillna(0, count_columns)
    )


def track_hotspots(incidents: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Assign each run's hotspots to tracks. Mutual best matches in consecutive runs belong to the same track."""
    run_times = sorted(run_times)
    sizes, overlaps = _compute_sizes_and_overlaps(incidents, run_times)

    def find_best_matches(source_col: str, target_col: str) -> DataFrame:
        return overlaps.groupBy("run", source_col).agg(
            most_frequent_value(target_col, "shared_reports").alias(target_col)
        )

    def encode_node_id(run_expr: str, hotspot_expr: str) -> str:
        return f"shiftleft(bigint({run_expr}), 32) + {hotspot_expr}"

    forward_matches = find_best_matches("earlier_id", "later_id")
    backward_matches = find_best_matches("later_id", "earlier_id")
    mutual_matches = forward_matches.join(
        backward_matches, ["run", "earlier_id", "later_id"]
    )
    predecessors = sizes.selectExpr(
        "run + 1 AS run", "hotspot_id AS earlier_id", "size AS earlier_size"
    )
    continued = mutual_matches.join(
        predecessors, ["run", "earlier_id"]
    ).withColumnRenamed("later_id", "hotspot_id")
    hotspots = materialize(sizes.join(continued, ["run", "hotspot_id"], "left"))

    # Node ids sort by run, so the root of each connected component is the first hotspot of its track.
    current_node = encode_node_id("run", "hotspot_id")
    previous_node = encode_node_id("run - 1", "earlier_id")
    roots = connected_components(
        hotspots.selectExpr(
            f"{current_node} AS src",
            f"coalesce({previous_node}, {current_node}) AS dst",
        )
    )
    first_run = F.shiftright("root", 32).cast("int")
    return hotspots.join(roots, F.expr(f"{current_node} = node")).select(
        _timestamp_array(run_times)[F.col("run")].alias("run_time"),
        "hotspot_id",
        F.col("size").alias("incident_count"),
        _timestamp_array(run_times)[first_run].alias("track_start"),
        F.col("root").bitwiseAND(2**32 - 1).cast("int").alias("track_hotspot_id"),
        (F.col("run") - first_run + 1).alias("age_runs"),
        (F.col("size") - F.col("earlier_size")).alias("count_change"),
    )


def hit_rate(incidents: DataFrame, as_of: datetime, test_days: int = 7) -> DataFrame:
    """Compute, per category, how many incidents of the last `test_days` fell in hotspots built from earlier data.

    `hits` counts incidents in the neighbourhood of a core point. `circle_hits` counts those within the published
    radius of a hotspot's centre.
    """
    located = filter_located(incidents)
    training_incidents = filter_historical_lookback(
        located, LOOKBACK_DAYS, as_of - timedelta(days=test_days)
    )
    members = materialize(
        drop_noise(
            label_hotspots(
                aggregate_incidents(training_incidents, *LOCATION_COLUMNS), label=None
            )
        )
    )
    core_index = BoxTree.build(
        deduplicate_points(members.filter("is_core"), LOCATION_COLUMNS, **POINT_KWARGS),
        neighborhood(),
    )

    vector = unit_vector("center_lat", "center_lng")
    centers = deduplicate_points(
        hotspot_centers(members, "root_id").withColumns(vector),
        list(vector),
        key="root_id",
    )
    center_index = BoxTree.build(
        centers, euclidean_space(list(vector), chord_length(NOMINAL_RADIUS_KM))
    )

    site_columns = [*LOCATION_COLUMNS, "category", "incident_count"]
    test_sites = materialize(
        aggregate_hotspot_sites(
            filter_historical_lookback(located, test_days, as_of)
        ).select(*site_columns)
    )
    core_hits = core_index.labels_in_reach(test_sites, site_columns)
    circle_hits = center_index.labels_in_reach(
        test_sites.withColumns(unit_vector()), site_columns
    )

    def count_by_category(sites: DataFrame, name: str) -> DataFrame:
        return sites.groupBy("category").agg(F.sum("incident_count").alias(name))

    return (
        count_by_category(test_sites, "test_incidents")
        .join(count_by_category(core_hits, "hits"), "category", "left")
        .join(count_by_category(circle_hits, "circle_hits"), "category", "left")
        .fillna(0)
        .withColumn("hit_rate", F.col("hits") / F.col("test_incidents"))
    )


def _compute_sizes_and_overlaps(
    incidents: DataFrame, run_times: Sequence[datetime]
) -> tuple[DataFrame, DataFrame]:
    """Return the `size` of each run's hotspots, and the shared report counts between hotspots of consecutive runs."""
    labelled = label_hotspots(
        hotspot_reports(explode_by_run(incidents, run_times), "run"), by=["run"]
    )
    members = materialize(
        drop_noise(labelled).select("run", "report_id", "hotspot_id", "incident_count")
    )
    sizes = members.groupBy("run", "hotspot_id").agg(
        F.sum("incident_count").alias("size")
    )
    earlier_members = members.selectExpr(
        "run + 1 AS run", "report_id", "hotspot_id AS earlier_id"
    )
    later_members = members.selectExpr("run", "report_id", "hotspot_id AS later_id")
    shared_by_pair = earlier_members.join(later_members, ["run", "report_id"]).groupBy(
        "run", "earlier_id", "later_id"
    )
    return materialize(sizes), materialize(
        shared_by_pair.agg(F.count("*").alias("shared_reports"))
    )


def _timestamp_array(run_times: Sequence[datetime]) -> Column:
    return F.array(*map(timestamp, run_times))
