from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from blotter.functions import clock, geo, rules
from blotter.functions.exact import rounded_mean
from blotter.schemas import conform_output
from tests.limits import settings


def assert_cases(spark, schema, expression, cases):
    """Check the expression against each case, a tuple of input column values followed by the expected result."""
    result_rows = (
        spark.createDataFrame([case[:-1] for case in cases], schema)
        .select(expression)
        .collect()
    )
    assert [value for (value,) in result_rows] == [case[-1] for case in cases]


def test_risk_levels(spark):
    cases = [
        (4.0, 3, "critical"),
        (3.996, 250, "high"),
        (3.0, 3, "high"),
        (5.0, 2, "medium"),
        (2.0, 1, "medium"),
        (1.0, 5, "medium"),
        (1.75, 4, "low"),
    ]
    assert_cases(spark, "mean double, n int", rules.risk_level("mean", "n"), cases)


def test_organized_flag_and_confidence_score(spark):
    cases = [
        (4, 21, 3.5, (True, Decimal("0.57"))),
        (4, 45, 2.5, (True, Decimal("0.39"))),
        (4, 46, 2.5, (False, Decimal("0.38"))),
        (3, 0, 5.0, (False, Decimal("0.72"))),
        (4, 0, 2.25, (False, Decimal("0.60"))),
        (25, 59, 1.0, (False, Decimal("1.00"))),
        (3, 140, 1.0, (False, Decimal("-0.22"))),
        (25, 0, None, (None, None)),
    ]
    input_cols = ("n", "span", "mean")
    flag_and_score = F.struct(
        rules.is_likely_organized(*input_cols),
        rules.confidence_score(*input_cols).cast("decimal(3,2)"),
    )
    assert_cases(spark, "n bigint, span int, mean double", flag_and_score, cases)


def test_score_rounds_half_away_from_zero_using_shortest_decimal_repr(spark):
    ties = [Decimal(thousandths).scaleb(-3) for thousandths in range(-9_985, 1_000, 10)]
    scores_df = spark.createDataFrame([(float(tie),) for tie in ties], "score double")
    actual = [
        row.score
        for row in conform_output(scores_df, {"score": "decimal(3,2)"}).collect()
    ]
    assert actual == [tie.quantize(Decimal("0.01"), ROUND_HALF_UP) for tie in ties]


def test_cluster_keys(spark):
    cases = [("theft", 0, "theft_0"), ("", 12, "_12"), ("theft", -1, None)]
    assert_cases(
        spark,
        "category string, number int",
        rules.cluster_key("category", "number"),
        cases,
    )


def test_mean_rounds_half_away_from_zero_without_precision_loss(spark):
    def expected_mean(total, count):
        hundredths = math.floor(abs(Fraction(100 * total, count)) + Fraction(1, 2))
        return Decimal(-hundredths if total < 0 else hundredths).scaleb(-2)

    inputs = [
        (total, count) for total in range(-25, 26) for count in (1, 3, 8, 200)
    ] + [(10**15 - 1, 2 * 10**17)]
    cases = [(*pair, expected_mean(*pair)) for pair in inputs]
    assert_cases(spark, "total bigint, n bigint", rounded_mean("total", "n"), cases)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    cases = [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 3, 1), (1, 23, 1, 93_600)),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 30), (0, 2, 1, 86_400)),
        (datetime(2024, 1, 6, 0, 0, 0, 1), datetime(2024, 1, 7), (6, 0, 0, 86_399)),
        (datetime(2024, 1, 7, 0, 0, 0, 1), datetime(2024, 1, 7), (0, 0, -1, -1)),
    ]
    duration_cols = (clock.time_span_days("a", "b"), clock.seconds_between("a", "b"))
    time_cols = (clock.day_of_week("a"), clock.hour_of_day("a"), *duration_cols)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_cases(
            spark, "a timestamp_ntz, b timestamp_ntz", F.struct(*time_cols), cases
        )


def test_period_index_handles_pre_epoch_and_far_future_timestamps(spark):
    cases = [
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), -1),
        (datetime(1970, 1, 1), 0),
        (datetime.max, 70_389_527),
    ]
    assert_cases(
        spark, "at timestamp_ntz", clock.period_index("at", timedelta(hours=1)), cases
    )


def test_grid_index_is_unaffected_by_floating_point_error(spark):
    cases = [
        (0.29, 29),
        (0.57, 57),
        (0.28999999, 28),
        (-0.07, -7),
        (-0.00000001, -1),
        (999.99999999, 99_999),
    ]
    assert_cases(spark, "degrees double", geo.grid_index("degrees", 100), cases)


def test_haversine_distance(spark):
    cases = [
        (0.0, 179.5, 0.0, -179.5, 111.195),
        (90.0, 0.0, -90.0, 0.0, 20015.087),
        (None, 0.0, 0.0, 0.0, None),
    ]
    assert_cases(
        spark,
        "a double, b double, c double, d double",
        F.round(geo.haversine_km(*"abcd"), 3),
        cases,
    )


def test_point_on_tile_boundary_maps_to_southeast_tile(spark):
    cases = [
        (0.0, 0.0, (32, 32)),
        (1e-8, -1e-8, (31, 31)),
        (85.0, -180.0, (0, 0)),
        (-85.0, 5.625, (33, 63)),
    ]
    assert_cases(
        spark,
        "lat double, lng double",
        F.struct(*geo.mercator_tile("lat", "lng", 6)),
        cases,
    )
