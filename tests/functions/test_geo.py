import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tarnmill.functions import geo
from tests.support import assert_same_rows, column, evaluate_expression

METRES_PER_DEGREE = math.pi * geo.EARTH_RADIUS_M / 180


def test_known_distances(frame):
    endpoints = [
        (0, 0, 0, 1),
        (179.5, 0, -179.5, 0),
        (10, 20, -170, -20),
        (5, 90, 99, 90),
        (1, 1, 1, 1),
    ]
    distances_df = frame(endpoints, "a double, b double, c double, d double").select(
        geo.haversine_distance(*map(F.col, "abcd"))
    )
    assert column(distances_df) == pytest.approx(
        [METRES_PER_DEGREE, METRES_PER_DEGREE, 180 * METRES_PER_DEGREE, 0, 0], abs=0.5
    )


def test_distance_is_null_for_invalid_coordinates(frame):
    positions_df = frame(
        [(None, 1), (math.nan, 1), (181, 0), (0, -91)], "lng double, lat double"
    )
    distances_df = positions_df.select(
        geo.Position(0, 0).distance_to(F.col("lng"), F.col("lat"))
    )
    assert set(column(distances_df)) == {None}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_degrees_text_uses_fixed_point_and_rounds_half_away_from_zero(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {
        0.0: "0.00000000",
        -1.5e-8: "-0.00000002",
        -1e-10: "0.00000000",
        180.0: "180.00000000",
    }
    assert evaluate_expression(spark, geo.degrees_text, cases, "double") == cases


def test_validates_wkt_linestrings(spark):
    valid_wkt = ["LINESTRING(0 0,1 1)", "\n linestring ( -180\t90 ,\r\n+1.5  -90 ) "]
    invalid_wkt = [
        "LINESTRING(0 0)",
        "LINESTRING EMPTY",
        "POINT(0 0)",
        "LINESTRING(0 0,1 1",
        None,
    ]
    invalid_wkt += [
        "LINESTRING(0 0,1 91)",
        "LINESTRING(0 0 0,1 1 1)",
        "LINESTRING(0 0,1e1 1)",
    ]
    results = evaluate_expression(
        spark,
        lambda text: geo.is_valid_linestring(geo.parse_wkt_linestring(text)),
        valid_wkt + invalid_wkt,
    )
    assert results == dict.fromkeys(valid_wkt, True) | dict.fromkeys(invalid_wkt, False)


def test_parses_long_wkt_linestring_without_truncation(frame):
    wkt = "LINESTRING(" + ",".join(f"{i / 1000} 0" for i in range(100_001)) + ")"
    line_df = frame([(wkt,)], "wkt string").select(
        geo.parse_wkt_linestring(F.col("wkt")).alias("line")
    )
    metrics_df = line_df.select(
        geo.line_length(F.col("line")), *geo.line_bounds(F.col("line"))
    )
    assert_same_rows(
        metrics_df,
        [(100 * METRES_PER_DEGREE, Decimal(0), Decimal(100), Decimal(0), Decimal(0))],
    )


def test_validates_geojson_linestrings(spark):
    cases = {
        '{"type": "LineString", "coordinates": [[0, 0, 1500], [1.5, 1, 1600]]}': True,
        '{"type": "LineString", "coordinates": [[0, 0], ["1", 1]]}': False,
        '{"type": "LineString", "coordinates": [[0, 0], [1]]}': False,
        '{"type": "LineString", "coordinates": [[0, 0], null]}': False,
        '{"type": "MultiPoint", "coordinates": [[0, 0], [1, 1]]}': False,
        "null": False,
    }
    results = evaluate_expression(
        spark,
        lambda t: geo.is_valid_linestring(
            geo.parse_geojson_linestring(F.parse_json(t))
        ),
        cases,
    )
    assert results == cases
