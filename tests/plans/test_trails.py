import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tarnmill.operators.changes import update_where
from tarnmill.plans.places.cafe import CAFE
from tarnmill.plans.trails import documents, extents, points, queries
from tarnmill.sources.inputs import SCHEMAS
from tests.support import assert_same_rows, column, rows


def test_parse_points_corrects_swapped_coordinates_and_excludes_invalid_rows(frame):
    invalid_rows = [
        (None, "a", 0, 0),
        (1, None, 0, 0),
        (1, "a", math.nan, 0),
        (1, "a", 39.7, -104.9),
    ]
    invalid_rows += [(1, "a", None, 0)]
    raw_df = frame(
        [(1, "a", -180, 0.000000005), *invalid_rows], SCHEMAS["trail_points"]
    )
    parsed_df = points.with_coordinate_text(points.parse_points(raw_df))
    assert column(parsed_df, "trail_point") == ["POINT(-180.00000000 0.00000001)"]
    assert points.find_invalid_points(raw_df).count() == 5


def test_linestrings_round_trip_through_wkt_and_geojson(spark, sf_dir):
    lines = queries.trail_linestrings(spark, sf_dir).filter("point_count > 1")
    expected = rows(lines.drop("linestring"))

    wkt_files = lines.selectExpr("trail_name AS relative_path", "linestring AS body")
    routes = documents.parse_wkt_routes(wkt_files)
    assert_same_rows(
        routes.select("relative_path", "point_count", "route_length"), expected
    )

    geojson_files = queries.export_trails_geojson(spark, sf_dir).selectExpr(
        "feature_name AS relative_path",
        """'{"features":[{"geometry":' || geometry || '}]}' AS body""",
    )
    features = documents.extract_first_features(geojson_files).dropna(
        subset="point_count"
    )
    assert_same_rows(
        features.select("relative_path", "point_count", "trail_length"), expected
    )


def test_feature_positions_are_preserved_when_first_geometry_is_null(files):
    line = {"type": "LineString", "coordinates": [[1, 2, 3], [4, 5]]}
    features = [{"geometry": None}, {"properties": {"Name": 7}, "geometry": line}]
    body = json.dumps({"features": features})
    trails = files({"two": body, "cut": body[:-1]})
    first_features = documents.extract_first_features(trails).select(
        "relative_path", "geometry", "point_count"
    )
    assert rows(first_features) == [("two", None, None)]
    exploded_df = documents.explode_feature_points(trails)
    assert rows(exploded_df) == [("two", 2, 1, "7", 1, 2), ("two", 2, 2, "7", 4, 5)]
    assert column(documents.validate_geojson_files(trails).filter("NOT is_valid")) == [
        "cut"
    ]


def test_bounding_box_is_all_null_without_trails(frame, files):
    empty_points = points.parse_points(frame([], SCHEMAS["trail_points"]))
    bbox = extents.compute_bounding_box(
        empty_points, documents.extract_first_features(files({"a": "{}"}))
    )
    assert rows(bbox) == [(None,) * 5]


def test_export_user_name_defaults_to_current_user(spark, frame, tmp_path):
    parsed_df = points.parse_points(frame([(1, "a", *CAFE)], SCHEMAS["trail_points"]))
    [exported_row] = (
        points.export_points(parsed_df, CAFE, str(tmp_path)).read().collect()
    )
    assert exported_row.user_name == spark.sql("SELECT current_user()").first()[0]
    assert exported_row.distance_to_cafe < 0.01


def make_large_file(spark, features, notes_each):
    """Build a one-row DataFrame holding a large GeoJSON file.

    A short LineString is followed by `features` features, each with `notes_each` 10 MB strings.
    """
    first_feature = {
        "geometry": {"type": "LineString", "coordinates": [[1, 2], [3, 4]]}
    }
    note = F.concat(
        F.lit('"'), F.repeat(F.col("id").cast("string"), 10**7), F.lit('",')
    )
    feature = F.concat(
        F.lit(', {"properties": ['), F.repeat(note, notes_each), F.lit("0]}")
    )
    envelope = (
        f'{{"features": [{json.dumps(first_feature)}',
        '], "crs": {"properties": {"name": "x"}}}',
    )
    body = F.concat(F.lit(envelope[0]), F.repeat(feature, features), F.lit(envelope[1]))
    return spark.range(1).select(
        F.lit("big.json").alias("relative_path"), body.alias("body")
    )


def test_file_exceeding_variant_size_limit_is_parsed(spark):
    first_features = documents.extract_first_features(
        make_large_file(spark, features=14, notes_each=1)
    )
    assert rows(first_features.select("specs", "point_count")) == [("x", 2)]


def test_feature_exceeding_variant_size_limit_raises_with_file_name(spark):
    with pytest.raises(Exception, match="big.json .* over 128 MiB"):
        documents.explode_feature_points(
            make_large_file(spark, features=1, notes_each=14)
        ).count()


def test_external_parquet_readers_see_only_current_export_rows(spark, frame, tmp_path):
    def read_user_names():
        duckdb_rows = duckdb.sql(
            f"SELECT user_name FROM '{tmp_path}/**/*.parquet'"
        ).fetchall()
        assert_same_rows(
            spark.read.parquet(export_table.location).select("user_name"), duckdb_rows
        )
        return sorted(name for (name,) in duckdb_rows)

    parsed_df = points.parse_points(
        frame([(1, "a", 0, 0), (2, "a", 0, 1)], SCHEMAS["trail_points"])
    )
    export_table = points.export_points(
        parsed_df, CAFE, str(tmp_path / "points"), "ann"
    )
    update_where(export_table, F.col("point_id") == 1, {"user_name": F.lit("bob")})
    assert read_user_names() == ["ann", "bob"]
    with pytest.raises(Exception, match="broken"):
        update_where(
            export_table, F.col("point_id") == 2, {"user_name": F.raise_error("broken")}
        )
    assert read_user_names() == ["ann", "bob"]


def test_export_backs_up_unrelated_files_in_target_directory(frame, tmp_path):
    (tmp_path / "points").mkdir()
    (tmp_path / "points" / "letter").write_text("keep me")
    parsed_df = points.parse_points(frame([(1, "a", 0, 0)], SCHEMAS["trail_points"]))
    assert (
        points.export_points(parsed_df, CAFE, str(tmp_path / "points")).read().count()
        == 1
    )
    assert [file.read_text() for file in tmp_path.glob("points-replaced-*/*")] == [
        "keep me"
    ]
