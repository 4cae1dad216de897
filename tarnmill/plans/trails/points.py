"""Transformations for trails stored as a table of points with sequence numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.documents import id_at, members_at, number_at, text_at
from tarnmill.functions.geo import (
    Position,
    coord_pair,
    fixed_degrees,
    haversine_distance,
    is_valid_coordinate,
    point_wkt,
)
from tarnmill.operators.columns import with_column_evaluated_once
from tarnmill.operators.components import find_connected_components
from tarnmill.operators.lines import build_lines
from tarnmill.operators.ordering import top_n_distinct
from tarnmill.sources.export import Export
from tarnmill.sources.table import TableLayout

POINT_SORT_COLUMNS = ("point_id", "lng", "lat")
EXPORTED_POINTS = TableLayout(
    """point_id bigint, trail_name string, coord_pair string, distance_to_cafe decimal(20, 10),
    user_name string""",
    defaults={"user_name": "current_user()"},
)


def parse_points(raw_points: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid points as `point_id`, `trail_name`, `lng`, `lat` and any `extra_cols`."""
    lng, lat = map(fixed_degrees, _corrected_lng_lat())
    point_id = F.col("sequence_1").alias("point_id")
    valid_df = raw_points.filter(_is_valid_point())
    return valid_df.select(
        point_id, "trail_name", lng.alias("lng"), lat.alias("lat"), *extra_cols
    )


def with_point_fields(documents: DataFrame) -> DataFrame:
    """Extract the point fields and non-null field names from `value`, and serialize it to JSON."""
    value = F.col("value")
    non_null_fields = F.map_filter(
        members_at(value, "$"), lambda _, v: ~F.is_variant_null(v)
    )
    return documents.withColumns(
        {
            "value": F.to_json(value),
            "field_names": F.array_join(F.array_sort(F.map_keys(non_null_fields)), ","),
            "point_id": id_at(value, "$.sequence_1"),
            "trail_name": text_at(value, "$.trail_name"),
            # Latitude and longitude are swapped in the source data.
            "lng": fixed_degrees(number_at(value, "$.latitude")),
            "lat": fixed_degrees(number_at(value, "$.longitude")),
        }
    )


def with_coordinate_text(points: DataFrame) -> DataFrame:
    """Add the coordinates as a `coord_pair` string and a WKT `trail_point`."""
    lng, lat = F.col("lng"), F.col("lat")
    return points.withColumns(
        {"coord_pair": coord_pair(lng, lat), "trail_point": point_wkt(lng, lat)}
    )


def find_invalid_points(raw_points: DataFrame) -> DataFrame:
    """Return rows that lack a trail name, a sequence number or valid coordinates."""
    return raw_points.filter(~_is_valid_point())


def with_cafe_distance(points: DataFrame, cafe: Position) -> DataFrame:
    """Add `distance_to_cafe`, in metres, to the output of `parse_points`."""
    distance = haversine_distance(
        F.lit(cafe.lng), F.lit(cafe.lat), F.col("lng"), F.col("lat")
    )
    return with_column_evaluated_once(points, "distance_to_cafe", distance)


def build_trail_lines(points: DataFrame) -> DataFrame:
    """Aggregate points into per-trail metrics and `vertices` using `build_lines`."""
    return build_lines(points, "trail_name", POINT_SORT_COLUMNS)


def build_wkt_lines(points: DataFrame) -> DataFrame:
    """Build a WKT `LINESTRING` for each trail, with its point count and length."""
    return build_trail_lines(points).select(
        "trail_name",
        "point_count",
        F.concat(F.lit("LINESTRING("), "vertices", F.lit(")")).alias("linestring"),
        F.col("length_m").alias("trail_length"),
    )


def build_geojson_lines(points: DataFrame) -> DataFrame:
    """Build a GeoJSON geometry for each trail, with column names matching the GeoJSON trails."""

    def format_position(lng: Column, lat: Column) -> Column:
        return F.concat(F.lit("["), coord_pair(lng, lat, ","), F.lit("]"))

    geometry = F.concat(
        F.lit('{"coordinates":['), "vertices", F.lit('],"type":"LineString"}')
    )
    return build_lines(
        points, "trail_name", POINT_SORT_COLUMNS, format_position
    ).select(
        F.col("trail_name").alias("feature_name"),
        geometry.alias("geometry"),
        F.col("length_m").alias("trail_length"),
    )


def find_closest_points(points: DataFrame, cafe: Position, count: int) -> DataFrame:
    """Return the `count` distinct points closest to the cafe, with their rank in `nearness`."""
    sort_cols = ["distance_to_cafe", "trail_name", *POINT_SORT_COLUMNS]
    closest = top_n_distinct(
        with_cafe_distance(points, cafe), "nearness", sort_cols, count
    )
    trail_point = point_wkt(F.col("lng"), F.col("lat")).alias("trail_point")
    return closest.select(
        "nearness", "trail_name", "point_id", trail_point, "distance_to_cafe"
    )


def find_trail_networks(points: DataFrame) -> DataFrame:
    """Return each trail with the name and size of its network.

    A network is a connected component of trails that share points, named by its minimum trail name.
    """
    components = find_connected_components(points, "trail_name", ["lng", "lat"])
    return components.withColumnsRenamed(
        {"least": "network_name", "members": "network_trails"}
    )


def export_points(
    points: DataFrame, cafe: Position, location: str, user_name: str | None = None
) -> Export:
    """Export points with their cafe distance and `user_name` (the session user by default)."""
    df = with_cafe_distance(with_coordinate_text(points), cafe)
    if user_name is not None:
        df = df.withColumn("user_name", F.lit(user_name))
    table = Export(points.sparkSession, location, EXPORTED_POINTS)
    table.replace(df)
    return table


def _corrected_lng_lat() -> tuple[Column, Column]:
    """Return (longitude, latitude), correcting for the swapped columns in the source data."""
    return F.col("latitude"), F.col("longitude")


def _is_valid_point() -> Column:
    has_keys = F.col("trail_name").isNotNull() & F.col("sequence_1").isNotNull()
    return has_keys & is_valid_coordinate(*_corrected_lng_lat())
