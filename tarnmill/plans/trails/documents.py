"""Parse trail and route files, each containing one GeoJSON document or WKT linestring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.functions import geo
from tarnmill.functions.documents import json_at, text_at, value_at
from tarnmill.operators.columns import with_column_evaluated_once
from tarnmill.sources.json_files import with_collection


def validate_geojson_files(files: DataFrame) -> DataFrame:
    """Return one row per file, flagging valid JSON in `is_valid` and parsing its first feature."""
    feature = F.col("feature")
    parsed = with_column_evaluated_once(
        with_collection(files, "features"), "feature", F.get("elements", 0)
    )
    return _with_line(
        parsed, geo.parse_geojson_linestring(value_at(feature, "$.geometry"))
    ).select(
        "relative_path",
        F.col("document").isNotNull().alias("is_valid"),
        text_at(feature, "$.properties.Name").alias("feature_name"),
        text_at(feature, "$.geometry.type").alias("geometry_type"),
        text_at(F.col("document"), "$.crs.properties.name").alias("specs"),
        json_at(feature, "$.geometry").alias("geometry"),
        json_at(feature, "$.properties").alias("feature_properties"),
        *_line_metrics("trail_length"),
    )


def extract_first_features(files: DataFrame) -> DataFrame:
    """Return the first feature of each valid GeoJSON file.

    Metrics are null unless the geometry is a valid linestring.
    """
    return validate_geojson_files(files).filter("is_valid").drop("is_valid")


def explode_feature_points(files: DataFrame) -> DataFrame:
    """Explode every valid linestring feature in the valid GeoJSON files into one row per point."""
    features = with_collection(files, "features").select(
        "relative_path", F.posexplode("elements").alias("feature_at", "feature")
    )
    positions = geo.parse_geojson_linestring(value_at(F.col("feature"), "$.geometry"))
    lines = _with_line(features, positions).select(
        "relative_path",
        (F.col("feature_at").cast("bigint") + 1).alias("feature_no"),
        text_at(F.col("feature"), "$.properties.Name").alias("feature_name"),
        "line",
    )
    return lines.select("*", F.posexplode("line").alias("point_at", "point")).select(
        "relative_path",
        "feature_no",
        (F.col("point_at").cast("bigint") + 1).alias("point_no"),
        "feature_name",
        geo.fixed_degrees(F.col("point.lng")).alias("lng"),
        geo.fixed_degrees(F.col("point.lat")).alias("lat"),
    )


def parse_wkt_routes(files: DataFrame) -> DataFrame:
    """Parse each file as a WKT linestring, returning `is_valid` and, if so, length and extent."""
    routes = _with_line(files, geo.parse_wkt_linestring(F.col("body")))
    is_valid = F.col("line").isNotNull().alias("is_valid")
    return routes.select("relative_path", is_valid, *_line_metrics("route_length"))


def _with_line(df: DataFrame, positions: Column) -> DataFrame:
    """Add a `line` column: `positions` if they form a valid linestring, otherwise null."""
    valid_line = F.when(geo.is_valid_linestring(F.col("positions")), F.col("positions"))
    return with_column_evaluated_once(
        with_column_evaluated_once(df, "positions", positions), "line", valid_line
    )


def _line_metrics(length_alias: str) -> list[Column]:
    line = F.col("line")
    point_count = F.array_size(line).cast("bigint").alias("point_count")
    return [
        point_count,
        geo.line_length(line).alias(length_alias),
        *geo.line_bounds(line),
    ]
