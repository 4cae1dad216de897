"""Per-trail extents and the overall bounding box across the point and GeoJSON sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.geo import bbox_wkt
from tarnmill.plans.trails.points import build_trail_lines

EXTENT_EXPRS = (
    "min_lng AS min_eastwest",
    "max_lng AS max_eastwest",
    "min_lat AS min_northsouth",
    "max_lat AS max_northsouth",
)


def union_trail_extents(points: DataFrame, features: DataFrame) -> DataFrame:
    """Return the length and extent of each trail from `parse_points` and `extract_first_features`.

    Trails that appear in both sources are not deduplicated.
    """
    point_trails = build_trail_lines(points).selectExpr(
        "'points' AS trail_source",
        "trail_name AS source_key",
        "trail_name AS feature_name",
        *EXTENT_EXPRS,
        "length_m AS trail_length",
    )
    geojson_trails = features.filter(F.col("point_count").isNotNull()).selectExpr(
        "'geojson' AS trail_source",
        "relative_path AS source_key",
        "feature_name",
        *EXTENT_EXPRS,
        "trail_length",
    )
    return point_trails.unionByName(geojson_trails)


def compute_bounding_box(points: DataFrame, features: DataFrame) -> DataFrame:
    """Return the bounding box of all trails as one row with four bounds and a WKT `polygon`.

    The result does not depend on which trail a point belongs to, so no linestrings are built.
    """
    feature_bounds = features.select("min_lng", "max_lng", "min_lat", "max_lat")
    bounds = feature_bounds.union(points.select("lng", "lng", "lat", "lat")).agg(
        F.min("min_lng").alias("western_edge"),
        F.max("max_lng").alias("eastern_edge"),
        F.min("min_lat").alias("southern_edge"),
        F.max("max_lat").alias("northern_edge"),
    )
    return bounds.withColumn("polygon", bbox_wkt(*map(F.col, bounds.columns)))
