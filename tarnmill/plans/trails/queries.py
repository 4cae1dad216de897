"""Trail queries over the tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.operators.changes import update_where
from tarnmill.plans.places.cafe import CAFE
from tarnmill.plans.trails import documents, extents, points
from tarnmill.reporting import report
from tarnmill.sources.inputs import (
    read_packed_files,
    read_input,
    restore_stage,
    unpack_stage,
)
from tarnmill.sources.parquet_folder import (
    read_parquet_documents,
    find_unreadable_parquet_files,
)
from tarnmill.workspace import materialize, new_folder_url


def type_trail_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid trail points with corrected coordinates and WKT (view `typed_trail_points`)."""
    raw_points = read_input(spark, sf_dir, "trail_points")
    report(
        points.find_invalid_points(raw_points),
        new_folder_url(spark, "points"),
        "unusable trail points",
    )
    parsed_points = points.with_coordinate_text(points.parse_points(raw_points))
    parsed_points.createOrReplaceTempView("typed_trail_points")
    return parsed_points


def external_point_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query Parquet files with any schema in place, as documents (view `point_documents`)."""
    folder = restore_stage(spark, sf_dir, "points")
    read_parquet_documents(folder).createOrReplaceTempView("point_documents")
    report(
        find_unreadable_parquet_files(folder),
        new_folder_url(spark, "parquet"),
        "unreadable point files",
    )
    return points.with_point_fields(spark.table("point_documents"))


def trail_linestrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trail as a WKT linestring, with its length."""
    return points.build_wkt_lines(_read_points(spark, sf_dir))


def export_trails_geojson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trail as a GeoJSON linestring, with its length."""
    return points.build_geojson_lines(_read_points(spark, sf_dir))


def closest_trail_points(
    spark: SparkSession, sf_dir: str, count: int = 100
) -> DataFrame:
    """Return the trail points closest to the cafe, as WKT for display on a map."""
    return points.find_closest_points(_read_points(spark, sf_dir), CAFE, count)


def trail_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group trails into networks (connected components) linked by shared points."""
    return points.find_trail_networks(_read_points(spark, sf_dir))


def export_trail_point_table(
    spark: SparkSession,
    sf_dir: str,
    table_name: str = "exported_trail_points",
    location: str | None = None,
    user_name: str = "exporter",
    first_point_user_name: str = "I am amazing",
) -> DataFrame:
    """Export points and cafe distances to Parquet, then update each first point's `user_name`."""
    table_location = f"{location or new_folder_url(spark, 'export')}/{table_name}"
    table = points.export_points(
        _read_points(spark, sf_dir), CAFE, table_location, user_name
    )
    update_where(
        table, F.col("point_id") == 1, {"user_name": F.lit(first_point_user_name)}
    )
    exported_df = table.read()
    exported_df.createOrReplaceTempView(table_name)
    return exported_df.withColumn(
        "distance_to_cafe", F.col("distance_to_cafe").cast("double")
    )


def load_geojson_trails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read GeoJSON files in place, returning a typed row per valid file (view `geojson_trails`)."""
    files = materialize(
        documents.validate_geojson_files(unpack_stage(spark, sf_dir, "trails").read())
    )
    invalid_files = files.filter(~F.col("is_valid")).select("relative_path")
    report(invalid_files, new_folder_url(spark, "geojson"), "unreadable trail files")
    trails = files.filter("is_valid").drop(
        "is_valid", "min_lng", "max_lng", "min_lat", "max_lat"
    )
    trails.createOrReplaceTempView("geojson_trails")
    return trails


def flatten_geojson_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the linestrings in all GeoJSON files into points with sequence numbers."""
    return documents.explode_feature_points(read_packed_files(spark, sf_dir, "trails"))


def load_wkt_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse WKT routes and compute the length and extent of each valid linestring."""
    return documents.parse_wkt_routes(read_packed_files(spark, sf_dir, "routes"))


def trails_and_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the point and GeoJSON trails, with length and extent (view `trails_and_boundaries`)."""
    trails = extents.union_trail_extents(
        _read_points(spark, sf_dir), _read_features(spark, sf_dir)
    )
    trails.createOrReplaceTempView("trails_and_boundaries")
    return trails


def trails_bounding_polygon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bounding box of all point and GeoJSON trails, as bounds and a WKT polygon."""
    return extents.compute_bounding_box(
        _read_points(spark, sf_dir), _read_features(spark, sf_dir)
    )


def _read_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return points.parse_points(read_input(spark, sf_dir, "trail_points"))


def _read_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return documents.extract_first_features(read_packed_files(spark, sf_dir, "trails"))
