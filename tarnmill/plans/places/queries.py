"""Geospatial queries over the input tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnmill.plans.places import markets, search
from tarnmill.plans.places.cafe import CAFE, register_distance_functions
from tarnmill.plans.trails.points import parse_points
from tarnmill.sources.inputs import read_input
from tarnmill.workspace import new_folder_url


def nearest_competitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register juice and smoothie sellers as view `competition`; return them nearest first."""
    competitors = search.filter_competitors(_read_places(spark, sf_dir))
    competitors.createOrReplaceTempView("competition")
    ranked = search.with_sorted_cafe_distance(competitors, CAFE)
    return ranked.select("place_id", "name", "amenity", "cuisine", "distance_to_cafe")


def bike_shop_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bicycle shops sorted by distance from the cafe, computed with both SQL UDFs."""
    register_distance_functions(spark)
    shop_distances = search.filter_shops(
        _read_places(spark, sf_dir), "bicycle"
    ).selectExpr(
        "place_id",
        "name",
        "distance_to_cafe(coordinates) AS distance_to_cafe",
        "distance_to_cafe_from(coordinates.lng, coordinates.lat) AS distance_from_numbers",
    )
    return search.sort_by_distance(shop_distances)


def find_bookshops(
    spark: SparkSession, sf_dir: str, name: str = "Folded Page", street: str = "Larkel"
) -> DataFrame:
    """Find bookshops by name and street, with their WKT location and distance from the cafe."""
    return search.search_places(
        search.filter_shops(_read_places(spark, sf_dir), "books"), name, street, CAFE
    )


def places_along_trails(
    spark: SparkSession, sf_dir: str, radius_m: float = 200
) -> DataFrame:
    """Find shops and eateries within `radius_m` of each trail, for trailside promotions."""
    return search.find_places_along_trails(
        _read_places(spark, sf_dir), _read_trail_points(spark, sf_dir), radius_m
    )


def nearest_bike_shops_to_trails(
    spark: SparkSession, sf_dir: str, count: int = 3
) -> DataFrame:
    """Return the `count` bicycle shops nearest to the start of each trail."""
    bike_shops = search.filter_shops(_read_places(spark, sf_dir), "bicycle")
    return search.find_nearest_to_trail_starts(
        bike_shops, _read_trail_points(spark, sf_dir), count
    )


def cluster_food_places(
    spark: SparkSession, sf_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Cluster eateries into market areas by their coordinates and return the assignments."""
    eateries = _read_places(spark, sf_dir).filter(F.col("amenity").isNotNull())
    centroids_table = markets.fit_area_centroids(
        eateries, num_clusters, new_folder_url(spark, "market-areas")
    )
    return markets.assign_areas(eateries, centroids_table)


def _read_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "places")


def _read_trail_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_points(read_input(spark, sf_dir, "trail_points"))
