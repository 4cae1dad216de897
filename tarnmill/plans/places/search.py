"""Filter places by tag and compute their distances to the cafe and the trails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.functions.geo import Position, is_valid_coordinate, point_wkt
from tarnmill.functions.text import contains_any_ignore_case
from tarnmill.operators.joins import salted_join
from tarnmill.operators.proximity import nearest, join_within_distance

# A competitor matches either an amenity type together with a name keyword, or a cuisine.
COMPETITOR_AMENITIES = ("fast_food", "cafe", "restaurant", "juice_bar")
COMPETITOR_NAME_WORDS = ("jamba", "juice", "superfruit")
COMPETITOR_CUISINES = ("smoothie", "juice")


def filter_competitors(places: DataFrame) -> DataFrame:
    """Filter to places that sell juice or smoothies, based on name or cuisine."""
    is_eatery = F.col("amenity").isin(*COMPETITOR_AMENITIES)
    matches_name = is_eatery & contains_any_ignore_case(
        F.col("name"), *COMPETITOR_NAME_WORDS
    )
    return places.filter(
        matches_name | F.col("cuisine").rlike("|".join(COMPETITOR_CUISINES))
    )


def filter_shops(places: DataFrame, shop_type: str) -> DataFrame:
    """Filter to places whose `shop` tag equals `shop_type`, such as `bicycle`."""
    return places.filter(F.col("shop") == shop_type)


def filter_valid_coordinates(places: DataFrame) -> DataFrame:
    """Filter to places with valid coordinates and add top-level `lng` and `lat` columns."""
    lng, lat = _position()
    return places.filter(is_valid_coordinate(lng, lat)).withColumns(
        {"lng": lng, "lat": lat}
    )


def with_sorted_cafe_distance(places: DataFrame, cafe: Position) -> DataFrame:
    """Add `distance_to_cafe` and sort nearest first. Places without coordinates sort last."""
    return sort_by_distance(
        places.withColumn("distance_to_cafe", cafe.distance_to(*_position()))
    )


def sort_by_distance(places: DataFrame) -> DataFrame:
    return places.orderBy(F.asc_nulls_last("distance_to_cafe"), "place_id")


def search_places(
    places: DataFrame, name: str, street: str, cafe: Position
) -> DataFrame:
    """Find places by name and street substring, with their WKT location and distance to `cafe`."""
    matches = places.filter(
        F.col("name").contains(name) & F.col("addr_street").contains(street)
    )
    return matches.select(
        "place_id",
        "name",
        F.when(is_valid_coordinate(*_position()), point_wkt(*_position())).alias(
            "location_wkt"
        ),
        cafe.distance_to(*_position()).alias("distance_to_cafe"),
    )


def find_places_along_trails(
    places: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Join each trail to places within `radius_m` of any of its points, with minimum distance."""
    valid_places = filter_valid_coordinates(places).select(
        "place_id", "name", "lng", "lat"
    )
    return join_within_distance(points, "trail_name", valid_places, radius_m).drop(
        "lng", "lat"
    )


def find_nearest_to_trail_starts(
    places: DataFrame, points: DataFrame, count: int
) -> DataFrame:
    """Return the `count` places nearest to each trail's first point, with rank in `nearness`."""
    first_point = F.min(F.struct("point_id", "lng", "lat")).alias("start")
    starts = (
        points.groupBy("trail_name").agg(first_point).select("trail_name", "start.*")
    )
    ranked = nearest(
        starts, "trail_name", filter_valid_coordinates(places), "place_id", count
    )
    with_names = salted_join(ranked, places.select("place_id", "name"), ["place_id"])
    return with_names.select("trail_name", "nearness", "place_id", "name", "distance_m")


def _position() -> tuple[Column, Column]:
    return F.col("coordinates.lng"), F.col("coordinates.lat")
