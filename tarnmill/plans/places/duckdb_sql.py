"""DuckDB SQL equivalents of the geospatial queries, over views named after the input tables."""

from tarnmill.plans.duckdb_parts import (
    round_degrees,
    haversine_metres,
    metres_from_cafe,
    is_valid_coordinate,
)
from tarnmill.plans.trails.duckdb_sql import TYPED_POINTS_SQL

HAS_VALID_COORDINATES = is_valid_coordinate("coordinates.lng", "coordinates.lat")
DISTANCE_TO_CAFE = metres_from_cafe("coordinates.lng", "coordinates.lat")
DISTANCE_TO_POINT = haversine_metres("lng", "lat", "coordinates.lng", "coordinates.lat")

COMPETITORS_SQL = f"""
    SELECT place_id, name, amenity, cuisine, {DISTANCE_TO_CAFE} AS distance_to_cafe
    FROM places
    WHERE regexp_matches(cuisine, 'smoothie|juice')
       OR (regexp_matches(lower(name), 'jamba|juice|superfruit')
           AND amenity IN ('fast_food', 'cafe', 'restaurant', 'juice_bar'))"""

BIKE_SHOP_DISTANCES_SQL = f"""
    SELECT place_id, name, {DISTANCE_TO_CAFE} AS distance_to_cafe,
           distance_to_cafe AS distance_from_numbers
    FROM places WHERE shop = 'bicycle'"""

FOUND_BOOKSHOPS_SQL = f"""
    SELECT place_id, name,
           CASE WHEN {HAS_VALID_COORDINATES} THEN concat(
               'POINT(', {round_degrees("coordinates.lng")}, ' ', {round_degrees("coordinates.lat")}, ')')
           END AS location_wkt,
           {DISTANCE_TO_CAFE} AS distance_to_cafe
    FROM places
    WHERE shop = 'books' AND contains(name, 'Folded Page') AND contains(addr_street, 'Larkel')"""

# The latitude prefilter is safe because 200 metres is less than 0.002 degrees of latitude.
PLACES_ALONG_TRAILS_SQL = f"""
    SELECT trail_name, place_id, name, min({DISTANCE_TO_POINT}) AS distance_m
    FROM ({TYPED_POINTS_SQL})
    JOIN places ON coordinates.lat BETWEEN lat::DOUBLE - 0.002 AND lat::DOUBLE + 0.002
    WHERE {HAS_VALID_COORDINATES}
    GROUP BY ALL HAVING distance_m <= 200"""

NEAREST_BIKE_SHOPS_SQL = f"""
    WITH starts AS (SELECT DISTINCT ON (trail_name) * FROM ({TYPED_POINTS_SQL})
                    ORDER BY trail_name, point_id, lng, lat)
    SELECT trail_name,
           (row_number() OVER (PARTITION BY trail_name ORDER BY distance_m, place_id))::INTEGER
           AS nearness,
           place_id, name, distance_m
    FROM (SELECT *, {DISTANCE_TO_POINT} AS distance_m
          FROM starts, places WHERE shop = 'bicycle' AND {HAS_VALID_COORDINATES})
    QUALIFY nearness <= 3"""
