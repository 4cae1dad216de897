"""The cafe's location, used as the origin for DataFrame and SQL distance calculations."""

from pyspark.sql import SparkSession

from tarnmill.functions.geo import EARTH_RADIUS_M, Position

# The cafe's coordinates, in degrees.
CAFE = Position(lng=-104.97300245114094, lat=39.76471253574085)


def register_distance_functions(spark: SparkSession, cafe: Position = CAFE) -> None:
    """Register the SQL UDFs `distance_to_cafe(point)` and `distance_to_cafe_from(lng, lat)`.

    The names differ because Spark does not support function overloading. Both are inlined into
    the calling query and return the same distance in metres as `Position.distance_to`.
    """
    haversine = f"""(
        pow(sin(radians(lat - {cafe.lat!r}D) / 2), 2)
        + cos(radians({cafe.lat!r}D)) * cos(radians(lat))
            * pow(sin(radians(lng - {cafe.lng!r}D) / 2), 2))"""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION distance_to_cafe_from(lng DOUBLE, lat DOUBLE)
        RETURNS DOUBLE
        RETURN CASE WHEN abs(lng) <= 180 AND abs(lat) <= 90
            THEN {2 * EARTH_RADIUS_M!r}D * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine})))
        END""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION distance_to_cafe(point STRUCT<lng DOUBLE, lat DOUBLE>)
        RETURNS DOUBLE
        RETURN distance_to_cafe_from(point.lng, point.lat)""")
