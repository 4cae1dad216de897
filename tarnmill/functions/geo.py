"""Geospatial expressions using a spherical Earth model.

A point is a `struct<lng, lat>` in degrees and a linestring is an array of points. Longitude always
comes first, and distances are in metres.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnmill.functions.documents import array_at, number_at, text_at

EARTH_RADIUS_M = 6_371_008.8

WKT_NUMBER = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"
WKT_SPACE = r"[ \t\r\n]"
WKT_POSITION = rf"{WKT_SPACE}*+{WKT_NUMBER}{WKT_SPACE}++{WKT_NUMBER}{WKT_SPACE}*+"
# Possessive quantifiers prevent a stack overflow in Java's regex engine on very long linestrings.
WKT_LINESTRING = (
    rf"(?i)^{WKT_SPACE}*+LINESTRING{WKT_SPACE}*+"
    rf"\(({WKT_POSITION}(?:,{WKT_POSITION})*+)\){WKT_SPACE}*+\z"
)


class Position(NamedTuple):
    """A fixed longitude and latitude, in degrees."""

    lng: float
    lat: float

    def distance_to(self, lng: Column, lat: Column) -> Column:
        """Return the distance in metres to the given coordinates, or null if they are invalid."""
        return F.when(
            is_valid_coordinate(lng, lat),
            haversine_distance(F.lit(self.lng), F.lit(self.lat), lng, lat),
        )


def is_valid_coordinate(lng: Column, lat: Column) -> Column:
    """Check that longitude and latitude are within range. Null and NaN are invalid."""
    return (
        lng.isNotNull()
        & lat.isNotNull()
        & lng.between(-180, 180)
        & lat.between(-90, 90)
    )


def make_point(lng: Column, lat: Column) -> Column:
    """Build a point struct from numeric or string coordinates."""
    return F.struct(
        lng.try_cast("double").alias("lng"), lat.try_cast("double").alias("lat")
    )


def haversine_distance(
    lng1: Column, lat1: Column, lng2: Column, lat2: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lng1, lat1, lng2, lat2 = (
        degrees.cast("double") for degrees in (lng1, lat1, lng2, lat2)
    )
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lng_term
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def point_distance(a: Column, b: Column) -> Column:
    """Return the distance in metres between two points."""
    return haversine_distance(a["lng"], a["lat"], b["lng"], b["lat"])


def unit_vector(lng: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Convert to x, y, z on the unit sphere, avoiding pole and antimeridian discontinuities."""
    lng, lat = F.radians(lng), F.radians(lat)
    return F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)


def fixed_degrees(degrees: Column) -> Column:
    """Round degrees to 8 decimal places (about a millimetre), rounding half away from zero."""
    return degrees.try_cast("decimal(11, 8)")


def degrees_text(degrees: Column) -> Column:
    """Format degrees in fixed-point notation with exactly 8 decimal places."""
    rounded = fixed_degrees(degrees)
    # Casting is much faster, but outside ANSI mode it uses scientific notation for tiny values.
    is_near_zero = F.abs(rounded) < F.lit(Decimal("0.000001"))
    return F.when(is_near_zero, F.format_number(rounded, 8)).otherwise(
        rounded.cast("string")
    )


def coord_pair(lng: Column, lat: Column, separator: str = " ") -> Column:
    """Format a coordinate pair as a string, such as `-104.90000000 39.70000000`."""
    return F.concat(degrees_text(lng), F.lit(separator), degrees_text(lat))


def point_wkt(lng: Column, lat: Column) -> Column:
    return F.concat(F.lit("POINT("), coord_pair(lng, lat), F.lit(")"))


def bbox_wkt(west: Column, east: Column, south: Column, north: Column) -> Column:
    """Format a bounding box as a closed WKT polygon, clockwise from its north-west corner."""
    template = "POLYGON((%1$s %4$s,%2$s %4$s,%2$s %3$s,%1$s %3$s,%1$s %4$s))"
    bounds = [degrees_text(bound) for bound in (west, east, south, north)]
    return F.when(F.concat(*bounds).isNotNull(), F.format_string(template, *bounds))


def parse_wkt_linestring(text: Column) -> Column:
    """Parse a WKT `LINESTRING` into points, or return null for any other text.

    The points are not validated (see `is_valid_linestring`).
    """

    def parse_point(position: Column) -> Column:
        coords = F.regexp_extract_all(position, F.lit(WKT_NUMBER), 0)
        return make_point(F.get(coords, 0), F.get(coords, 1))

    positions = F.nullif(F.regexp_extract(text, WKT_LINESTRING, 1), F.lit(""))
    return F.transform(F.split(positions, ","), parse_point)


def parse_geojson_linestring(geometry: Column) -> Column:
    """Parse a GeoJSON `LineString` into points, or return null for any other value.

    Elevation is dropped and the points are not validated.
    """
    points = F.transform(
        array_at(geometry, "$.coordinates"),
        lambda position: make_point(
            number_at(position, "$[0]"), number_at(position, "$[1]")
        ),
    )
    return F.when(text_at(geometry, "$.type") == "LineString", points)


def is_valid_linestring(points: Column) -> Column:
    """Check that there are at least two points and all have valid coordinates."""
    all_valid = F.forall(
        points, lambda point: is_valid_coordinate(point["lng"], point["lat"])
    )
    return points.isNotNull() & (F.array_size(points) >= 2) & all_valid


def line_length(points: Column) -> Column:
    """Sum the segment lengths of a non-empty linestring."""
    n_segments = F.array_size(points) - 1
    lengths = F.zip_with(
        F.slice(points, 1, n_segments), F.slice(points, 2, n_segments), point_distance
    )
    return F.aggregate(lengths, F.lit(0.0), lambda total, length: total + length)


def line_bounds(points: Column) -> list[Column]:
    """Return a linestring's bounding box as `min_lng`, `max_lng`, `min_lat` and `max_lat`."""
    return [
        fixed_degrees(agg_func(points[axis])).alias(f"{prefix}_{axis}")
        for axis in ("lng", "lat")
        for prefix, agg_func in (("min", F.array_min), ("max", F.array_max))
    ]
