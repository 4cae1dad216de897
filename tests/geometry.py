"""Pure-Python great-circle distances for computing brute-force expected results."""

import math

from tarnmill.functions.geo import EARTH_RADIUS_M


def great_circle_distance_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the distance in metres between two `(lng, lat)` points, using their central angle."""
    u, v = _to_unit_vector(*a), _to_unit_vector(*b)
    return (
        2
        * EARTH_RADIUS_M
        * math.atan2(math.dist(u, v), math.dist(u, [-coord for coord in v]))
    )


def _to_unit_vector(lng: float, lat: float) -> tuple[float, float, float]:
    lng, lat = math.radians(lng), math.radians(lat)
    return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)
