import random

import pytest

from tarnmill.operators.proximity import nearest, join_within_distance
from tests.geometry import great_circle_distance_m
from tests.support import assert_same_rows, get_physical_plan

POINTS_SCHEMA = "name string, lng double, lat double"
SITES_SCHEMA = "site bigint, lng double, lat double"


def generate_positions(seed, count):
    """Generate positions in a town, on both sides of the date line, around a pole and around (0, 0)."""
    rng = random.Random(seed)

    def jitter(degrees):
        return degrees + rng.uniform(-0.005, 0.005)

    return [
        position
        for _ in range(count)
        for position in (
            (jitter(-105), jitter(39.7)),
            (rng.choice([-1, 1]) * (180 - abs(jitter(0))), jitter(-17)),
            (rng.uniform(-180, 180), 90 - abs(jitter(0))),
            (jitter(0), jitter(0)),
        )
    ]


def test_distance_join_finds_all_pairs_at_any_location(frame):
    points = [
        (f"trail {n % 25}", *position)
        for n, position in enumerate(generate_positions(1, 40) * 2)
    ]
    sites = [
        (n, *position)
        for n, position in enumerate(generate_positions(2, 30) * 2 + [points[0][1:]])
    ]
    min_distances = {}
    for name, *point in points:
        for site, *position in sites:
            pair = (name, site, *position)
            min_distances[pair] = min(
                min_distances.get(pair, float("inf")),
                great_circle_distance_m(point, position),
            )

    result = join_within_distance(
        frame(points, POINTS_SCHEMA), "name", frame(sites, SITES_SCHEMA), 200
    )
    assert_same_rows(
        result,
        [
            (*pair, distance)
            for pair, distance in min_distances.items()
            if distance <= 200
        ],
    )
    assert "NestedLoop" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "positions, fan_out",
    [
        pytest.param(
            generate_positions(4, 60) + [(0.0, 0.0)] * 50, 4, id="deep with ties"
        ),
        pytest.param(generate_positions(4, 60), 64, id="shallow"),
        pytest.param([(1, 1), (2, 2)], 64, id="fewer than k"),
        pytest.param([], 64, id="none"),
    ],
)
def test_nearest_neighbours_are_exact_at_any_distance(frame, positions, fan_out):
    distant_positions = [(75.0, -39.7), (0.0, -90.0), (180.0, 0.0), (0.0, 0.0)]
    origins = [
        (f"origin {n}", *position)
        for n, position in enumerate(generate_positions(3, 10) + distant_positions)
    ]
    sites = [(n, *position) for n, position in enumerate(positions)]
    expected = []
    for name, *origin in origins:
        ranked_sites = sorted(
            (great_circle_distance_m(origin, position), site)
            for site, *position in sites
        )
        expected += [
            (name, rank, site, distance)
            for rank, (distance, site) in enumerate(ranked_sites[:3], 1)
        ]
    result = nearest(
        frame(origins, POINTS_SCHEMA),
        "name",
        frame(sites, SITES_SCHEMA),
        "site",
        3,
        fan_out,
    )
    assert_same_rows(result, expected)
    assert "NestedLoop" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)
