import random
from itertools import pairwise

import pytest

from tarnmill.operators.lines import build_lines
from tests.geometry import great_circle_distance_m
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "name string, step int, lng double, lat double"
ORDER_COLUMNS = ["step", "lng", "lat"]


@pytest.mark.parametrize("points_per_piece", [1, 7, 10_000])
def test_lines_are_independent_of_chunk_size(frame, configure, points_per_piece):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    grid = [step / 4 for step in range(-9, 10)]
    points = [("long", n // 2, rng.choice(grid), rng.choice(grid)) for n in range(300)]
    points += [("long", 7, 0.0, 0.0)] * 150 + [("dot", 1, 1.0, 2.0)]
    rng.shuffle(points)

    def build_expected_row(name):
        vertices = [point[2:] for point in sorted(points) if point[0] == name]
        vertices_text = ",".join(f"{lng:.8f} {lat:.8f}" for lng, lat in vertices)
        length_m = sum(
            (great_circle_distance_m(a, b) for a, b in pairwise(vertices)), 0.0
        )
        return name, len(vertices), length_m, min(vertices)[0], vertices_text

    lines = build_lines(
        frame(points, SCHEMA), "name", ORDER_COLUMNS, points_per_piece=points_per_piece
    )
    result = lines.selectExpr(
        "name", "point_count", "length_m", "double(min_lng)", "vertices"
    )
    assert_same_rows(result, map(build_expected_row, ["long", "dot"]))


def test_vertices_column_is_pruned_when_not_selected(frame):
    lines = build_lines(frame([("a", 1, 0, 0)], SCHEMA), "name", ORDER_COLUMNS)
    assert "array_join" not in get_physical_plan(lines.drop("vertices"))
