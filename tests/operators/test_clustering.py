import numpy as np
import pytest

from tarnmill.operators.clustering import fit_centres

SCHEMA = "x double, y double"


def cost(points, centres):
    return ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


def test_finds_all_clusters_despite_uneven_size_and_spacing(frame):
    true_centres = np.array(
        [[0, 0], [0.01, 0], [0, 0.01], [1, 1], [-170, 80], [170, -80]]
    )
    cluster_sizes = [3000, 300, 30, 5, 1, 1]
    points = np.repeat(true_centres, cluster_sizes, axis=0)
    points += np.random.default_rng(7).normal(0, 1e-4, points.shape)
    centres = fit_centres(frame(points.tolist(), SCHEMA), "x", "y", k=6)
    assert len(centres) == 6 and cost(points, centres) <= cost(points, true_centres)


@pytest.mark.parametrize(
    "positions", [[], [(0.1, 0.7)], [(0.1, 0.7), (0.1, 0.7000001), (9, 9)]]
)
def test_returns_distinct_points_when_fewer_than_k(frame, positions):
    centres = fit_centres(frame(positions * 7, SCHEMA), "x", "y", k=8)
    assert sorted(map(tuple, centres.tolist())) == positions
