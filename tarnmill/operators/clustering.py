"""k-means clustering of 2D points in a few passes over the data.

A single run of Lloyd's algorithm needs many passes and can converge to a poor local optimum when
cluster sizes are very uneven. Here each pass aggregates the points into a grid around the current
centres, fine near a centre and coarse far from it. That summary is bounded in size, so running many
restarts on it is cheap, and the next pass validates the best result against the full dataset.
"""

from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_RESTARTS = 24
MAX_LLOYD_ITERATIONS = 100

# Stop when the best centres found would reduce the cost by less than this fraction.
MIN_IMPROVEMENT = 0.002

# Cells are log-spaced by distance from the centre, measured in units of the RMS distance.
# A trillion points produce at most 128 x 128 cells per centre.
CELLS_PER_UNIT = 4


def fit_centres(
    points: DataFrame, x_col: str, y_col: str, k: int, seed: int = 0
) -> np.ndarray:
    """Fit `k` centres to minimize the sum of squared distances, returned as rows of `(x, y)`.

    No cluster is empty, so fewer than `k` centres are returned only if there are fewer than `k`
    distinct points.
    """
    points = points.select(F.col(x_col).alias("x"), F.col(y_col).alias("y"))
    count, mean_x, mean_y, variance = points.agg(
        F.count("*"), F.avg("x"), F.avg("y"), F.var_pop("x") + F.var_pop("y")
    ).first()
    if not count:
        return np.empty((0, 2))

    rng = np.random.default_rng(seed)
    centres = np.array([[mean_x, mean_y]])
    rms_distance = variance**0.5
    while True:
        cells = _aggregate_grid_cells(points, centres, rms_distance or 1.0)
        means, weights = np.column_stack([cells["x"], cells["y"]]), cells["weight"]
        # Warm-start one run from the current centres and initialize the others from scratch.
        partial_inits = [centres, *[np.empty((0, 2))] * NUM_RESTARTS]
        inits = [_add_centres(means, weights, init, k, rng) for init in partial_inits]
        best_cost, best_centres = min(
            (_run_lloyd(means, weights, init) for init in inits), key=itemgetter(0)
        )
        best_cost += cells["scatter"].sum()
        all_centres_used = (
            len(set(cells["centre"])) == len(centres) >= len(best_centres)
        )
        if (
            all_centres_used
            and best_cost >= (1 - MIN_IMPROVEMENT) * cells["cost"].sum()
        ):
            return centres
        centres = best_centres
        rms_distance = (best_cost / count) ** 0.5


def nearest_centre(x: Column, y: Column, centres: np.ndarray) -> Column:
    """Return the nearest centre as a struct: squared distance `cost`, 1-based `number`, `x`, `y`."""
    candidates = [
        F.struct(
            (F.pow(x - centre_x, 2) + F.pow(y - centre_y, 2)).alias("cost"),
            F.lit(cluster_id).alias("number"),
            F.lit(centre_x).alias("x"),
            F.lit(centre_y).alias("y"),
        )
        for cluster_id, (centre_x, centre_y) in enumerate(centres.tolist(), start=1)
    ]
    candidate_array = F.array(*candidates).cast(
        "array<struct<cost: double, number: int, x: double, y: double>>"
    )
    return F.array_min(candidate_array)


def _aggregate_grid_cells(
    points: DataFrame, centres: np.ndarray, rms_distance: float
) -> dict[str, np.ndarray]:
    """Compute the weight, mean, within-cell scatter and current cost of each non-empty grid cell."""

    def cell_index(axis: str) -> Column:
        offset = (F.col(axis) - F.col(f"nearest.{axis}")) * (
            CELLS_PER_UNIT / float(rms_distance)
        )
        return F.floor(CELLS_PER_UNIT * F.signum(offset) * F.log1p(F.abs(offset)))

    def clamped_mean(axis: str) -> Column:
        # Clamp to avoid floating-point error in the mean of identical values.
        return F.least(F.greatest(F.avg(axis), F.min(axis)), F.max(axis)).alias(axis)

    group_keys = {
        "centre": F.col("nearest.number"),
        "column": cell_index("x"),
        "row": cell_index("y"),
    }
    cells = (
        points.withColumn("nearest", nearest_centre(F.col("x"), F.col("y"), centres))
        .groupBy(*(key.alias(name) for name, key in group_keys.items()))
        .agg(
            F.count("*").cast("double").alias("weight"),
            clamped_mean("x"),
            clamped_mean("y"),
            (F.count("*") * (F.var_pop("x") + F.var_pop("y"))).alias("scatter"),
            F.sum("nearest.cost").alias("cost"),
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in group_keys])
    )
    return {name: cells[name].to_numpy() for name in cells.column_names}


def _add_centres(
    means: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Add centres by k-means++ sampling until there are `k` or every cell mean is a centre."""
    while len(centres) < k:
        sampling_weights = weights * (
            _squared_distances(means, centres).min(axis=1) if len(centres) else 1
        )
        if not sampling_weights.any():
            break
        centres = np.vstack(
            [
                centres,
                means[
                    rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    return centres


def _run_lloyd(
    means: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd iterations while the cost decreases, dropping empty clusters."""
    best_cost, best_centres = np.inf, centres
    for _ in range(MAX_LLOYD_ITERATIONS):
        distances = _squared_distances(means, centres)
        cost = weights @ distances.min(axis=1)
        if cost >= best_cost:
            break
        used_idx, labels = np.unique(distances.argmin(axis=1), return_inverse=True)
        best_cost, best_centres = cost, centres[used_idx]
        weighted_sums = [
            np.bincount(labels, weights * coordinates) for coordinates in means.T
        ]
        centres = np.column_stack(weighted_sums) / np.bincount(labels, weights)[:, None]
    return best_cost, best_centres


def _squared_distances(means: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (means[:, :1] - centres[:, 0]) ** 2 + (means[:, 1:] - centres[:, 1]) ** 2
