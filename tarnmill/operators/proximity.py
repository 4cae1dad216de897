"""Exact distance and k-nearest-neighbour joins between two large sets of points.

Both joins index the unit sphere with a 3D grid of cubes, so the poles and the antimeridian need no
special handling. Chord length increases monotonically with great-circle distance, so it is used
to prune candidate cubes. Inputs must have valid coordinates in their `lng` and `lat` columns.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnmill.functions.geo import EARTH_RADIUS_M, haversine_distance, unit_vector
from tarnmill.operators.joins import get_shuffle_partitions, salted_join, tiled_join
from tarnmill.workspace import materialize

AXES = ("x", "y", "z")

# Floating-point tolerance for comparing chord lengths: about six micrometres.
CHORD_TOLERANCE = 1e-12

# Each index level divides the cube edge length by four, down to about a centimetre.
BITS_PER_LEVEL = 2
MAX_LEVEL = 15
FAN_OUT = 64
BROADCAST_LIMIT_ROWS = 250_000


def join_within_distance(
    points: DataFrame, key: str, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Join each `key` to the sites within `radius_m` metres (inclusive) of any of its points.

    The result has `key`, the columns of `sites`, and the minimum `distance_m`.
    """
    max_chord = (
        2 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2) + CHORD_TOLERANCE
    )

    def to_grid_index(coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * max_chord))

    distinct_points = _with_unit_vector(
        materialize(points.select(key, *_coordinates_as_doubles()).distinct())
    )
    indexed_points = distinct_points.select(
        key,
        *AXES,
        F.xxhash64(*(to_grid_index(F.col(axis)) for axis in AXES)).alias("cube"),
    )

    # Cubes are twice as wide as the search radius, so a site's search sphere spans at most two per axis.
    site_locations = _with_unit_vector(sites.select("lng", "lat").distinct(), "site_")
    for axis in AXES:
        centre = F.col(f"site_{axis}")
        grid_indices = F.sequence(
            to_grid_index(centre - max_chord), to_grid_index(centre + max_chord)
        )
        site_locations = site_locations.withColumn(axis, F.explode(grid_indices))
    site_locations = site_locations.withColumn("cube", F.xxhash64(*AXES)).drop(*AXES)

    chord = _norm(F.col(axis) - F.col(f"site_{axis}") for axis in AXES)
    candidates = tiled_join(indexed_points, site_locations, "cube").withColumn(
        "chord", chord
    )
    nearby_pairs = candidates.filter(F.col("chord") <= max_chord)
    arc_length = 2 * EARTH_RADIUS_M * F.asin(F.least(F.min("chord") / 2, F.lit(1.0)))
    min_distances = nearby_pairs.groupBy(key, "lng", "lat").agg(
        arc_length.alias("distance_m")
    )
    matches = salted_join(
        sites, min_distances.filter(F.col("distance_m") <= radius_m), ["lng", "lat"]
    )
    return matches.select(key, *sites.columns, "distance_m")


def nearest(
    origins: DataFrame,
    key: str,
    sites: DataFrame,
    site_key: str,
    k: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find the `k` nearest sites to each origin at any distance, breaking ties by lowest `site_key`.

    The result has `key`, `nearness` (1-based rank), `site_key` and `distance_m`. Both keys must be
    unique in their inputs.

    Sites are aggregated into a hierarchical spatial index. All origins traverse it breadth-first,
    one join per level, pruning cubes that cannot contain any of their `k` nearest neighbours. Each
    origin is therefore compared with a few hundred cubes and sites, regardless of site density.
    """
    # Among sites with identical coordinates, only the first k can be nearest neighbours.
    site_rank = F.row_number().over(Window.partitionBy("lng", "lat").orderBy(site_key))
    eligible_sites = sites.select(site_key, "lng", "lat", site_rank.alias("n")).filter(
        F.col("n") <= k
    )
    indexed_sites = materialize(
        _with_unit_vector(eligible_sites).withColumn("cube", _leaf_cube())
    )
    spatial_index = materialize(_build_spatial_index(indexed_sites))

    level_stats = (
        spatial_index.groupBy("level").agg(F.count("*"), F.max("sites")).collect()
    )
    cube_counts = {level: count for level, count, _ in level_stats}
    max_sites = {level: site_count for level, _, site_count in level_stats}
    end_level = min(
        (level for level in max_sites if max_sites[level] <= fan_out), default=MAX_LEVEL
    )
    start_level = max(
        (
            level
            for level in cube_counts
            if level <= end_level and cube_counts[level] <= fan_out
        ),
        default=1,
    )

    # The search is compute-bound, so set the partition count instead of relying on input size.
    keyed_origins = origins.select(
        F.xxhash64(key).alias("origin"), key, *_coordinates_as_doubles()
    )
    frontier = _with_unit_vector(
        keyed_origins.repartition(get_shuffle_partitions(origins), "origin")
    )
    root_cube = _ancestor(_leaf_cube(), MAX_LEVEL)
    frontier = frontier.withColumns({"cube": root_cube, "radius": F.lit(math.inf)})
    for parent_level, level in pairwise([0, *range(start_level, end_level + 1)]):
        children = spatial_index.filter(F.col("level") == level).withColumnRenamed(
            "cube", "child"
        )
        children = children.withColumn(
            "cube", _ancestor(F.col("child"), level - parent_level)
        )
        candidates = _join_cubes(frontier, children, cube_counts.get(level, 0))
        frontier = _prune_candidates(candidates, key, k).select(
            *keyed_origins.columns, *AXES, "radius", F.col("child").alias("cube")
        )

    leaves = indexed_sites.select(
        site_key,
        F.col("lng").alias("site_lng"),
        F.col("lat").alias("site_lat"),
        _ancestor(F.col("cube"), MAX_LEVEL - end_level).alias("cube"),
    )
    distance = haversine_distance(*map(F.col, ("lng", "lat", "site_lng", "site_lat")))
    distance_window = Window.partitionBy("origin", key).orderBy("distance_m", site_key)
    distance_rank = F.row_number().over(distance_window)
    return (
        _join_cubes(
            frontier,
            leaves,
            cube_counts.get(end_level, 0) * max_sites.get(end_level, 0),
        )
        .withColumn("distance_m", distance)
        .select(key, distance_rank.alias("nearness"), site_key, "distance_m")
        .filter(F.col("nearness") <= k)
    )


def _build_spatial_index(indexed_sites: DataFrame) -> DataFrame:
    """Compute the site count and bounding box of each non-empty cube at every level."""
    level = F.explode(F.sequence(F.lit(1), F.lit(MAX_LEVEL)))
    cube = _ancestor(F.col("cube"), MAX_LEVEL - F.col("level"))
    return (
        indexed_sites.withColumn("level", level)
        .groupBy("level", cube.alias("cube"))
        .agg(
            F.count("*").alias("sites"),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
    )


def _prune_candidates(candidates: DataFrame, key: str, k: int) -> DataFrame:
    """Shrink each origin's search `radius` while guaranteeing k sites, and drop cubes outside it."""
    gaps = [
        (F.expr(f"low_{axis} - {axis}"), F.expr(f"{axis} - high_{axis}"))
        for axis in AXES
    ]
    distance_bounds = candidates.withColumns(
        {
            "at_least": _norm(
                F.greatest(below, above, F.lit(0.0)) for below, above in gaps
            ),
            "at_most": _norm(F.least(below, above) for below, above in gaps),
        }
    )
    is_within_radius = F.col("at_least") <= F.col("radius") + CHORD_TOLERANCE
    origin_window = Window.partitionBy("origin", key)
    has_k_sites = F.sum("sites").over(origin_window.orderBy("at_most")) >= k
    new_radius = F.least("radius", F.when(has_k_sites, F.col("at_most")))
    pruned_df = distance_bounds.filter(is_within_radius).withColumn(
        "radius", new_radius
    )
    return pruned_df.withColumn("radius", F.min("radius").over(origin_window)).filter(
        is_within_radius
    )


def _join_cubes(frontier: DataFrame, index_df: DataFrame, max_rows: int) -> DataFrame:
    """Join on `cube`, broadcasting `index_df` if its row count is known to be within the limit."""
    can_broadcast = max_rows <= BROADCAST_LIMIT_ROWS
    return frontier.join(
        index_df.hint("broadcast" if can_broadcast else "merge"), "cube"
    )


def _coordinates_as_doubles() -> list[Column]:
    return [F.col(name).cast("double").alias(name) for name in ("lng", "lat")]


def _with_unit_vector(df: DataFrame, prefix: str = "") -> DataFrame:
    vector = unit_vector(F.col("lng"), F.col("lat"))
    return df.withColumns({prefix + axis: value for axis, value in zip(AXES, vector)})


def _leaf_cube() -> Column:
    grid_size = 2 ** (BITS_PER_LEVEL * MAX_LEVEL)
    indices = (
        F.least(F.floor((F.col(axis) + 1) * (grid_size / 2)), F.lit(grid_size - 1))
        for axis in AXES
    )
    return F.struct(*(index.alias(axis) for index, axis in zip(indices, AXES)))


def _ancestor(cube: Column, levels_up: Column | int) -> Column:
    bits = F.lit(levels_up * BITS_PER_LEVEL)
    return F.struct(
        *(F.call_function("shiftright", cube[axis], bits).alias(axis) for axis in AXES)
    )


def _norm(components) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)
