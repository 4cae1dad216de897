"""Aggregate point rows into linestrings, with no limit on the number of points per line."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnmill.functions.geo import coord_pair, line_bounds, line_length, point_distance
from tarnmill.operators.joins import get_shuffle_partitions

POINTS_PER_CHUNK = 2**14


def build_lines(
    points: DataFrame,
    key: str,
    order_by: Sequence[str],
    format_vertex: Callable[[Column, Column], Column] = coord_pair,
    points_per_piece: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Build one line per `key` from points with `lng` and `lat`, sorted by `order_by`.

    The result has `point_count`, `length_m`, the `line_bounds` columns, and `vertices`: a
    comma-separated string of the points, each formatted with `format_vertex`.

    Points are range-partitioned, sorted and split into bounded chunks. Chunks are measured and
    serialized in parallel, then connected at their endpoints. Only `vertices` grows with the size
    of the line, and it is not computed unless it is selected.
    """
    # Including the source partition ID in the range key spreads duplicate points across tasks.
    # Duplicates compress very well, so set the partition count instead of relying on data size.
    sorted_points = (
        points.select(*dict.fromkeys([key, *order_by, "lng", "lat"]))
        .withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(points), key, *order_by, "_origin")
        .sortWithinPartitions(key, *order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    chunks = sorted_points.groupBy(
        key, F.expr(f"_place div {points_per_piece}").alias("piece")
    ).agg(F.sort_array(F.collect_list(F.struct("_place", "lng", "lat"))).alias("line"))

    line = F.col("line")
    vertex_strings = F.transform(
        line, lambda point: format_vertex(point["lng"], point["lat"])
    )
    chunk_stats = chunks.select(
        key,
        "piece",
        F.array_size(line).alias("point_count"),
        line_length(line).alias("length_m"),
        *line_bounds(line),
        F.element_at(line, 1).alias("head"),
        F.element_at(line, -1).alias("tail"),
        F.array_join(vertex_strings, ",").alias("text"),
    )

    line_window = Window.partitionBy(key).orderBy("piece")
    linked_chunks = chunk_stats.withColumn("previous", F.lag("tail").over(line_window))
    gap_m = F.coalesce(point_distance(F.col("previous"), F.col("head")), F.lit(0.0))
    sorted_chunk_strings = F.sort_array(F.collect_list(F.struct("piece", "text")))[
        "text"
    ]
    return linked_chunks.groupBy(key).agg(
        F.sum("point_count").alias("point_count"),
        F.sum(F.col("length_m") + gap_m).alias("length_m"),
        F.min("min_lng").alias("min_lng"),
        F.max("max_lng").alias("max_lng"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
        F.array_join(sorted_chunk_strings, ",").alias("vertices"),
    )
