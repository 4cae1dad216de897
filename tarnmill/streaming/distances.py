"""Incrementally materialize each trail point's distance to the cafe as point files arrive."""

from pyspark.sql import DataFrame, SparkSession

from tarnmill.functions.geo import Position
from tarnmill.plans.trails.points import (
    parse_points,
    with_cafe_distance,
    with_coordinate_text,
)
from tarnmill.sources.inputs import SCHEMAS
from tarnmill.sources.parquet_folder import ParquetFolder
from tarnmill.sources.stage import Stage
from tarnmill.streaming.runs import ONCE, append_to_folder


class TrailDistancesView:
    """A materialized view over a folder of Parquet point files, stored under `location`.

    Each cafe position has its own output and checkpoint. A refresh reads only new files, and the
    first refresh for a new cafe position rebuilds the whole view.
    """

    def __init__(
        self, spark: SparkSession, points_folder: str, location: str, cafe: Position
    ):
        self.points = ParquetFolder(
            Stage(spark, points_folder), SCHEMAS["trail_points"]
        )
        self._spark = spark
        self._cafe = cafe
        self._home = f"{location}/from_{cafe.lng!r}_{cafe.lat!r}"

    def refresh(self) -> None:
        """Append rows from the files that have arrived since the last refresh."""
        distances_df = self._distances(self.points.stream())
        query = append_to_folder(
            distances_df, f"{self._home}/rows", f"{self._home}/checkpoint", ONCE
        )
        query.awaitTermination()

    def read(self) -> DataFrame:
        """Read the materialized rows, each with the `relative_path` of its source file."""
        schema = self._distances(self.points.stream()).schema
        return self._spark.read.schema(schema).parquet(f"{self._home}/rows")

    def _distances(self, raw_points_df: DataFrame) -> DataFrame:
        points_df = with_coordinate_text(
            parse_points(raw_points_df, "relative_path")
        ).drop("trail_point")
        return with_cafe_distance(points_df, self._cafe)
