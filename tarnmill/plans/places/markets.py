"""Cluster places into market areas for site selection and promotion planning."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnmill.operators.clustering import fit_centres, nearest_centre
from tarnmill.plans.places.search import filter_valid_coordinates
from tarnmill.sources.inputs import local_rows
from tarnmill.sources.table import TableLayout, Table

AREA_CENTROIDS = TableLayout("area_no int, centre_lng double, centre_lat double")


def fit_area_centroids(places: DataFrame, num_clusters: int, location: str) -> Table:
    """Fit `num_clusters` centroids using Euclidean distance in degrees and save them as a table."""
    centroids = fit_centres(
        filter_valid_coordinates(places), "lng", "lat", num_clusters
    ).tolist()
    rows = [
        (area_no, lng, lat) for area_no, (lng, lat) in enumerate(centroids, start=1)
    ]
    centroids_df = local_rows(places.sparkSession, rows, AREA_CENTROIDS.columns)
    return Table.create_as(centroids_df, location, AREA_CENTROIDS)


def assign_areas(places: DataFrame, centroids_table: Table) -> DataFrame:
    """Assign places, including those unseen during fitting, to the nearest stored centroid."""
    centroids = np.array(
        [(lng, lat) for _, lng, lat in sorted(centroids_table.read().collect())]
    )
    area = nearest_centre(F.col("lng"), F.col("lat"), centroids)
    assigned = filter_valid_coordinates(places).withColumn("area", area)
    return assigned.selectExpr(
        "place_id",
        "area.number AS area_no",
        "area.x AS centre_lng",
        "area.y AS centre_lat",
    )
