import math

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tarnmill.plans.places import markets, queries, search
from tarnmill.plans.places.cafe import CAFE, register_distance_functions
from tarnmill.sources.inputs import SCHEMAS, read_input
from tests.support import column, rows


def place(place_id, name=None, amenity=None, cuisine=None, position=None):
    coordinates = position and dict(zip(("lng", "lat"), position))
    return place_id, name, amenity, cuisine, None, None, None, coordinates


def test_competitors_are_sorted_by_distance_with_nulls_last(frame):
    places = [
        place(1, "JUICE Stop", "cafe"),
        place(2, None, None, "coffee;smoothie", (-100, 39)),
        place(3, "Superfruits", "juice_bar", None, (-105, 39)),
        place(4, "Juice", "pub", "Juice", (-105, 39)),
    ]
    competitors = search.with_sorted_cafe_distance(
        search.filter_competitors(frame(places, SCHEMAS["places"])), CAFE
    )
    assert column(competitors, "place_id") == [3, 2, 1]


def test_sql_distance_functions_match_column_expression(spark, frame):
    register_distance_functions(spark)
    positions = [(-104.9956203, 39.754874), (0, 91), (math.nan, 0), (None, 0), None]
    places = frame(
        [place(n, position=p) for n, p in enumerate(positions)], SCHEMAS["places"]
    )
    distances = search.with_sorted_cafe_distance(places, CAFE).selectExpr(
        "distance_to_cafe",
        "distance_to_cafe(coordinates) AS from_point",
        "distance_to_cafe_from(coordinates.lng, coordinates.lat) AS from_numbers",
    )
    valid_row, *invalid_rows = rows(distances)
    assert len(set(valid_row)) == 1 and valid_row[0] == pytest.approx(2221.42, abs=0.01)
    assert invalid_rows == [(None, None, None)] * 4


def test_market_clusters_converge_with_cost_comparable_to_spark_kmeans(spark, sf_dir):
    food_places = search.filter_valid_coordinates(
        read_input(spark, sf_dir, "places").dropna(subset="amenity")
    )
    assigned_df = food_places.join(
        queries.cluster_food_places(spark, sf_dir), "place_id", "full"
    )
    numeric_df = assigned_df.select("area_no", "lng", "lat", "centre_lng", "centre_lat")
    matrix = np.array(rows(numeric_df), float)
    areas = matrix[:, 0]
    positions = matrix[:, 1:3]
    assigned_centroids = matrix[:, 3:]
    assert set(areas) == set(range(1, 9))

    costs = ((positions - assigned_centroids) ** 2).sum(axis=1)
    squared_distances = (
        (positions[:, None] - np.unique(assigned_centroids, axis=0)) ** 2
    ).sum(axis=2)
    assert squared_distances.shape[1] == 8 and costs == pytest.approx(
        squared_distances.min(axis=1)
    )

    clusters = [positions[areas == area] for area in set(areas)]
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        >= 0.99 * costs.sum()
    )

    features = food_places.select(
        array_to_vector(F.array("lng", "lat")).alias("features")
    )
    baseline_model = KMeans(k=8, seed=1).fit(features)
    assert costs.sum() <= 1.02 * baseline_model.summary.trainingCost


def test_new_places_are_assigned_to_saved_centroids(frame, tmp_path):
    training_df = frame(
        [place(1, position=(0, 0)), place(2, position=(10, 10))], SCHEMAS["places"]
    )
    centroids = markets.fit_area_centroids(training_df, 8, str(tmp_path))
    new_places = frame([place(3, position=(9, 8)), place(4)], SCHEMAS["places"])
    assert rows(markets.assign_areas(new_places, centroids).drop("area_no")) == [
        (3, 10, 10)
    ]


def test_assign_areas_is_empty_when_no_place_has_coordinates(frame, tmp_path):
    no_coords_df = frame([place(1)], SCHEMAS["places"])
    assert markets.assign_areas(
        no_coords_df, markets.fit_area_centroids(no_coords_df, 8, str(tmp_path))
    ).isEmpty()
