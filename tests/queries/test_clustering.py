"""Verify the clustering queries against per-point NumPy calculations on the sample tables."""

import numpy as np
import pytest

from tabulant.queries import clustering
from tabulant.queries.datasets import TRIP_FEATURES
from tabulant.queries.fragments_sql import all_finite, finite
from tests import brute_force
from tests.support import assert_rows


@pytest.fixture(scope="module")
def rides(duck):
    columns = (
        f"ride_id, vehicle_class, {finite('fare')} AS fare, {', '.join(TRIP_FEATURES)}"
    )
    return duck.sql(
        f"SELECT {columns} FROM rides WHERE {all_finite(TRIP_FEATURES)}"
    ).df()


@pytest.fixture(scope="module")
def trips(rides):
    return rides[list(TRIP_FEATURES)].to_numpy(dtype=float)


@pytest.fixture(scope="module")
def points(trips):
    return trips / trips.std(axis=0, ddof=1)


def test_kmeans_job(spark, data_dir, duck):
    raw_columns = brute_force.read_home_listing_fields(duck)
    columns = [
        [brute_force.parse_field(t, "double") for t in raw_columns[n]]
        for n in clustering.HOME_FEATURES
    ]
    homes = np.array(columns, dtype=float).T
    homes = homes[np.isfinite(homes).all(axis=1)]
    scaled = homes / homes.std(axis=0, ddof=1)
    result = clustering.kmeans_job(spark, data_dir)
    centers = [row.center for row in sorted(result.collect())]
    labels, _ = brute_force.find_nearest_centers(scaled, centers)
    silhouette = brute_force.silhouette_scores(scaled, labels).mean()
    expected = [
        (c, centers[c], int((labels == c).sum()), len(homes), silhouette)
        for c in range(5)
    ]
    assert_rows(result, expected)
    assert brute_force.recentering_gain(scaled, centers) <= 0.05


def test_kmeans_assignments(spark, data_dir, rides, points):
    result = clustering.kmeans_assignments(spark, data_dir)
    centers = [
        row.center for row in sorted(result["cluster", "center"].distinct().collect())
    ]
    labels, distances = brute_force.find_nearest_centers(points, centers)
    assigned_centers = (centers[c] for c in labels)
    expected = zip(
        rides.ride_id, points.tolist(), labels.tolist(), assigned_centers, distances
    )
    assert_rows(result, expected)
    assert len(centers) == 5
    assert brute_force.recentering_gain(points, centers) <= 0.05


def test_kmeans_k_sweep(spark, data_dir, points):
    rows = sorted(clustering.kmeans_k_sweep(spark, data_dir).collect())
    assert [len(set(map(tuple, row.centers))) for row in rows] == list(range(2, 11))
    for row in rows:
        labels, distances = brute_force.find_nearest_centers(points, row.centers)
        assert row.total_samples == len(points)
        assert row.cost == pytest.approx(distances.sum())
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_scores(points, labels).mean()
        )
        assert brute_force.recentering_gain(points, row.centers) <= 0.05
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.silhouette)
    ]


def test_kmeans_warm_start(spark, data_dir, trips, points):
    centers, iterations, max_shift = (
        np.array(clustering.INITIAL_TRIP_CENTERS) / trips.std(axis=0, ddof=1),
        0,
        1,
    )
    while iterations < 20 and max_shift > 1e-4:
        labels, _ = brute_force.find_nearest_centers(points, centers)
        means = [
            points[labels == c].mean(axis=0) if c in labels else centers[c]
            for c in range(5)
        ]
        max_shift = np.linalg.norm(means - centers, axis=1).max()
        centers, iterations = np.array(means), iterations + 1
    labels, _ = brute_force.find_nearest_centers(points, centers)
    expected = [
        (c, *centers[c], int((labels == c).sum()), iterations) for c in range(5)
    ]
    assert_rows(clustering.kmeans_warm_start(spark, data_dir), expected)


def test_cluster_profile(spark, data_dir, rides, points):
    result = clustering.cluster_profile(spark, data_dir)
    centers = [row.center for row in sorted(result.collect())]
    expected = []
    for cluster, members in rides.groupby(
        brute_force.find_nearest_centers(points, centers)[0]
    ):
        means = members[[*TRIP_FEATURES, "fare"]].mean().astype(float)
        top_class = members.vehicle_class.mode().min()
        expected.append(
            (cluster, centers[cluster], len(members), len(rides), *means, top_class)
        )
    assert_rows(result, expected)
    assert len(centers) == 5
    assert brute_force.recentering_gain(points, centers) <= 0.05
