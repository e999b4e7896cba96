"""Clustering queries for the homes and rides datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulant.functions.geometry import POINT
from tabulant.operators import kmeans, lloyd
from tabulant.operators.features import cast_to_numeric
from tabulant.operators.silhouette import silhouette
from tabulant.plans.models import run_kmeans
from tabulant.queries.datasets import TRIP_FEATURES, results_store, read_homes
from tabulant.sources.tables import read_table

HOME_FEATURES = ("area_m2", "built_year", "centre_km")

# Centers of the five known trip types, as (distance_km, duration_min, climb_m).
INITIAL_TRIP_CENTERS = (
    (2, 5, 10),
    (5, 15, 50),
    (10, 25, 100),
    (20, 35, 200),
    (40, 45, 400),
)


def kmeans_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit five clusters to the raw home listings and save them with sizes and silhouette score.

    Returns one row per cluster. The features are area, year built and distance from the centre.
    """
    homes = cast_to_numeric(
        read_homes(spark, data_dir).table(columns=HOME_FEATURES), HOME_FEATURES
    )
    return run_kmeans(homes, results_store(spark, folder), HOME_FEATURES).table


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the trip features and assign each ride to a cluster.

    Returns one row per ride with complete features. A large ``squared_distance`` marks an outlier.
    """
    trips = _prepare_trip_points(spark, data_dir)
    return kmeans.assign_clusters(trips, kmeans.fit_centers(trips)).select(
        "ride_id", POINT, "cluster", "center", "squared_distance"
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trips for k from 2 to 10 and flag the k with the best silhouette score.

    Returns one row per k, with its centers and sum of squared distances.
    """
    return lloyd.sweep_k(_prepare_trip_points(spark, data_dir))


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means on the current rides from the centers of the known trip types.

    Returns one row per cluster. Cluster IDs are stable, so reports using them stay valid across runs.
    """
    return lloyd.refine_centers(
        _prepare_trip_points(spark, data_dir), INITIAL_TRIP_CENTERS
    ).selectExpr(
        "cluster",
        "center[0] AS center_distance",
        "center[1] AS center_duration",
        "center[2] AS center_climb",
        "size",
        "iterations AS rounds",
    )


def silhouette_of_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the trips, using vehicle class as the cluster label.

    Returns one row per class. A score near 1 means the class is well separated from all others.
    """
    labeled_rides = read_table(spark, data_dir, "rides").filter(
        "vehicle_class IS NOT NULL"
    )
    trips = kmeans.prepare_points(labeled_rides, TRIP_FEATURES)
    return silhouette(trips.rows, "vehicle_class", len(TRIP_FEATURES))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trips and profile each cluster in original units, with its modal vehicle class.

    Returns one row per cluster. Kilometres and fares are easier to interpret than scaled centers.
    """
    trips = _prepare_trip_points(spark, data_dir)
    measures = [*TRIP_FEATURES, "fare"]
    return kmeans.describe_clusters(
        trips, kmeans.fit_centers(trips), measures, "vehicle_class"
    )


def _prepare_trip_points(spark: SparkSession, data_dir: str) -> kmeans.Points:
    return kmeans.prepare_points(read_table(spark, data_dir, "rides"), TRIP_FEATURES)
