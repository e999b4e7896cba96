"""Regression on home prices, ride fares and board lifetimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulant.operators.features import PREDICTION, cast_to_numeric
from tabulant.operators.forest import RandomForest
from tabulant.operators.grouped_regression import fit_per_group
from tabulant.operators.linear import ElasticNet, MeanBaseline
from tabulant.operators.metrics import metrics_by_class
from tabulant.operators.splits import SPLIT, TEST
from tabulant.operators.training import compare_regressors, prepare_examples
from tabulant.plans.models import run_linear_regression, run_random_forest
from tabulant.queries.datasets import (
    BOARD_PROBES,
    TRIP_FEATURES,
    results_store,
    read_homes,
)
from tabulant.sources.tables import repartition_to_cores, read_table

PRICE_FEATURES = ("area_m2", "rooms", "built_year", "centre_km")
FARE_FEATURES = (*TRIP_FEATURES, "surge")


def linear_regression_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save a linear price model from the raw home listings.

    Returns one row per feature with its coefficient and the test set metrics.
    """
    numeric_columns = [*PRICE_FEATURES, "price"]
    homes = cast_to_numeric(
        read_homes(spark, data_dir).table(columns=["home_id", *numeric_columns]),
        numeric_columns,
    )
    store = results_store(spark, folder)
    result = run_linear_regression(homes, store, "price", PRICE_FEATURES, "home_id")
    return result.table.drop("weight", "rank")


def random_forest_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save a random forest fare model on numeric and categorical features.

    Returns one row per feature with its importance and the test set metrics.
    """
    rides = read_table(spark, data_dir, "rides")
    features = (*FARE_FEATURES, "vehicle_class", "pickup_zone")
    rides = repartition_to_cores(rides)
    store = results_store(spark, folder)
    return run_random_forest(rides, store, "fare", features, "ride_id").table.drop(
        "mae"
    )


def wide_elastic_net(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit an elastic net for board lifetime on 100 probes and rank them by weight.

    Returns one row per probe. Regularization shrinks uninformative probes to 0. Weights are per
    standard deviation, so probes on different scales are comparable.
    """
    boards = read_table(spark, data_dir, "board_checks")
    store = results_store(spark, folder)
    result = run_linear_regression(
        boards, store, "life_years", BOARD_PROBES[:100], "board_id"
    )
    return result.table.drop("mae", "r2", "skipped_rows")


def linear_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fare of every ride with complete features, including rides with no fare.

    Returns one row per scored ride. ``split`` indicates whether the ride was used for training.
    """
    rides = read_table(spark, data_dir, "rides")
    features = (*TRIP_FEATURES, "vehicle_class")
    examples = prepare_examples(
        rides, "fare", features, "ride_id", keep=["ride_id", "fare"]
    )
    return examples.score(examples.fit(ElasticNet())).select(
        "ride_id", SPLIT, "fare", PREDICTION
    )


def forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for the test set with a random forest.

    Returns one row per test ride, including its features and actual fare for error analysis.
    """
    rides = read_table(spark, data_dir, "rides")
    passthrough_columns = ["ride_id", *TRIP_FEATURES, "fare"]
    examples = prepare_examples(
        rides, "fare", TRIP_FEATURES, "ride_id", passthrough_columns
    )
    with examples.cached() as cached:
        model = cached.fit(RandomForest())
    return examples.score(model, [TEST]).drop(SPLIT)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean baseline, linear and random forest fare models on the same test set.

    Returns one row per model, ranked by error. The baseline shows how much the features explain.
    """
    rides = read_table(spark, data_dir, "rides")
    regressors = {
        "mean": MeanBaseline(),
        "linear": ElasticNet(),
        "forest": RandomForest(),
    }
    return compare_regressors(
        prepare_examples(rides, "fare", FARE_FEATURES, "ride_id"), regressors
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for quoted durations, overall and per vehicle class.

    The quoted duration is treated as the prediction and the actual duration as the label.
    """
    rides = read_table(spark, data_dir, "rides")
    return metrics_by_class(rides, "duration_min", "quoted_min", "vehicle_class")


def regression_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of fare on distance and duration for each fleet.

    Returns one row per fleet with at least ten complete rides. The coefficients are null when the
    features are collinear or either is constant.
    """
    rides = read_table(spark, data_dir, "rides")
    return fit_per_group(
        rides, "fleet_id", ["distance_km", "duration_min"], "fare"
    ).selectExpr(
        "fleet_id",
        "samples",
        "intercept",
        "coefficients[0] AS distance_coefficient",
        "coefficients[1] AS duration_coefficient",
        "rmse",
        "r2",
    )
