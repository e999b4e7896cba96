"""Verify the regression queries against NumPy models fitted on the same sample rows."""

from collections import Counter

import numpy as np
import pytest

from tabulant.queries import features, features_sql, regression
from tabulant.queries.datasets import BOARD_PROBES, TRIP_FEATURES
from tests import brute_force
from tests.support import assert_rows, collect_by_key


def split_train_test(matrix):
    """Split (key, *features, label) rows by key into (train_x, train_y, test_x, test_y)."""
    is_train = brute_force.training_mask(matrix[:, 0])
    return (
        matrix[is_train, 1:-1],
        matrix[is_train, -1],
        matrix[~is_train, 1:-1],
        matrix[~is_train, -1],
    )


def distance_baseline_r2(x, y, test_x, test_y):
    return brute_force.errors(
        brute_force.predict_least_squares(x[:, :1], y, test_x[:, :1]), test_y
    )[2]


def test_linear_regression_job(spark, data_dir, duck):
    raw_columns = brute_force.read_home_listing_fields(duck)
    feature_names = regression.PRICE_FEATURES
    column_names = ("home_id", *feature_names, "price")
    columns = [
        [brute_force.parse_field(text, "double") for text in raw_columns[name]]
        for name in column_names
    ]
    matrix = np.array(columns, dtype=float).T
    x, y, test_x, test_y = split_train_test(matrix[np.isfinite(matrix).all(axis=1)])
    coefficients, intercept = brute_force.fit_elastic_net(x, y)
    metrics = brute_force.errors(test_x @ coefficients + intercept, test_y)
    counts = len(y), len(test_y), len(matrix) - len(y) - len(test_y)
    expected = [
        (name, c, intercept, *metrics, *counts)
        for name, c in zip(feature_names, coefficients)
    ]
    assert_rows(
        regression.linear_regression_job(spark, data_dir), expected, tolerance=1e-4
    )


def test_wide_elastic_net_converges_to_minimum_loss(spark, data_dir, duck):
    feature_names = BOARD_PROBES[:100]
    matrix = brute_force.finite_matrix(
        duck, "board_checks", ("board_id", *feature_names, "life_years")
    )
    x, y, test_x, test_y = split_train_test(matrix)
    rows = collect_by_key(regression.wide_elastic_net(spark, data_dir), "feature")
    if not len(matrix):
        assert {row.coefficient for row in rows.values()} == {None}
        return
    coefficients = np.array([rows[name].coefficient for name in feature_names])
    model_summary = rows["m001"]
    min_loss = brute_force.elastic_net_loss(x, y, *brute_force.fit_elastic_net(x, y))
    assert (
        brute_force.elastic_net_loss(x, y, coefficients, model_summary.intercept)
        <= 1.001 * min_loss
    )
    weights = coefficients * x.std(axis=0, ddof=1)
    assert [rows[name].weight for name in feature_names] == pytest.approx(weights)
    ranked_features = sorted(
        feature_names, key=lambda name: (-abs(rows[name].weight), name)
    )
    assert [rows[name].rank for name in ranked_features] == list(range(1, 101))
    rmse = brute_force.errors(test_x @ coefficients + model_summary.intercept, test_y)[
        0
    ]
    assert model_summary[-3:] == pytest.approx((rmse, len(y), len(test_y)))


def test_linear_scoring(spark, data_dir, duck):
    rides_sql = f"""rides JOIN ({features_sql.STRING_INDEX})
                ON column_name = 'vehicle_class' AND value = vehicle_class"""
    columns = ("ride_id", *TRIP_FEATURES, "value_index")
    x, y, *_ = split_train_test(
        brute_force.finite_matrix(duck, rides_sql, (*columns, "fare"))
    )
    coefficients, intercept = brute_force.fit_elastic_net(x, y)
    rows = duck.sql(f"SELECT {', '.join(columns)}, fare FROM {rides_sql}").fetchall()
    expected = []
    for ride_id, *values, fare in rows:
        if np.isfinite(vector := np.array(values, dtype=float)).all():
            keyed_split = "train" if brute_force.training_mask([ride_id])[0] else "test"
            split = (
                keyed_split if fare is not None and np.isfinite(fare) else "unlabeled"
            )
            expected.append((ride_id, split, fare, vector @ coefficients + intercept))
    assert_rows(regression.linear_scoring(spark, data_dir), expected, tolerance=1e-4)


def test_random_forest_job(spark, data_dir, duck):
    rides_sql = "rides WHERE vehicle_class IS NOT NULL AND pickup_zone IS NOT NULL"
    matrix = brute_force.finite_matrix(
        duck, rides_sql, ("ride_id", *regression.FARE_FEATURES, "fare")
    )
    x, y, test_x, test_y = split_train_test(matrix)
    rows = regression.random_forest_job(spark, data_dir).orderBy("position").collect()
    feature_names = [*regression.FARE_FEATURES, "vehicle_class", "pickup_zone"]
    assert [row.feature for row in rows] == feature_names
    assert min(row.importance for row in rows) >= 0
    assert sum(row.importance for row in rows) == pytest.approx(1)
    (total_rows,) = duck.sql("SELECT count(*) FROM rides").fetchall()[0]
    assert {row[-3:] for row in rows} == {
        (len(y), len(test_y), total_rows - len(matrix))
    }
    assert rows[0].r2 == pytest.approx(1 - rows[0].rmse ** 2 / test_y.var())
    assert rows[0].r2 >= distance_baseline_r2(x, y, test_x, test_y) - 0.25


def test_forest_scoring(spark, data_dir, duck):
    matrix = brute_force.finite_matrix(
        duck, "rides", ("ride_id", *TRIP_FEATURES, "fare")
    )
    x, y, test_x, test_y = split_train_test(matrix)
    scored = np.array(regression.forest_scoring(spark, data_dir).collect(), dtype=float)
    held_out = matrix[~brute_force.training_mask(matrix[:, 0])]
    assert sorted(scored[:, :-1].tolist()) == sorted(held_out.tolist())
    assert y.min() <= scored[:, -1].min() and scored[:, -1].max() <= y.max()
    r2 = brute_force.errors(scored[:, -1], scored[:, -2])[2]
    assert r2 >= distance_baseline_r2(x, y, test_x, test_y) - 0.25


def test_model_comparison(spark, data_dir, duck):
    columns = ("ride_id", *regression.FARE_FEATURES, "fare")
    x, y, test_x, test_y = split_train_test(
        brute_force.finite_matrix(duck, "rides", columns)
    )
    rows = collect_by_key(regression.model_comparison(spark, data_dir), "model")
    baseline_metrics = (*brute_force.errors(y.mean(), test_y), len(y), len(test_y))
    assert rows["mean"][2:] == pytest.approx(baseline_metrics)
    linear_metrics = brute_force.errors(
        brute_force.predict_least_squares(x, y, test_x), test_y
    )
    assert rows["linear"].rmse == pytest.approx(linear_metrics[0], rel=0.01)
    assert rows["forest"].mae <= rows["forest"].rmse < rows["mean"].rmse
    assert [row.rank for row in sorted(rows.values(), key=lambda row: row.rmse)] == [
        1,
        2,
        3,
    ]


def test_random_split_preserves_all_rows(spark, data_dir, duck):
    split_df = features.random_split(spark, data_dir)
    readings = duck.sql("SELECT reading_id, kwh, received_at FROM readings").fetchall()
    assert_rows(split_df.drop("split", "split_rows"), readings)
    rows = split_df.collect()
    split_sizes = Counter(row.split for row in rows)
    assert {(row.split, row.split_rows) for row in rows} == set(split_sizes.items())
    assert split_sizes["train"] == pytest.approx(
        0.8 * len(rows), abs=2 * len(rows) ** 0.5
    )
