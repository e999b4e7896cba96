"""Tests for linear models, random forests and regression metrics."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from tabulant.operators.features import FEATURES, LABEL
from tabulant.operators.forest import RandomForest
from tabulant.operators.grouped_regression import fit_per_group
from tabulant.operators.linear import ElasticNet, MeanBaseline
from tabulant.operators.metrics import metrics_by_class
from tabulant.operators.training import compare_regressors, evaluate, prepare_examples
from tests import brute_force
from tests.support import INF, NAN, assert_rows, collect_by_key

SCHEMA = "id int, a double, b double, c double, y double"
SIZE = 200
INVALID_ROWS = [
    (None, 1.0, 1.0, 1.0, 9e9),
    (1, NAN, 1.0, 1.0, 9e9),
    (2, 1.0, 1.0, 1.0, INF),
]


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(SIZE, 3)) * [1, 100, 0.01] + [0, 1e6, 0]
    return x, 3 * x[:, 0] - 0.02 * x[:, 1] + rng.normal(size=SIZE) / 100


def make_examples(table, x, y, bad_rows=()):
    rows = [(i, *features, label) for i, (features, label) in enumerate(zip(x, y))]
    return prepare_examples(
        table(SCHEMA, [*rows, *bad_rows]), "y", list("abc"), "id", keep=["id"]
    )


def test_elastic_net_matches_mllib_and_skips_invalid_rows(table, data):
    examples = make_examples(table, *data, INVALID_ROWS)
    is_train = brute_force.training_mask(range(SIZE))
    (result,) = evaluate(examples, ElasticNet())
    train_df = examples.rows.filter("split = 'train'").coalesce(1)
    lr = LinearRegression(labelCol=LABEL, regParam=0.01, elasticNetParam=0.8, tol=1e-14)
    lr.setSolver("l-bfgs")
    lr_model = lr.fit(train_df.withColumn(FEATURES, array_to_vector(FEATURES)))
    assert result.model.coefficients == pytest.approx(
        lr_model.coefficients.toArray(), rel=1e-4
    )
    assert result.model.coefficients[2] == 0
    assert tuple(result.counts.values()) == (is_train.sum(), SIZE - is_train.sum(), 3)
    x, y = data
    y_pred = x[~is_train] @ result.model.coefficients + result.model.intercept
    assert tuple(result.errors.values()) == pytest.approx(
        brute_force.errors(y_pred, y[~is_train])
    )


def test_elastic_net_converges_with_constant_and_duplicate_features(table, data):
    x = np.c_[data[0][:, 0], data[0][:, 0], np.full(SIZE, 0.5)]
    y = data[1]
    model = make_examples(table, x, y).fit(ElasticNet())
    is_train = brute_force.training_mask(range(SIZE))
    x, y = x[is_train], y[is_train]
    loss = brute_force.elastic_net_loss(
        x, y, np.array(model.coefficients), model.intercept
    )
    assert (
        loss
        <= brute_force.elastic_net_loss(x, y, *brute_force.fit_elastic_net(x, y)) + 1e-9
    )
    assert model.coefficients[2] == 0


def test_coefficients_are_stable_with_large_feature_mean(table, data):
    x, y = data
    base, shifted = (
        make_examples(table, x + dx, y).fit(ElasticNet()) for dx in (0, [7e9, 0, 0])
    )
    assert shifted.coefficients == pytest.approx(base.coefficients, rel=1e-5)


def test_scores_unlabeled_rows(table, data):
    examples = make_examples(table, data[0], np.full(SIZE, 7.0), INVALID_ROWS)
    scored_df = examples.score(examples.fit(ElasticNet()))
    assert_rows(
        scored_df.filter("split = 'unlabeled' OR prediction != 7"),
        [(2, "unlabeled", 7.0)],
    )


def test_models_are_ranked_on_same_test_set(table, data):
    regressors = {
        "mean": MeanBaseline(),
        "linear": ElasticNet(),
        "forest": RandomForest(),
    }
    ranked_df = compare_regressors(
        make_examples(table, *data, INVALID_ROWS), regressors
    )
    assert_rows(
        ranked_df.select("rank", "model"), [(1, "linear"), (2, "forest"), (3, "mean")]
    )


def test_metrics_are_null_for_empty_training_set(table):
    examples = make_examples(table, [], [], INVALID_ROWS)
    for result in evaluate(examples, MeanBaseline(), ElasticNet(), RandomForest()):
        assert set(result.errors.values()) == {None}
        assert tuple(result.counts.values()) == (0, 0, 3)


@pytest.mark.parametrize("zones", [50, 5_000])
def test_random_forest_handles_more_categories_than_bins(spark, zones):
    df = spark.range(10 * zones, numPartitions=2).selectExpr(
        "id", f"string(id % {zones}) AS zone", "id % 2 * 10 AS y"
    )
    (result,) = evaluate(prepare_examples(df, "y", ["zone"], "id"), RandomForest())
    assert result.errors["r2"] > 0.95
    assert result.model.importances == (1.0,)


def test_random_forest_allows_more_categories_than_training_rows_up_to_limit(spark):
    df = spark.range(400, numPartitions=2).selectExpr(
        "id",
        "string(if(id < 100, id % 4, id)) AS zone",
        "if(id < 100, id % 2, NULL) AS y",
    )
    examples = prepare_examples(df, "y", ["zone"], "id")
    (result,) = evaluate(examples, RandomForest())
    assert result.errors["r2"] > 0.95
    assert (
        examples.score(result.model).filter("prediction BETWEEN 0 AND 1").count() == 400
    )
    with pytest.raises(ValueError, match="zone has 304 values"):
        examples.fit(RandomForest(max_categories=300))


def test_metrics_preserve_zeros_and_distinguish_null_class_from_total(table):
    rows = [(None, 1.0, 1.0), (None, 3.0, 3.0), ("flat", 2.0, 4.0), ("gone", NAN, 1.0)]
    df = table("kind string, y double, guess double", rows)
    expected = [
        ("class", None, 2, 0.0, 0.0, 1.0),
        ("class", "flat", 1, 2.0, 2.0, None),
        ("all", None, 3, (4 / 3) ** 0.5, 2 / 3, -1.0),
    ]
    assert_rows(metrics_by_class(df, "y", "guess", "kind"), expected)
    null_metrics_df = metrics_by_class(df.filter("kind = 'gone'"), "y", "guess", "kind")
    assert_rows(null_metrics_df, [("all", None, 0, None, None, None)])


def test_fits_least_squares_model_per_group(table, data):
    x, y = data
    rows = [(1, *features, label) for features, label in zip(x, y)]
    rows += [(2, a, 2 * a + 1, c, b) for a, b, c in x[:10]]
    rows += [(3, a, 0.1, c, b) for a, b, c in x[:10]]
    rows += [(4, a, b, c, 0.1) for a, b, c in x[:10]]
    rows += [(5, a, b, c, a) for a, b, c in x[:9]] + INVALID_ROWS * 10
    fits = collect_by_key(
        fit_per_group(table(SCHEMA, rows), "id", list("abc"), "y"), "id"
    )
    y_pred = brute_force.predict_least_squares(x - x[0], y, x - x[0])
    rmse, _, r2 = brute_force.errors(y_pred, y)
    assert sorted(fits) == [1, 2, 3, 4]
    assert x @ fits[1].coefficients + fits[1].intercept == pytest.approx(
        y_pred, rel=1e-9
    )
    assert (fits[1].samples, fits[1].rmse, fits[1].r2) == pytest.approx(
        (SIZE, rmse, r2)
    )
    assert fits[2][1:] == fits[3][1:] == (10, None, None, None, None)
    assert (fits[4].intercept, fits[4].rmse, fits[4].r2) == pytest.approx(
        (0.1, 0, None), abs=1e-9
    )
