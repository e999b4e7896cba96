"""Stream scoring with a linear model fitted once on historical data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabulant.functions.columns import column
from tabulant.functions.numbers import finite_or_null
from tabulant.operators.features import FEATURES, LABEL, FeatureSet, select_features
from tabulant.operators.linear import ElasticNet, LinearModel
from tabulant.operators.metrics import regression_metrics
from tabulant.operators.series import with_period
from tabulant.sources.results import ResultStore
from tabulant.streaming.sinks import append, upsert_aggregate

_MODEL_BASE = "scoring_model"


def score_and_track_errors(
    stream_df: DataFrame,
    train_df: DataFrame,
    folder: str,
    features: Sequence[str],
    label: str,
    date_column: str,
    estimator: ElasticNet = ElasticNet(),
) -> DataFrame:
    """Append complete rows with their ``prediction`` to ``scored``; return monthly error metrics.

    The model uses numeric ``features``. It is fitted on ``train_df`` and saved in ``folder`` on the
    first run only, so every row is scored by the same model even if the training data changes.
    """
    feature_set = FeatureSet(tuple(select_features(train_df, features, label)))
    store = ResultStore(stream_df.sparkSession, folder)
    model = _load_or_fit_model(train_df, store, feature_set, label, estimator)
    scored_df = model.predict(
        _filter_complete_rows(stream_df, feature_set, label)
    ).drop(FEATURES, LABEL)
    with_month_df = with_period(
        append(scored_df, folder, "scored"), date_column, "monthly"
    )
    metrics = regression_metrics(with_month_df, label, by=["year", "month"])
    return upsert_aggregate(metrics, folder, "monthly_errors", ["year", "month"])


def _filter_complete_rows(df: DataFrame, features: FeatureSet, label: str) -> DataFrame:
    labeled_df = df.withColumn(LABEL, finite_or_null(column(label).cast("double")))
    return features.complete_rows(labeled_df.filter(col(LABEL).isNotNull()))


def _load_or_fit_model(
    train_df: DataFrame,
    store: ResultStore,
    features: FeatureSet,
    label: str,
    estimator: ElasticNet,
) -> LinearModel:
    columns = {"features": list(features.names), "label": label}
    if not store.names(_MODEL_BASE):
        model = estimator.fit(
            _filter_complete_rows(train_df, features, label), features
        )
        store.save(_MODEL_BASE, {"columns": columns, "model": asdict(model)})
    saved = store.load(store.names(_MODEL_BASE)[0])
    if saved["columns"] != columns:
        raise ValueError(
            f"{store.path} holds a model of other columns: {saved['columns']}"
        )
    return LinearModel(**saved["model"])
