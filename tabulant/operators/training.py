"""Fit regressors on the training set and evaluate them on the test set."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from tabulant.functions.columns import column, numeric_columns, evaluate_once
from tabulant.functions.numbers import finite_or_null
from tabulant.operators.features import (
    FEATURES,
    LABEL,
    PREDICTION,
    FeatureSet,
    fit_features,
)
from tabulant.operators.metrics import ERRORS, error_aggregates
from tabulant.operators.splits import SPLIT, TEST, TRAIN, split_at_random, split_by_key
from tabulant.sources.tables import create_local_df
from tabulant.workspace import persisted

UNLABELED, SKIPPED = "unlabeled", "skipped"


class Model(Protocol):
    """A fitted regression model."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``; null if ``features`` is null or the model could not be trained."""


class Regressor(Protocol):
    """A regression estimator and its hyperparameters."""

    def fit(self, train_df: DataFrame, features: FeatureSet) -> Model:
        """Fit a model on rows with complete ``features`` and a finite ``LABEL``."""


@dataclass(frozen=True)
class Examples:
    """A dataset prepared for regression.

    ``rows`` has ``features``, ``LABEL`` and a ``split``: ``train``, ``test``, ``unlabeled`` if
    there is no finite label, or ``skipped`` if a feature or the split key is missing.
    """

    features: FeatureSet
    label: str
    key: str | None
    rows: DataFrame

    @contextmanager
    def cached(self) -> Iterator[Examples]:
        """Cache only the model inputs, so multiple passes read, encode and split the data once."""
        with persisted(self.rows.select(FEATURES, LABEL, SPLIT)) as cached_df:
            yield replace(self, rows=cached_df)

    def fit(self, regressor: Regressor) -> Model:
        """Fit ``regressor`` on the training set."""
        return regressor.fit(self.rows.filter(col(SPLIT) == TRAIN), self.features)

    def score(
        self, model: Model, splits: Sequence[str] = (TRAIN, TEST, UNLABELED)
    ) -> DataFrame:
        """Return the rows in ``splits`` with the model's ``prediction``."""
        return model.predict(self.rows.filter(col(SPLIT).isin(*splits))).drop(
            FEATURES, LABEL
        )


@dataclass(frozen=True)
class Evaluation:
    """A model, its test metrics (``ERRORS``), and the training, test and skipped row counts."""

    model: Model
    errors: Mapping[str, float | None]
    counts: Mapping[str, int]


def prepare_examples(
    df: DataFrame,
    label: str,
    features: Sequence[str] | None = None,
    split_key: str | None = None,
    keep: Sequence[str] = (),
) -> Examples:
    """Encode features and split the rows 80/20, by ``split_key`` if given, otherwise randomly.

    ``keep`` lists the columns to pass through to the scored output.
    """
    if label not in numeric_columns(df):
        raise ValueError(f"The label {label} must be a numeric column")
    feature_set = fit_features(df, features, label)
    encoded_df = feature_set.encode(
        df.withColumn(LABEL, finite_or_null(column(label).cast("double")))
    )
    output_columns = [*map(column, keep), FEATURES, LABEL]
    if split_key is None:
        encoded_df = split_at_random(encoded_df.select(*output_columns))
    else:
        encoded_df = split_by_key(encoded_df, split_key).select(*output_columns, SPLIT)
    split = (
        when(col(FEATURES).isNull(), SKIPPED)
        .when(col(LABEL).isNull(), UNLABELED)
        .otherwise(coalesce(SPLIT, lit(SKIPPED)))
    )
    return Examples(
        feature_set,
        label,
        split_key,
        encoded_df.withColumn(SPLIT, evaluate_once(split)),
    )


def evaluate(examples: Examples, *regressors: Regressor) -> list[Evaluation]:
    """Fit each regressor on the training set and evaluate it on the test set."""
    with examples.cached() as cached:
        return evaluate_models(
            cached, [cached.fit(regressor) for regressor in regressors]
        )


def evaluate_models(examples: Examples, models: Sequence[Model]) -> list[Evaluation]:
    """Evaluate all ``models`` on the test set and count the rows per split in a single pass."""
    split, metric_exprs = col(SPLIT), []
    test_only_columns = {
        name: when(split == TEST, col(name)) for name in (FEATURES, LABEL)
    }
    eval_df = examples.rows.withColumns(test_only_columns)
    for i, model in enumerate(models):
        eval_df = model.predict(eval_df).withColumnRenamed(
            PREDICTION, f"_predicted_{i}"
        )
        metric_exprs.append(
            struct(*error_aggregates(col(LABEL), col(f"_predicted_{i}")))
        )
    counts_expr = struct(
        count_if(split == TRAIN).alias("training_samples"),
        count_if(split == TEST).alias("test_samples"),
        count_if(split.isin(SKIPPED, UNLABELED)).alias("skipped_rows"),
    )
    split_counts, *model_metrics = eval_df.agg(counts_expr, *metric_exprs).first()
    return [
        Evaluation(
            model, {name: metrics[name] for name in ERRORS}, split_counts.asDict()
        )
        for model, metrics in zip(models, model_metrics)
    ]


def compare_regressors(
    examples: Examples, regressors: Mapping[str, Regressor]
) -> DataFrame:
    """Return one row of test metrics per regressor, ranked by RMSE with ties broken by name."""
    results = dict(zip(regressors, evaluate(examples, *regressors.values())))
    ranked_names = sorted(
        results, key=lambda name: (results[name].errors["rmse"] or 0.0, name)
    )
    rows = [
        {"model": name, "rank": rank, **results[name].errors, **results[name].counts}
        for rank, name in enumerate(ranked_names, start=1)
    ]
    schema = """model string, rank int, rmse double, mae double, r2 double,
                training_samples bigint, test_samples bigint"""
    return create_local_df(examples.rows.sparkSession, rows, schema)
