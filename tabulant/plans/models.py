"""Model jobs: validate parameters, fit, evaluate, and save the result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from tabulant.operators.forest import RandomForest
from tabulant.operators.kmeans import (
    DEFAULT_K,
    cached_points,
    fit_centers,
    require_k,
    summarize_clusters,
)
from tabulant.operators.linear import ElasticNet
from tabulant.operators.training import Evaluation, Examples, evaluate, prepare_examples
from tabulant.plans.outcome import JobResult, Stopwatch, save_job_result
from tabulant.sources.results import ResultStore
from tabulant.sources.tables import create_local_df

CLUSTERING_BASE_NAME = "kmeans_clustering"

_TEST_COLUMNS = """rmse double, mae double, r2 double,
                   training_samples bigint, test_samples bigint, skipped_rows bigint"""


def linear_base_name(label: str) -> str:
    """Return the base name that a linear regression of ``label`` is saved under."""
    return f"linear_regression_{label}"


def run_linear_regression(
    df: DataFrame,
    store: ResultStore,
    label: str,
    features: Sequence[str] | None = None,
    key: str | None = None,
    settings: ElasticNet = ElasticNet(),
) -> JobResult:
    """Fit an elastic net on 80% of the complete rows and evaluate it on the rest.

    The result table has one row per ``feature``: its ``coefficient``, its ``weight`` per standard
    deviation and ``rank`` by absolute weight, plus the intercept, test metrics and row counts.
    """
    stopwatch = Stopwatch()
    examples = prepare_examples(df, label, features, key)
    (evaluation,) = evaluate(examples, settings)
    model = evaluation.model
    feature_names = examples.features.names
    coefficients = dict(zip(feature_names, model.coefficients))
    weights = dict(zip(feature_names, model.weights))
    ranked_features = sorted(
        feature_names, key=lambda name: (-abs(weights[name] or 0.0), name)
    )
    common_fields = {
        "intercept": model.intercept,
        **evaluation.errors,
        **evaluation.counts,
    }
    rows = [
        {
            "feature": name,
            "coefficient": coefficients[name],
            "weight": weights[name],
            "rank": rank,
        }
        | common_fields
        for rank, name in enumerate(ranked_features, start=1)
    ]
    schema = (
        "feature string, coefficient double, weight double, rank int, intercept double"
    )
    result_df = create_local_df(df.sparkSession, rows, f"{schema}, {_TEST_COLUMNS}")
    summary = _build_summary("linear_regression", examples, settings, evaluation)
    summary.update(coefficients=coefficients, intercept=model.intercept)
    return save_job_result(
        store, linear_base_name(label), result_df, summary, stopwatch
    )


def run_random_forest(
    df: DataFrame,
    store: ResultStore,
    label: str,
    features: Sequence[str] | None = None,
    key: str | None = None,
    settings: RandomForest = RandomForest(),
) -> JobResult:
    """Fit a random forest on 80% of the complete rows and evaluate it on the rest.

    The result table has one row per ``feature`` with its ``importance``, plus the test metrics and
    row counts.
    """
    stopwatch = Stopwatch()
    examples = prepare_examples(df, label, features, key)
    (evaluation,) = evaluate(examples, settings)
    importances = dict(zip(examples.features.names, evaluation.model.importances))
    common_fields = {**evaluation.errors, **evaluation.counts}
    rows = [
        {"feature": name, "position": position, "importance": importance}
        | common_fields
        for position, (name, importance) in enumerate(importances.items(), start=1)
    ]
    schema = f"feature string, position int, importance double, {_TEST_COLUMNS}"
    result_df = create_local_df(df.sparkSession, rows, schema)
    summary = _build_summary("random_forest", examples, settings, evaluation) | {
        "importances": importances
    }
    return save_job_result(
        store, f"random_forest_{label}", result_df, summary, stopwatch
    )


def run_kmeans(
    df: DataFrame,
    store: ResultStore,
    features: Sequence[str] | None = None,
    k: int = DEFAULT_K,
) -> JobResult:
    """Cluster the complete rows on scaled features.

    The result table has one row per non-empty ``cluster`` with its scaled ``center`` and ``size``,
    plus ``total_samples`` and the ``silhouette`` over all points.
    """
    stopwatch = Stopwatch()
    require_k(k)
    with cached_points(df, features) as points:
        clusters_df = summarize_clusters(points, fit_centers(points, k))
        rows = sorted(clusters_df.collect())
    summary = {
        "model": "kmeans",
        "features": points.feature_names,
        "k": k,
        "deviations": points.spread.deviations,
        "centers": {row.cluster: row.center for row in rows},
        "sizes": {row.cluster: row.size for row in rows},
        "total_samples": points.spread.count,
        "silhouette": rows[0].silhouette if rows else None,
    }
    result_df = create_local_df(df.sparkSession, rows, clusters_df.schema)
    return save_job_result(store, CLUSTERING_BASE_NAME, result_df, summary, stopwatch)


def _build_summary(
    model_type: str, examples: Examples, settings, evaluation: Evaluation
) -> dict:
    return {
        "model": model_type,
        "features": examples.features.names,
        "label": examples.label,
        "split_key": examples.key,
        "settings": asdict(settings),
        "metrics": evaluation.errors,
        **evaluation.counts,
    }
