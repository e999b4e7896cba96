"""Lloyd's algorithm with custom initial centers and multi-model fitting, which MLlib lacks.

Points are cached once as packed blocks. Each iteration updates all unconverged models in a single
pass and shuffles only each partition's per-cluster totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tabulant.functions.geometry import POINT
from tabulant.kernels import centers as kernel
from tabulant.operators.kmeans import K_RANGE, MAX_ITERATIONS, TOLERANCE, Points
from tabulant.operators.splits import SEED
from tabulant.sources.tables import create_local_df
from tabulant.workspace import persisted

# Sample this multiple of the largest k as candidates, then merge them to initialize each model.
_OVERSAMPLING = 4


def refine_centers(
    points: Points,
    initial_centers: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Warm-start k-means from ``initial_centers`` (in original units), preserving cluster IDs.

    Returns one row per ``cluster`` with its scaled ``center``, its ``size`` and the number of
    ``iterations`` run. Centers of empty clusters are left unchanged.
    """
    scaled_centers = np.array(
        [points.spread.scale(center) for center in initial_centers]
    )
    with _persist_point_blocks(points) as blocks:
        (centers,), iterations = _run_lloyd_iterations(
            blocks, [scaled_centers], max_iterations, tolerance
        )
        (totals,) = _cluster_totals(blocks, [centers])
    rows = [
        (i, center.tolist(), int(totals[i, 0]), iterations)
        for i, center in enumerate(centers)
    ]
    schema = "cluster int, center array<double>, size bigint, iterations int"
    return create_local_df(points.rows.sparkSession, rows, schema)


def sweep_k(
    points: Points,
    k_values: Sequence[int] = K_RANGE,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Fit a model for each ``k`` on all points, using as many passes as a single fit.

    Returns one row per ``k`` with its ``centers``, total squared distance (``cost``) and
    ``silhouette``. ``is_best`` marks the highest silhouette, with ties going to the smaller ``k``.
    """
    rows = [
        {
            "k": k,
            "total_samples": points.spread.count,
            "centers": [],
            "cost": 0.0,
            "is_best": False,
        }
        for k in sorted(k_values)
    ]
    if points.spread.count:
        candidates = _init_centers(points, max(k_values), seed)
        with _persist_point_blocks(points) as blocks:
            (totals,) = _cluster_totals(blocks, [candidates])
            initial_models = [
                _merge_clusters_ward(
                    totals[:, 0], _update_centers(candidates, totals), k
                )
                for k in sorted(k_values)
            ]
            models, _ = _run_lloyd_iterations(
                blocks, initial_models, max_iterations, tolerance
            )
            for row, centers, metrics in zip(
                rows, models, _evaluate_models(blocks, models)
            ):
                row.update(centers=centers.tolist(), **metrics)
    if scored_rows := [row for row in rows if "silhouette" in row]:
        max(scored_rows, key=lambda row: row["silhouette"])["is_best"] = True
    schema = """k int, total_samples bigint, centers array<array<double>>, cost double,
                silhouette double, is_best boolean"""
    return create_local_df(points.rows.sparkSession, rows, schema)


def _persist_point_blocks(points: Points) -> AbstractContextManager[DataFrame]:
    return persisted(points.rows.select(POINT).mapInArrow(kernel.pack, "block binary"))


def _run_lloyd_iterations(
    blocks: DataFrame,
    initial_models: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> tuple[list[np.ndarray], int]:
    """Return each model's final centers and the iteration count of the slowest model."""
    models = list(initial_models)
    unconverged = list(range(len(initial_models)))
    iterations = 0
    while unconverged and iterations < max_iterations:
        iterations += 1
        prev_models = [models[idx] for idx in unconverged]
        for idx, centers, totals in zip(
            list(unconverged), prev_models, _cluster_totals(blocks, prev_models)
        ):
            models[idx] = _update_centers(centers, totals)
            if np.linalg.norm(models[idx] - centers, axis=1).max() <= tolerance:
                unconverged.remove(idx)
    return models, iterations


def _evaluate_models(
    blocks: DataFrame, models: Sequence[np.ndarray]
) -> list[dict[str, float]]:
    """Compute each model's ``cost`` and ``silhouette`` in two passes.

    ``silhouette`` is omitted for models with fewer than two non-empty clusters.
    """
    metrics, scorable = [], {}
    for idx, (centers, totals) in enumerate(
        zip(models, _cluster_totals(blocks, models))
    ):
        sizes = totals[:, 0]
        costs = totals[:, 1]
        means = _update_centers(centers, totals)
        metrics.append({"cost": float(costs.sum())})
        if np.count_nonzero(sizes) > 1:
            variances = costs / np.maximum(sizes, 1) - ((means - centers) ** 2).sum(
                axis=1
            )
            scorable[idx] = (
                centers,
                kernel.ClusterStats(sizes, means, np.maximum(variances, 0.0)),
            )
    if scorable:
        score_sums = _sum_over_partitions(
            blocks, partial(kernel.silhouette_totals, list(scorable.values()))
        )
        for (idx, (_, cluster_stats)), score_sum in zip(scorable.items(), score_sums):
            metrics[idx]["silhouette"] = float(score_sum / cluster_stats.sizes.sum())
    return metrics


def _cluster_totals(
    blocks: DataFrame, models: Sequence[np.ndarray]
) -> list[np.ndarray]:
    k_values = [len(centers) for centers in models]
    totals = _sum_over_partitions(
        blocks, partial(kernel.cluster_totals, models)
    ).reshape(sum(k_values), -1)
    return np.split(totals, np.cumsum(k_values)[:-1])


def _sum_over_partitions(blocks: DataFrame, map_fn: Callable) -> np.ndarray:
    """Apply ``map_fn`` to each partition and sum the resulting vectors element-wise."""
    slot_totals = (
        blocks.mapInArrow(map_fn, kernel.TOTALS_SCHEMA)
        .groupBy("slot")
        .sum("total")
        .collect()
    )
    if not slot_totals:
        return next(map_fn([]))["total"].to_numpy()
    return np.array([total for _, total in sorted(slot_totals)])


def _update_centers(centers: np.ndarray, totals: np.ndarray) -> np.ndarray:
    sizes = totals[:, :1]
    return np.where(sizes > 0, totals[:, 2:] / np.maximum(sizes, 1), centers)


def _init_centers(points: Points, max_k: int, seed: int) -> np.ndarray:
    """Sample candidate centers from all points with MLlib's k-means||, using ``max_k`` steps."""
    estimator = KMeans(k=_OVERSAMPLING * max_k, initSteps=max_k, maxIter=0, seed=seed)
    vectors_df = points.rows.select(
        array_to_vector(POINT).alias(estimator.getFeaturesCol())
    )
    return np.array(estimator.fit(vectors_df).clusterCenters())


def _merge_clusters_ward(sizes: np.ndarray, means: np.ndarray, k: int) -> np.ndarray:
    """Merge the pair of clusters that adds the least cost until ``k`` remain (Ward's method)."""
    sizes, means = sizes[sizes > 0], means[sizes > 0]
    while len(sizes) > k:
        squared_distances = ((means[:, None] - means) ** 2).sum(axis=2)
        costs = squared_distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        np.fill_diagonal(costs, np.inf)
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        mean = np.average(means[pair], axis=0, weights=sizes[pair])
        size = sizes[pair].sum()
        means = np.vstack([np.delete(means, pair, axis=0), mean])
        sizes = np.append(np.delete(sizes, pair), size)
    return means
