"""K-means and silhouette kernels. Point matrices have shape ``(num_dims, num_points)``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TOTALS_SCHEMA = "slot int, total double"


class ClusterStats(NamedTuple):
    """Per-cluster point count, centroid and mean squared distance to the centroid."""

    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch into one binary ``block`` to avoid per-row overhead in later passes."""
    for batch in batches:
        yield pa.record_batch({"block": [as_matrix(batch[0]).tobytes()]})


def as_matrix(points: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a point matrix."""
    return np.ascontiguousarray(points.flatten().to_numpy().reshape(len(points), -1).T)


def cluster_totals(
    models: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count points and sum their squared distances and coordinates per model and cluster."""
    totals = [np.zeros((len(centers), 2 + centers.shape[1])) for centers in models]
    for points in _iter_blocks(batches, models[0].shape[1]):
        for centers, total in zip(models, totals):
            labels, distances = _nearest_center(points, centers)
            for i, weights in enumerate((None, distances, *points)):
                total[:, i] += np.bincount(labels, weights, len(centers))
    yield _totals_to_batch(np.concatenate(totals).ravel())


def silhouette_totals(
    models: Sequence[tuple[np.ndarray, ClusterStats]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the silhouette scores for each model, given as a (centers, cluster stats) pair."""
    totals = np.zeros(len(models))
    for points in _iter_blocks(batches, models[0][0].shape[1]):
        for i, (centers, stats) in enumerate(models):
            labels, _ = _nearest_center(points, centers)
            size = stats.sizes[labels]
            nonempty = np.flatnonzero(stats.sizes)
            own_dist = ((points - stats.means[labels].T) ** 2).sum(
                axis=0
            ) + stats.spreads[labels]
            intra = own_dist * size / np.maximum(size - 1, 1)
            inter = nearest_other_cluster_distance(
                points, labels, nonempty, stats.means[nonempty], stats.spreads[nonempty]
            )
            valid = (size > 1) & (intra != inter)
            totals[i] += (
                (inter - intra)[valid] / np.maximum(intra, inter)[valid]
            ).sum()
    yield _totals_to_batch(totals)


def nearest_other_cluster_distance(
    points: np.ndarray,
    labels: np.ndarray,
    ids: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Return each point's minimum mean squared distance to the points of any other cluster."""
    min_dist = np.full(points.shape[1], np.inf)
    for cluster_id, mean, variance in zip(ids, means, variances):
        np.minimum(
            min_dist,
            _squared_distance(points, mean) + variance,
            out=min_dist,
            where=labels != cluster_id,
        )
    return min_dist


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], num_dims: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch["block"]:
            yield np.frombuffer(block.as_buffer()).reshape(num_dims, -1)


def _squared_distance(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    diffs = points - center[:, None]
    return np.einsum("ij,ij->j", diffs, diffs)


def _nearest_center(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and squared distance; ties use the lowest index."""
    labels = np.zeros(points.shape[1], np.intp)
    min_dist = _squared_distance(points, centers[0])
    for i in range(1, len(centers)):
        distances = _squared_distance(points, centers[i])
        np.maximum(labels, (distances < min_dist) * i, out=labels)
        np.minimum(min_dist, distances, out=min_dist)
    return labels, min_dist


def _totals_to_batch(totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slot": np.arange(len(totals), dtype=np.int32), "total": totals}
    )
