"""Silhouette scores over all points, using squared Euclidean distance.

A point's mean squared distance to a cluster equals its squared distance to the centroid plus the
cluster's total variance. This requires only two passes and avoids pairwise point comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from tabulant.functions.columns import column, nested_literal
from tabulant.functions.geometry import DISTANCES, POINT, distance_to, with_distances
from tabulant.functions.numbers import double_sql, sum_sql
from tabulant.kernels.centers import as_matrix, nearest_other_cluster_distance
from tabulant.operators.joins import lookup_join
from tabulant.workspace import materialize

# Maximum number of clusters to inline as literals; larger sets are broadcast in batches.
MAX_INLINE_GROUPS = 32
PAGE_GROUPS = 20_000


def silhouette(
    points: DataFrame,
    cluster_column: str,
    num_features: int,
    max_clusters: float = math.inf,
) -> DataFrame:
    """Compute ``size``, mean ``silhouette`` and ``overall_silhouette`` for each non-null cluster.

    ``points`` has a ``point`` array of length ``num_features``. Singleton clusters score 0. Both
    scores are null with fewer than two clusters. Passing a small known upper bound as
    ``max_clusters`` skips materializing the intermediate cluster aggregates.
    """
    has_few_clusters = max_clusters <= MAX_INLINE_GROUPS
    assignments = points.select(column(cluster_column).alias("key"), POINT).filter(
        "key IS NOT NULL"
    )
    clusters = _describe_groups(assignments, num_features)
    clusters = clusters if has_few_clusters else materialize(clusters)
    cluster_rows = clusters.take(MAX_INLINE_GROUPS + 1)
    if len(cluster_rows) <= MAX_INLINE_GROUPS:
        distances = _add_distances_inline(assignments, cluster_rows)
    else:
        distances = _add_distances_paged(assignments, clusters)
    size, inter_dist = col("size"), col("outer")
    intra_dist = col("to_own") * size / (size - 1)
    score = when(
        (size > 1) & (intra_dist != inter_dist),
        (inter_dist - intra_dist) / greatest(intra_dist, inter_dist),
    )
    total = (
        F.sum(score.otherwise(0.0))
        if len(cluster_rows) > 1
        else lit(None).cast("double")
    )
    scores = distances.groupBy("key").agg(
        count("*").alias("size"), total.alias("total")
    )
    if has_few_clusters:
        scores = scores.coalesce(1)
        overall = expr("sum(total) OVER () / sum(size) OVER ()")
    else:
        scores = materialize(scores)
        overall = scores.agg(F.sum("total") / F.sum("size")).scalar()
    return scores.select(
        col("key").alias(cluster_column),
        "size",
        (col("total") / size).alias("silhouette"),
        overall.alias("overall_silhouette"),
    )


def _describe_groups(assignments: DataFrame, num_features: int) -> DataFrame:
    elements = [f"{POINT}[{i}]" for i in range(num_features)]
    means = [f"if(min({x}) = max({x}), min({x}), avg({x}))" for x in elements]
    variances = [f"if(min({x}) = max({x}), 0D, var_pop({x}))" for x in elements]
    return (
        assignments.groupBy("key")
        .agg(
            count("*").alias("size"),
            expr(f"array({', '.join(means)})").alias("mean"),
            expr(sum_sql(variances)).alias("spread"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _add_distances_inline(assignments: DataFrame, clusters: Sequence[Row]) -> DataFrame:
    """Add each point's cluster ``size`` and mean squared distances, using inlined statistics.

    ``to_own`` is the distance to its own cluster and ``outer`` to the nearest other cluster.
    """
    keys = array(*(lit(cluster.key) for cluster in clusters), col("key"))
    own_index = col("own")
    variances = [cluster.spread for cluster in clusters]
    inter_dist_exprs = (
        f"if(own = {i}, NULL, {DISTANCES}[{i}] + {double_sql(variance)})"
        for i, variance in enumerate(variances)
    )
    return (
        with_distances(assignments, [cluster.mean for cluster in clusters])
        .withColumn("own", array_position(keys, col("key")).cast("int") - 1)
        .withColumns(
            {
                "size": nested_literal(
                    [cluster.size for cluster in clusters], "array<bigint>"
                )[own_index],
                "to_own": col(DISTANCES)[own_index]
                + nested_literal(variances, "array<double>")[own_index],
                "outer": expr(
                    f"array_min(array({', '.join(['double(NULL)', *inter_dist_exprs])}))"
                ),
            }
        )
    )


def _add_distances_paged(assignments: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add ``size``, ``to_own`` and ``outer``, broadcasting any number of clusters in batches."""
    distances = lookup_join(assignments, clusters, "key", "inner").select(
        "key",
        "id",
        "size",
        POINT,
        (distance_to(col("mean")) + col("spread")).alias("to_own"),
        lit(None).cast("double").alias("outer"),
    )
    for batch in batched(
        clusters.select("id", "mean", "spread").toLocalIterator(), PAGE_GROUPS
    ):
        broadcast_stats = assignments.sparkSession.sparkContext.broadcast(
            [*map(np.array, zip(*batch))]
        )
        min_distance = least("outer", _nearest_in_page(broadcast_stats))
        distances = materialize(distances.withColumn("outer", min_distance))
        broadcast_stats.unpersist()
    return distances


def _nearest_in_page(broadcast_stats: Broadcast) -> Column:
    @arrow_udf("double")
    def nearest_distance(points: pa.Array, cluster_ids: pa.Array) -> pa.Array:
        return pa.array(
            nearest_other_cluster_distance(
                as_matrix(points), cluster_ids.to_numpy(), *broadcast_stats.value
            )
        )

    return nearest_distance(POINT, "id")
