"""K-means on features scaled to unit standard deviation. Centers are in the scaled space."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from tabulant.functions.columns import column, nested_literal
from tabulant.functions.geometry import DISTANCES, POINT, with_distances
from tabulant.functions.numbers import finite_or_null
from tabulant.operators.features import (
    FEATURES,
    FeatureScale,
    fit_features,
    compute_feature_scale,
)
from tabulant.operators.silhouette import silhouette
from tabulant.operators.splits import SEED
from tabulant.workspace import persisted

DEFAULT_K = 5
K_RANGE = range(2, 11)
MAX_ITERATIONS = 20
# The fit has converged once no center moves by more than this distance.
TOLERANCE = 1e-4

Centers = list[list[float]]


@dataclass(frozen=True)
class Points:
    """The complete ``rows`` of a table, each with a scaled feature vector in ``point``."""

    rows: DataFrame
    feature_names: tuple[str, ...]
    spread: FeatureScale


def prepare_points(df: DataFrame, features: Sequence[str] | None = None) -> Points:
    """Drop incomplete rows and scale ``features`` (default: the first three numeric columns)."""
    feature_set = fit_features(df, features)
    return _scale_points(feature_set.complete_rows(df), feature_set.names)


@contextmanager
def cached_points(
    df: DataFrame, features: Sequence[str] | None = None
) -> Iterator[Points]:
    """Like ``prepare_points``, but keep only the points and cache them for multiple passes."""
    feature_set = fit_features(df, features)
    with persisted(feature_set.complete_rows(df).select(FEATURES)) as cached_df:
        yield _scale_points(cached_df, feature_set.names)


def require_k(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is outside ``K_RANGE``."""
    if k not in K_RANGE:
        raise ValueError(f"k must be between {K_RANGE[0]} and {K_RANGE[-1]}, not {k}")


def fit_centers(
    points: Points,
    k: int = DEFAULT_K,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> Centers:
    """Fit ``k`` centers with MLlib. Returns fewer only if there are fewer distinct points."""
    require_k(k)
    if not points.spread.count:
        return []
    vectors_df = points.rows.select(array_to_vector(POINT).alias(FEATURES))
    # An extreme outlier can consume an entire initialization step, so run one step per center.
    estimator = KMeans(
        k=k, initSteps=k, maxIter=max_iterations, tol=tolerance, seed=seed
    )
    return [center.tolist() for center in estimator.fit(vectors_df).clusterCenters()]


def assign_clusters(points: Points, centers: Centers) -> DataFrame:
    """Add each row's nearest ``cluster``, its ``center`` and the ``squared_distance`` to it."""
    min_distance = array_min(DISTANCES)
    return (
        with_distances(points.rows, centers)
        .withColumn("cluster", array_position(DISTANCES, min_distance).cast("int") - 1)
        .transform(_with_center, centers)
        .withColumn("squared_distance", min_distance)
        .drop(DISTANCES)
    )


def summarize_clusters(points: Points, centers: Centers) -> DataFrame:
    """Return each non-empty cluster's ``center`` and ``size``, with the overall ``silhouette``."""
    scores_df = silhouette(
        assign_clusters(points, centers),
        "cluster",
        len(points.feature_names),
        len(centers),
    )
    return _with_center(scores_df, centers).select(
        "cluster",
        "center",
        "size",
        lit(points.spread.count).cast("bigint").alias("total_samples"),
        col("overall_silhouette").alias("silhouette"),
    )


def describe_clusters(
    points: Points, centers: Centers, measure_cols: Sequence[str], category_col: str
) -> DataFrame:
    """Return each non-empty cluster's size, ``mean_<measure>`` and ``top_<category>``.

    Means are in original units and ignore non-finite values. The top category is the most frequent
    non-null value, with ties broken by code point order.
    """
    values = [finite_or_null(column(name).cast("double")) for name in measure_cols]
    category_stats_df = (
        assign_clusters(points, centers)
        .groupBy("cluster", column(category_col).alias("category"))
        .agg(
            count("*").alias("size"),
            array(*map(F.sum, values)).alias("sums"),
            array(*map(count, values)).alias("counts"),
        )
    )
    mode_sort_key = when(col("category").isNotNull(), struct(-col("size"), "category"))
    means = {
        f"mean_{name}": expr(f"try_divide(sum(sums[{i}]), sum(counts[{i}]))")
        for i, name in enumerate(measure_cols)
    }
    by_cluster = _with_center(category_stats_df, centers).groupBy("cluster", "center")
    return by_cluster.agg(
        F.sum("size").alias("size"),
        lit(points.spread.count).cast("bigint").alias("total_samples"),
        *(mean.alias(name) for name, mean in means.items()),
        F.min(mode_sort_key).category.alias(f"top_{category_col}"),
    )


def _scale_points(df: DataFrame, feature_names: tuple[str, ...]) -> Points:
    scale = compute_feature_scale(df, len(feature_names))
    return Points(
        df.withColumn(POINT, scale.scaled()).drop(FEATURES), feature_names, scale
    )


def _with_center(df: DataFrame, centers: Centers) -> DataFrame:
    return df.withColumn(
        "center", nested_literal(centers, "array<array<double>>")[col("cluster")]
    )
