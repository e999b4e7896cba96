"""Fit a separate least-squares model per group without collecting any group's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide, when

from tabulant.functions.columns import column
from tabulant.functions.numbers import sum_sql
from tabulant.operators.features import FEATURES, FeatureSet, select_features
from tabulant.operators.validation import MIN_ROWS

# Features correlated above this threshold are treated as collinear.
MAX_FEATURE_CORRELATION = 0.9999


def fit_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label_col: str,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Fit a linear regression for each non-null group with at least ``min_rows`` complete rows.

    Features must be numeric. Returns one row per group with ``samples``, ``intercept``, a
    ``coefficients`` array, ``rmse`` and ``r2``. All but ``samples`` are null if a feature is
    constant or collinear with the others.

    Covariances are computed in one pass with partial aggregation, so skewed groups add no extra
    cost. The normal equations are then solved on each group's aggregated row.
    """
    feature_names = select_features(df, features, label_col)
    label_idx = len(feature_names)
    complete_df = FeatureSet((*feature_names, label_col)).complete_rows(
        df.filter(column(group_col).isNotNull())
    )
    matrix_df = _covariances(
        complete_df.select(column(group_col).alias("key"), FEATURES), label_idx + 1
    )
    matrix_df = matrix_df.filter(col("samples") >= min_rows)
    for pivot in range(label_idx):
        matrix_df = _gauss_jordan_step(matrix_df, pivot, label_idx + 1)
    mean_offset = sum_sql([f"c_{i}_{label_idx} * mean_{i}" for i in range(label_idx)])
    residual_variance = f"greatest(c_{label_idx}_{label_idx}, 0D)"
    outputs = {
        "intercept": f"mean_{label_idx} - {mean_offset}",
        "coefficients": f"array({', '.join(f'c_{i}_{label_idx}' for i in range(label_idx))})",
        "rmse": f"sqrt({residual_variance})",
        "r2": f"1 - try_divide({residual_variance}, variance_{label_idx})",
    }
    return matrix_df.select(
        col("key").alias(group_col),
        "samples",
        *(
            when(col("solvable"), expr(sql)).alias(name)
            for name, sql in outputs.items()
        ),
    )


def _covariances(df: DataFrame, num_vars: int) -> DataFrame:
    """Compute means, variances (null if constant) and the covariance matrix ``c_i_j`` per key."""
    values = [f"{FEATURES}[{i}]" for i in range(num_vars)]
    aggregates = ["count(*) AS samples", "true AS solvable"]
    for i, x in enumerate(values):
        aggregates.append(f"avg({x}) AS mean_{i}")
        aggregates.append(
            f"if(min({x}) < max({x}), covar_pop({x}, {x}), NULL) AS variance_{i}"
        )
        aggregates.extend(
            f"covar_pop({values[min(i, j)]}, {values[max(i, j)]}) AS c_{i}_{j}"
            for j in range(num_vars)
        )
    return df.groupBy("key").agg(*map(expr, aggregates))


def _gauss_jordan_step(matrix_df: DataFrame, pivot: int, num_vars: int) -> DataFrame:
    """Apply one Gauss-Jordan step. The pivot is the variance unexplained by earlier features."""
    min_variance_ratio = 1 - MAX_FEATURE_CORRELATION**2
    diagonal = col(f"c_{pivot}_{pivot}")
    is_independent = diagonal >= col(f"variance_{pivot}") * min_variance_ratio
    updates = {"solvable": col("solvable") & is_independent}
    for j in range(pivot + 1, num_vars):
        factor = try_divide(col(f"c_{pivot}_{j}"), diagonal)
        for i in range(num_vars):
            reduced = col(f"c_{i}_{j}") - col(f"c_{i}_{pivot}") * factor
            updates[f"c_{i}_{j}"] = factor if i == pivot else reduced
    return matrix_df.withColumns(updates)
