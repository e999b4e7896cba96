"""Regression evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping_id,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tabulant.functions.columns import column
from tabulant.functions.numbers import finite_or_null
from tabulant.operators.cells import with_sentinel_row

ERRORS = ("rmse", "mae", "r2")

_ACTUAL, _PREDICTED = "_actual", "_predicted"


def regression_metrics(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``samples``, ``mean_prediction`` and the ``ERRORS`` metrics in one aggregation.

    Only rows with a finite label and prediction are included. ``r2`` is null if the label is
    constant. Supports streaming DataFrames.
    """
    pairs_df = _select_finite_pairs(df, label_col, prediction_col, by)
    return pairs_df.groupBy(*map(column, by)).agg(
        *error_aggregates(col(_ACTUAL), col(_PREDICTED))
    )


def metrics_by_class(
    df: DataFrame, label_col: str, prediction_col: str, category_col: str
) -> DataFrame:
    """Compute regression metrics per category (``scope="class"``) and overall (``scope="all"``)."""
    scope = when(grouping_id() == 1, "all").otherwise("class").alias("scope")
    return (
        with_sentinel_row(
            _select_finite_pairs(df, label_col, prediction_col, [category_col])
        )
        .rollup(column(category_col))
        .agg(scope, *error_aggregates(col(_ACTUAL), col(_PREDICTED)))
        .filter("scope = 'all' OR samples > 0")
        .select("scope", column(category_col), "samples", *ERRORS)
    )


def error_aggregates(actual: Column, predicted: Column) -> list[Column]:
    """Build the aggregate expressions for ``regression_metrics``.

    In each row, ``actual`` and ``predicted`` must be both null or both non-null.
    """
    error = predicted - actual
    mse = avg(error * error)
    r2 = 1 - try_divide(mse, var_pop(actual))
    return [
        count(error).alias("samples"),
        avg(predicted).alias("mean_prediction"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(F.min(actual) < F.max(actual), r2).alias("r2"),
    ]


def _select_finite_pairs(
    df: DataFrame, label_col: str, prediction_col: str, group_cols: Sequence[str]
) -> DataFrame:
    return df.select(
        *map(column, group_cols),
        finite_or_null(column(label_col).cast("double")).alias(_ACTUAL),
        finite_or_null(column(prediction_col).cast("double")).alias(_PREDICTED),
    ).dropna(subset=[_ACTUAL, _PREDICTED])
