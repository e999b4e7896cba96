"""Summary statistics for numeric columns: overall, per group, or merged incrementally."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from tabulant.functions.columns import column, numeric_columns, require_columns
from tabulant.functions.numbers import finite_or_null, round_half_even, sample_std
from tabulant.operators.cells import (
    IS_SOURCE_ROW,
    VALUE,
    aggregate_per_column,
    unpivot_to_cells,
    with_sentinel_row,
)
from tabulant.operators.correlation import CORRELATION_DECIMALS
from tabulant.operators.distinct import fingerprint, hll_sketch

MOMENTS = ("min", "max", "mean", "std")

_USABLE = "_usable"


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``count`` and ``MOMENTS`` over all non-null values; NaN propagates to the mean.

    ``columns`` defaults to all numeric columns.
    """
    names = _resolve_columns(df, columns)
    cells = unpivot_to_cells(with_sentinel_row(df), names, "double")
    return aggregate_per_column(
        cells, names, {"count": F.count(VALUE), **moments(col(VALUE))}
    )


def summarize(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    correlate_with: str | None = None,
) -> DataFrame:
    """Count missing values and compute ``MOMENTS`` of finite values per ``by`` group and column.

    ``missing_count`` is ``null_count + nan_count + infinite_count``, and ``num_rows`` is
    ``missing_count + finite_count``. ``correlate_with`` adds each column's ``correlation`` with
    that column. This runs in a single pass with partial aggregation, so it is unaffected by group
    skew, unselected statistics are pruned, and streaming DataFrames are supported.
    """
    names = _resolve_columns(df, columns)
    keep_columns = list(by)
    df = (
        df.withColumn(IS_SOURCE_ROW, lit(True))
        if by or df.isStreaming
        else with_sentinel_row(df)
    )
    raw_value = col(VALUE)
    finite_value = col(_USABLE)
    stats = moments(finite_value)
    if correlate_with is not None:
        df = df.withColumn(
            "_target", finite_or_null(column(correlate_with).cast("double"))
        )
        keep_columns.append("_target")
        stats["correlation"] = _pearson(finite_value, col("_target"))
    counts = {
        "num_rows": F.count(IS_SOURCE_ROW),
        "null_count": F.count(IS_SOURCE_ROW) - F.count(raw_value),
        "nan_count": count_if(isnan(raw_value)),
        "infinite_count": count_if(F.abs(raw_value) == math.inf),
        "missing_count": F.count(IS_SOURCE_ROW) - F.count(finite_value),
        "finite_count": F.count(finite_value),
    }
    return aggregate_per_column(
        _to_numeric_cells(df, names, keep_columns), names, counts | stats, by
    )


def moments(value: Column) -> dict[str, Column]:
    """Return the aggregate expression for each statistic in ``MOMENTS``."""
    return dict(
        zip(MOMENTS, (F.min(value), F.max(value), avg(value), sample_std(value)))
    )


def mergeable_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Summarize each column's finite values in a form that ``merge_summaries`` can combine."""
    names = _resolve_columns(df, columns)
    finite_value = col(_USABLE)
    cells = _to_numeric_cells(with_sentinel_row(df), names)
    counts = {"num_rows": F.count(IS_SOURCE_ROW), "finite_count": F.count(finite_value)}
    aggregates = {**counts, **moments(finite_value), "sketch": hll_sketch("_hash")}
    return aggregate_per_column(
        cells.withColumn("_hash", fingerprint(cells, _USABLE)), names, aggregates
    )


def merge_summaries(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two ``mergeable_summary`` results without rescanning the source rows.

    Variance is computed around the combined mean for numerical stability when the mean is large.
    """
    count, mean = col("finite_count"), col("mean")
    window = Window.partitionBy("column_name")
    combined_mean = try_divide(
        F.sum(count * mean).over(window), F.sum(count).over(window)
    )
    sum_of_squares = (
        zeroifnull(col("std") ** 2) * (count - 1) + count * (mean - col("_joint")) ** 2
    )
    std = when(F.min("min") == F.max("max"), 0.0).otherwise(
        sqrt(try_divide(F.sum(sum_of_squares), F.sum(count) - 1))
    )
    summaries = first.unionByName(second).withColumn("_joint", combined_mean)
    return summaries.groupBy("column_name").agg(
        F.sum("num_rows").alias("num_rows"),
        F.sum(count).alias("finite_count"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.max("_joint").alias("mean"),
        when(F.sum(count) > 1, std).alias("std"),
        hll_union_agg("sketch").alias("sketch"),
    )


def finish_summary(summary: DataFrame) -> DataFrame:
    """Finalize a ``mergeable_summary`` for reporting.

    The result has row and missing counts, ``MOMENTS`` and estimated ``unique_values``.
    """
    return summary.select(
        "column_name",
        "num_rows",
        (col("num_rows") - col("finite_count")).alias("missing_count"),
        *MOMENTS,
        zeroifnull(hll_sketch_estimate("sketch")).alias("unique_values"),
    )


def _resolve_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return numeric_columns(df) if columns is None else require_columns(df, columns)


def _to_numeric_cells(
    df: DataFrame, names: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns as doubles and add ``_USABLE``: the value if finite, otherwise null."""
    return unpivot_to_cells(
        df, names, "double", [*keep_columns, IS_SOURCE_ROW]
    ).withColumn(_USABLE, finite_or_null(col(VALUE)))


def _pearson(x: Column, y: Column) -> Column:
    """Aggregate Pearson correlation over complete pairs; null, not an error, for constant input."""
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    correlation = try_divide(
        covar_pop(x, y), stddev_pop(paired_x) * stddev_pop(paired_y)
    )
    return when(both_vary, round_half_even(correlation, CORRELATION_DECIMALS))
