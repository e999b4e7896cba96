"""Pairwise Pearson correlation in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when, zeroifnull

from tabulant.functions.columns import (
    nested_literal,
    numeric_columns,
    quoted,
    require_columns,
)
from tabulant.functions.numbers import round_half_even
from tabulant.kernels import comoments
from tabulant.sources.tables import create_local_df

CORRELATION_DECIMALS = 4


def correlate(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    also_nulls_as_zero: bool = False,
) -> DataFrame:
    """Correlate each pair of ``columns`` (default: all numeric); ``column_x`` is the earlier one.

    ``correlation`` uses the ``pair_count`` rows where both values are finite, so missing values in
    one column never affect other pairs. It is null if either column is constant over those rows.
    ``also_nulls_as_zero`` adds ``correlation_nulls_as_zero``, computed over all rows with missing
    values treated as 0.
    """
    names = numeric_columns(df) if columns is None else require_columns(df, columns)
    output_cols = {False: "correlation"}
    if also_nulls_as_zero:
        output_cols[True] = "correlation_nulls_as_zero"
    return _compute_correlations(df, names, output_cols)


def correlate_zero_filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each pair's ``correlation`` over all rows, treating missing values as 0."""
    return _compute_correlations(df, list(columns), {True: "correlation"}).drop(
        "pair_count"
    )


def _compute_correlations(
    df: DataFrame, names: list[str], output_cols: Mapping[bool, str]
) -> DataFrame:
    ratio = try_divide("products", sqrt("squares_x") * sqrt("squares_y"))
    r = round_half_even(ratio, CORRELATION_DECIMALS)
    is_zero_filled = col("gaps_as_zero")
    labels = nested_literal(names, "array<string>")
    pairs = compute_co_moments(df, list(map(quoted, names)), list(output_cols)).groupBy(
        "x", "y"
    )
    return pairs.agg(
        zeroifnull(F.sum(when(~is_zero_filled, col("rows"))))
        .cast("bigint")
        .alias("pair_count"),
        *(
            F.max(when(is_zero_filled == mode, r)).alias(name)
            for mode, name in output_cols.items()
        ),
    ).select(
        labels[col("x")].alias("column_x"),
        labels[col("y")].alias("column_y"),
        "pair_count",
        *output_cols.values(),
    )


def compute_co_moments(
    df: DataFrame, exprs: Sequence[str], zero_fill_modes: Sequence[bool] = (False,)
) -> DataFrame:
    """Compute co-moments for each pair ``x < y`` of the SQL expressions ``exprs``.

    Each row holds the count, means, and centered sums of squares and products. Tasks pre-aggregate
    to one row per pair using matrix multiplication, which scales to thousands of pairs, and only
    these partial aggregates are shuffled. A constant's sum of squares is exactly 0. To avoid
    overflow and underflow, values are in units of ``2 ** scale_x`` or ``2 ** scale_y``.
    """
    if len(exprs) < 2:
        return create_local_df(df.sparkSession, [], comoments.SCHEMA)
    doubles = df.selectExpr(
        *(f"double({expr}) AS value_{i}" for i, expr in enumerate(exprs))
    )
    partials = doubles.mapInArrow(
        partial(comoments.accumulate, zero_fill_modes), comoments.SCHEMA
    )
    placeholders = _column_pairs(df.sparkSession, len(exprs))
    return _merge_co_moments(
        partials.unionByName(placeholders, allowMissingColumns=True).repartition(
            "x", "y"
        )
    )


def _column_pairs(spark: SparkSession, num_columns: int) -> DataFrame:
    """Return a placeholder row per pair of column positions, so pairs without data are reported."""
    return spark.range(0, num_columns - 1, numPartitions=1).selectExpr(
        "int(id) AS x", f"explode(sequence(int(id) + 1, {num_columns - 1})) AS y"
    )


def _merge_co_moments(partials: DataFrame) -> DataFrame:
    """Merge per-task co-moments, recentering them on each pair's pooled means."""
    group_keys = ("x", "y", "gaps_as_zero")
    row_count = col("rows")
    pair_window = Window.partitionBy(*group_keys)

    def pool_means(mean: Column) -> Column:
        min_mean = F.min(mean).over(pair_window)
        weighted_mean = F.sum(row_count * mean).over(pair_window) / F.sum(
            row_count
        ).over(pair_window)
        return when(min_mean == F.max(mean).over(pair_window), min_mean).otherwise(
            weighted_mean
        )

    scales = {
        f"scale_{axis}": F.max(f"scale_{axis}").over(pair_window) for axis in "xy"
    }
    factor_x, factor_y = (
        F.pow(2, col(name) - max_scale) for name, max_scale in scales.items()
    )
    factors = {"mean_x": factor_x, "mean_y": factor_y, "products": factor_x * factor_y}
    factors |= {"squares_x": factor_x * factor_x, "squares_y": factor_y * factor_y}
    partials = partials.withColumns(
        scales | {name: col(name) * factor for name, factor in factors.items()}
    )
    delta_x = col("mean_x") - col("joint_x")
    delta_y = col("mean_y") - col("joint_y")
    return (
        partials.withColumns(
            {"joint_x": pool_means(col("mean_x")), "joint_y": pool_means(col("mean_y"))}
        )
        .groupBy(*group_keys, *scales)
        .agg(
            F.sum(row_count).alias("rows"),
            F.max("joint_x").alias("mean_x"),
            F.max("joint_y").alias("mean_y"),
            F.sum(col("squares_x") + row_count * delta_x * delta_x).alias("squares_x"),
            F.sum(col("squares_y") + row_count * delta_y * delta_y).alias("squares_y"),
            F.sum(col("products") + row_count * delta_x * delta_y).alias("products"),
        )
    )
