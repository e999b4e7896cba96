"""Squared Euclidean distances between points represented as arrays of doubles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, lit, transform, zip_with

from tabulant.functions.columns import nested_literal, evaluate_once
from tabulant.functions.numbers import double_sql, sum_sql

POINT, DISTANCES = "point", "_distances"

# Above this many terms across all centers, the generated code is too large for the JVM to compile.
MAX_UNROLLED_TERMS = 60


def distance_to(center: Column) -> Column:
    """Return the squared distance from the ``point`` column to ``center``."""
    squared_diffs = zip_with(POINT, center, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def with_distances(points: DataFrame, centers: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``DISTANCES``, the squared distance from ``point`` to each of the fixed ``centers``.

    Short sums are unrolled, since Spark generates code for arithmetic but interprets array lambdas.
    Their coordinates are made non-nullable, which eliminates most of the generated code.
    """
    if sum(map(len, centers)) > MAX_UNROLLED_TERMS:
        distances = transform(
            nested_literal(centers, "array<array<double>>"), distance_to
        )
        return points.withColumn(DISTANCES, evaluate_once(distances))
    num_dims = len(centers[0]) if centers else 0
    coordinates = {
        f"_x{i}": expr(f"coalesce({POINT}[{i}], 0D)") for i in range(num_dims)
    }

    def build_distance_sql(center: Sequence[float]) -> str:
        diffs = [
            f"({name} - {double_sql(value)})"
            for name, value in zip(coordinates, center)
        ]
        return sum_sql([f"{diff} * {diff}" for diff in diffs])

    distances = expr(f"array({', '.join(map(build_distance_sql, centers))})").cast(
        "array<double>"
    )
    return (
        points.withColumns(coordinates)
        .withColumn(DISTANCES, evaluate_once(distances))
        .drop(*coordinates)
    )
