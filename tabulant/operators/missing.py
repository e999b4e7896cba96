"""Missing value counts per column. Only nulls count as missing; NaNs are reported separately."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, rand, sort_array, struct, zip_with
from pyspark.sql.types import DoubleType, FloatType

from tabulant.functions.columns import nested_literal, quoted
from tabulant.functions.numbers import rounded_ratio

SAMPLE_ROWS = 1_000


def count_missing(df: DataFrame) -> DataFrame:
    """Compute ``null_count``, ``null_percentage``, ``nan_count`` and ``rank`` for each column.

    Uses a single scan. ``nan_count`` is null for non-floating-point types. ``rank`` orders columns
    by descending null count, with ties broken by name.
    """

    def build_counts_sql(position: int, name: str, data_type) -> str:
        is_float = isinstance(data_type, (FloatType, DoubleType))
        nan_count = f"count_if(isnan({name}))" if is_float else "bigint(NULL)"
        return f"struct(count({name}) AS filled, {position} AS position, {nan_count} AS nan_count)"

    counts_sql = ", ".join(
        build_counts_sql(position, quoted(field.name), field.dataType)
        for position, field in enumerate(df.schema, start=1)
    )
    totals_df = df.selectExpr(
        "count(*) AS num_rows", f"array({counts_sql}) AS counters"
    )
    column_stats = zip_with(
        "counters",
        nested_literal(df.columns, "array<string>"),
        lambda counts, name: struct(
            counts.filled.alias("filled"),
            name.alias("column_name"),
            counts.position.alias("position"),
            counts.nan_count.alias("nan_count"),
        ),
    )
    null_count = col("num_rows") - col("col.filled")
    return totals_df.select("num_rows", posexplode(sort_array(column_stats))).select(
        "col.column_name",
        "col.position",
        (col("pos") + 1).alias("rank"),
        "num_rows",
        null_count.alias("null_count"),
        rounded_ratio(null_count * 100, col("num_rows"), 2).alias("null_percentage"),
        "col.nan_count",
    )


def rank_missing(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, ranked by descending null count."""
    missing_df = count_missing(df).filter(col("null_count") > 0)
    return missing_df.select("column_name", "rank", "null_count", "null_percentage")


def sample_missing(df: DataFrame, size: int = SAMPLE_ROWS, seed: int = 42) -> DataFrame:
    """Count nulls per column in a uniform random sample of ``size`` rows."""
    return count_missing(sample_rows(df, size, seed)).select(
        "column_name",
        col("num_rows").alias("sample_rows"),
        "null_count",
        "null_percentage",
    )


def sample_rows(df: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Assigns each row a random value and keeps the smallest. Rows are prefiltered during the scan,
    so only about ``size`` rows reach the final task regardless of the partition count. The
    oversampling margin keeps the probability of returning too few rows below 1e-20.
    """
    cutoff = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    candidates_df = df.withColumn("_draw", rand(seed)).filter(col("_draw") < cutoff)
    return candidates_df.orderBy("_draw").limit(size).drop("_draw")
