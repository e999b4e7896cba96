"""Distinct values per column, counted exactly or estimated with HyperLogLog sketches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    isnull,
    spark_partition_id,
    when,
)
from pyspark.sql.types import FloatType, IntegralType, StructField

from tabulant.functions.columns import column, quoted, require_columns
from tabulant.functions.numbers import rounded_ratio
from tabulant.operators.cells import (
    POSITION,
    IS_SOURCE_ROW,
    VALUE,
    column_name,
    aggregate_per_column,
    with_sentinel_row,
)

RATIO_DECIMALS = 4

# 2^12 registers give a 1.6% standard error and near-exact counts for a few hundred values.
_SKETCH_PRECISION = 12
# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def count_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute exact distinct counts of ``columns``, including nested ones, reading each once.

    ``unique_values`` ignores null; ``unique_with_null`` and ``uniqueness_ratio`` count it as a
    value. All NaNs count as one value and 0.0 equals -0.0. Columns of the same type are counted
    together in that type to keep grouping keys small. Map-side aggregation means each task
    shuffles a distinct value only once.
    """
    names = df.columns if columns is None else require_columns(df, columns)
    cells_by_type = defaultdict(list)
    for position, name in enumerate(names):
        data_type, value_expr = _comparable_type_and_expr(df.schema[name])
        cells_by_type[data_type].append(f"{position}, {value_expr}")
    value_counts = reduce(
        DataFrame.union, (_count_values(df, cells) for cells in cells_by_type.values())
    )
    aggregates = {
        "num_rows": F.sum("count"),
        "null_count": F.sum(when(col("is_null"), col("count"))),
        "unique_values": count_if(~col("is_null")),
        "unique_with_null": count_if(col("count") > 0),
    }
    ratio = rounded_ratio(col("unique_with_null"), col("num_rows"), RATIO_DECIMALS)
    return aggregate_per_column(value_counts, names, aggregates).withColumn(
        "uniqueness_ratio", ratio
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Estimate non-null ``unique_values`` and ``uniqueness_ratio``, shuffling only sketches."""
    names = df.columns if columns is None else require_columns(df, columns)
    hashed = df.select(
        *(fingerprint(df, name).alias(f"c{i}") for i, name in enumerate(names))
    )
    sketches = hashed.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("num_rows"), *(hll_sketch(c).alias(c) for c in hashed.columns)
    )
    estimates = ", ".join(
        f"hll_sketch_estimate(hll_union_agg({c}))" for c in hashed.columns
    )
    ratio = rounded_ratio(col("unique_values"), col("num_rows"), RATIO_DECIMALS)
    return (
        sketches.selectExpr(
            "zeroifnull(sum(num_rows)) AS num_rows", f"array({estimates}) AS found"
        )
        .selectExpr("num_rows", f"posexplode(found) AS ({POSITION}, unique_values)")
        .select(
            column_name(names),
            "num_rows",
            "unique_values",
            ratio.alias("uniqueness_ratio"),
        )
    )


def fingerprint(df: DataFrame, name: str) -> Column:
    """Return a 64-bit hash of column ``name`` for any data type, preserving nulls.

    Nested values are hashed as JSON, since Spark's hash rejects maps and skips nulls in arrays.
    """
    is_nested = df.schema[name].dataType.typeName() in (
        "array",
        "map",
        "struct",
        "variant",
    )
    value_expr = f"to_json({quoted(name)})" if is_nested else quoted(name)
    return expr(f"CASE WHEN {quoted(name)} IS NOT NULL THEN xxhash64({value_expr}) END")


def hll_sketch(fingerprint_col: str) -> Column:
    """Aggregate a column of precomputed ``fingerprint`` hashes into a HyperLogLog sketch.

    Spark evaluates the sketch's argument without codegen, so pre-hashing nearly halves the runtime.
    """
    return hll_sketch_agg(column(fingerprint_col), _SKETCH_PRECISION)


def _count_values(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Count rows per distinct value of ``cells``, given as SQL ``position, value`` pairs."""
    stack_expr = f"stack({len(cells)}, {', '.join(cells)}) AS ({POSITION}, {VALUE})"
    grouped = (
        with_sentinel_row(df)
        .selectExpr(IS_SOURCE_ROW, stack_expr)
        .groupBy(POSITION, VALUE)
    )
    return grouped.agg(
        isnull(VALUE).alias("is_null"), count(IS_SOURCE_ROW).alias("count")
    ).drop(VALUE)


def _comparable_type_and_expr(field: StructField) -> tuple[str, str]:
    """Return the type used to group a column and the SQL expression that converts it."""
    for source_type, widened_type in ((IntegralType, "bigint"), (FloatType, "double")):
        if isinstance(field.dataType, source_type):
            return widened_type, f"CAST({quoted(field.name)} AS {widened_type})"
    # Spark can't group by a type that contains a variant at any nesting level.
    if '"variant"' in field.dataType.json():
        return "string", f"to_json({quoted(field.name)})"
    return field.dataType.simpleString(), quoted(field.name)
