"""Unpivot a table to one row per cell, so one small aggregation profiles any number of columns.

Cells are partially aggregated map-side and are not shuffled themselves. A separate aggregate per
column and statistic would exceed the JVM's JIT compilation limit and run much slower.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from tabulant.functions.columns import column, nested_literal, quoted

POSITION, VALUE = "_position", "_value"
# Non-null only for source rows; count this column instead of * to exclude the sentinel row.
IS_SOURCE_ROW = "_real"


def with_sentinel_row(df: DataFrame) -> DataFrame:
    """Flag rows with ``IS_SOURCE_ROW`` and add an all-null row so empty tables still get totals."""
    sentinel_df = df.sparkSession.range(1, numPartitions=1).select()
    return df.withColumn(IS_SOURCE_ROW, lit(True)).unionByName(
        sentinel_df, allowMissingColumns=True
    )


def unpivot_to_cells(
    df: DataFrame, names: Sequence[str], data_type: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``id_columns``, ``POSITION`` in ``names`` and ``VALUE`` cast to ``data_type``."""
    values = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in names)
    return df.selectExpr(
        *map(quoted, id_columns),
        f"posexplode(CAST(array({values}) AS array<{data_type}>)) AS ({POSITION}, {VALUE})",
    )


def column_name(names: Sequence[str]) -> Column:
    """Look up the column name at index ``POSITION`` in ``names``."""
    return get(nested_literal(list(names), "array<string>"), col(POSITION)).alias(
        "column_name"
    )


def aggregate_per_column(
    cells: DataFrame,
    names: Sequence[str],
    aggregates: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate cells, grouping by the ``by`` columns and ``column_name``."""
    group_cols = [column(name) for name in by]
    return (
        cells.groupBy(*group_cols, POSITION)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(*group_cols, column_name(names), *aggregates)
    )


def merge_column_stats(*results: DataFrame) -> DataFrame:
    """Merge DataFrames of different per-column statistics into one row per ``column_name``."""
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), results
    )
    stats = (
        F.max(name).alias(name) for name in combined_df.columns if name != "column_name"
    )
    return combined_df.groupBy("column_name").agg(*stats)
