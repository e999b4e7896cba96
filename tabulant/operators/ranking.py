"""Row numbering and ranking without shuffling a table or large group to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tabulant.functions.columns import column, nested_literal
from tabulant.workspace import materialize

RANGE = "_range"

# monotonically_increasing_id() puts the row index in the lower 33 bits and the partition ID above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``. ``order_by`` must not produce ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only partition
    sizes are collected to the driver, to compute each partition's offset.
    """
    sorted_df = range_partition_and_sort(df, order_by)
    return number_rows_from_ranges(
        sorted_df, dict(sorted_df.groupBy(RANGE).count().collect()), output_col
    )


def range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition, sort and materialize ``df``, adding the partition ID as ``RANGE``."""
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", monotonically_increasing_id())
    )
    return sorted_df.withColumn(RANGE, shiftright("_id", _ROW_BITS).cast("int"))


def number_rows_from_ranges(
    sorted_df: DataFrame, sizes: Mapping[int, int], output_col: str
) -> DataFrame:
    """Number the rows from ``range_partition_and_sort`` using precomputed partition ``sizes``."""
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1
    )
    offset = nested_literal(list(offsets), "array<bigint>")[col(RANGE)]
    return sorted_df.withColumn(output_col, offset + col("_id") % 2**_ROW_BITS).drop(
        "_id", RANGE
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group according to ``order_by``, with a 1-based ``rank``.

    Spark applies the limit within each partition before the shuffle, so a skewed group does not
    overload a single task.
    """
    rank = row_number().over(
        Window.partitionBy(*map(column, group_cols)).orderBy(*order_by)
    )
    return df.withColumn("rank", rank).filter(col("rank") <= n)
