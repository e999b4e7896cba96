"""The most frequent values of text columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc, expr, lit, pmod

from tabulant.functions.columns import column, require_columns, text_columns
from tabulant.operators.cells import POSITION, VALUE, column_name, unpivot_to_cells
from tabulant.operators.ranking import top_per_group

TOP_VALUES = 10

# A frequent-items sketch with a capacity of (this factor / relative error) stays within that
# error bound, including for items it does not track.
_SKETCH_CAPACITY_FACTOR = 5.25


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each ``value``, including null, per ``by`` group and ``column_name``."""
    group_cols = [column(name) for name in by]
    counts = (
        unpivot_to_cells(df, columns, "string", by)
        .groupBy(*group_cols, POSITION, VALUE)
        .count()
    )
    return counts.select(
        *group_cols, column_name(columns), col(VALUE).alias("value"), "count"
    )


def top_values(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    top: int = TOP_VALUES,
) -> DataFrame:
    """Return the ``top`` values per column and ``by`` group, with ``rank`` and exact ``count``.

    ``columns`` defaults to all string columns. Null counts as a value. Ties are broken by code
    point order, with nulls last.
    """
    counts = count_values(df, _resolve_columns(df, columns), by)
    order = [desc("count"), asc_nulls_last("value")]
    ranked = top_per_group(counts, [*by, "column_name"], order, top)
    return ranked.select(*map(column, by), "column_name", "rank", "value", "count")


def top_value_shares(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], top: int = TOP_VALUES
) -> DataFrame:
    """Return ``top_values`` per group, with each value's ``share`` of the group's rows."""
    # Counting a constant column gives the group size, which avoids a second scan and a join.
    ranked = top_values(df.withColumn("_all", lit("")), [*columns, "_all"], by, top)
    group_size = F.max("count").over(Window.partitionBy(*map(column, by)))
    return ranked.withColumn("share", col("count") / group_size).filter(
        "column_name != '_all'"
    )


def estimate_top_values(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    top: int = TOP_VALUES,
    error: float = 0.001,
) -> DataFrame:
    """Estimate the ``top`` non-null values using fixed-size sketches, regardless of cardinality.

    Each ``estimate`` is within ``error`` times ``non_null_rows`` of the true count. Values are
    hashed into ``top`` buckets, whose sketches are merged in separate tasks. A sketch returns no
    items if there are no heavy hitters; each bucket's min and max values are then used as
    fallbacks, with a count of 1.
    """
    names = _resolve_columns(df, columns)
    capacity = max(top, math.ceil(_SKETCH_CAPACITY_FACTOR / error))
    cells = unpivot_to_cells(df, names, "string").filter(col(VALUE).isNotNull())
    buckets = cells.groupBy(POSITION, pmod(F.hash(VALUE), top)).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k({VALUE}, {top}, {capacity})").alias("frequent"),
        expr(f"array(min({VALUE}), max({VALUE}))").alias("spare"),
    )
    candidates = buckets.withColumn(
        "non_null_rows", F.sum("rows").over(Window.partitionBy(POSITION))
    ).selectExpr(
        POSITION,
        "non_null_rows",
        "inline(frequent || transform(spare, item -> named_struct('item', item, 'count', 1L)))",
    )
    estimates = candidates.groupBy(
        POSITION, "non_null_rows", col("item").alias("value")
    ).agg(F.max("count").alias("estimate"))
    ranked = top_per_group(estimates, [POSITION], [desc("estimate"), asc("value")], top)
    return ranked.select(
        column_name(names), "rank", "value", "estimate", "non_null_rows"
    )


def _resolve_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return text_columns(df) if columns is None else require_columns(df, columns)
