"""Full column profiles for a single table or a catalogue of tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tabulant.functions.numbers import finite_or_null
from tabulant.operators.cells import (
    POSITION,
    VALUE,
    aggregate_per_column,
    merge_column_stats,
    unpivot_to_cells,
)
from tabulant.operators.distinct import count_distinct
from tabulant.operators.overview import column_types
from tabulant.operators.summary import MOMENTS, summarize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, null count, exact distinct count and moments.

    Moments use finite values only and are computed in a separate scan. Tracking them per distinct
    value would add shuffle overhead several times the cost of a second scan.
    """
    distinct_counts = count_distinct(df).select(
        "column_name", "num_rows", "null_count", "unique_values"
    )
    summary = summarize(df).select("column_name", *MOMENTS)
    return merge_column_stats(column_types(df), distinct_counts, summary)


def profile_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize numeric columns, adding ``unique_values``, the exact distinct finite count."""
    values = unpivot_to_cells(df, columns, "double").select(
        POSITION, finite_or_null(col(VALUE)).alias(VALUE)
    )
    distinct_counts = aggregate_per_column(
        values.distinct(), columns, {"unique_values": count(VALUE)}
    )
    return merge_column_stats(summarize(df, columns), distinct_counts).fillna(
        0, "unique_values"
    )


def analyze_tables(
    tables: Mapping[str, DataFrame], analysis: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union each table's ``analysis`` result, tagged with ``table_name``. Scans run in parallel."""
    results = (
        analysis(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, results)
