"""Statistics report computed over all rows and columns of a dataset."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, hll_sketch_estimate

from tabulant.functions.columns import numeric_columns, quoted, type_name
from tabulant.functions.numbers import rounded_ratio
from tabulant.operators.cells import POSITION, aggregate_per_column
from tabulant.operators.correlation import correlate_zero_filled
from tabulant.operators.distinct import (
    RATIO_DECIMALS,
    count_distinct,
    fingerprint,
    hll_sketch,
)
from tabulant.operators.storage import REPORT_SUFFIX
from tabulant.operators.summary import MOMENTS, moments
from tabulant.operators.validation import require_shape
from tabulant.plans.outcome import JobResult, Stopwatch, save_job_result
from tabulant.sources.results import ResultStore
from tabulant.sources.tables import create_local_df

_ROWS, _UNIQUE = "rows", "unique"
_METRICS = {
    _ROWS: ("num_rows",),
    "missing": ("null_count", "null_percentage"),
    "numeric": MOMENTS,
    "correlation": ("pearson",),
    _UNIQUE: ("unique_values", "uniqueness_ratio"),
}


class Statistic(NamedTuple):
    """A single report metric. ``number`` is None if the metric is undefined."""

    section: str
    subject: str
    metric: str
    number: float | None


def report_statistics(
    df: DataFrame, store: ResultStore, dataset_name: str, exact_rows: int = 0
) -> JobResult:
    """Compute and save size, types, missing values, moments, correlations and distinct counts.

    The table has one row per ``section``, ``subject`` and ``metric``. Distinct counts are stored in
    ``estimate`` and all other metrics in ``value``. By default, distinct counts are approximate and
    exclude nulls. If ``exact_rows`` is set, datasets with at most that many rows get exact counts
    that include null; ``is_approx`` in the saved report records which was used. Correlations treat
    nulls as 0. No column, even an empty or constant one, affects the statistics of another.
    """
    stopwatch = Stopwatch()
    stats, is_approx = compute_statistics(df, exact_rows)
    rows = [
        {
            **stat._asdict(),
            "estimate" if stat.section == _UNIQUE else "value": stat.number,
        }
        for stat in stats
    ]
    schema = (
        "section string, subject string, metric string, value double, estimate double"
    )
    report_df = create_local_df(df.sparkSession, rows, schema)
    summary = {**_nest_by_section(stats), "is_approx": is_approx}
    return save_job_result(
        store, dataset_name + REPORT_SUFFIX, report_df, summary, stopwatch
    )


def compute_statistics(
    df: DataFrame, exact_rows: int = 0
) -> tuple[list[Statistic], bool]:
    """Return all report statistics and whether the distinct counts are approximate."""
    stats = (
        [Statistic(*row) for row in compute_column_stats(df).collect()]
        if df.columns
        else []
    )
    num_rows = int(next((stat.number for stat in stats if stat.section == _ROWS), 0))
    num_columns = len(df.columns)
    is_approx = num_rows > exact_rows
    require_shape(num_rows, num_columns)
    replaced_sections = (_ROWS,) if is_approx else (_ROWS, _UNIQUE)
    column_stats = [stat for stat in stats if stat.section not in replaced_sections]
    if not is_approx:
        exact_df = count_distinct(df).withColumn(
            "unique_values", F.col("unique_with_null")
        )
        column_stats += (
            Statistic(*row) for row in _unpivot_statistics(exact_df, _UNIQUE).collect()
        )
    size = {
        "num_rows": num_rows,
        "num_columns": num_columns,
        "total_cells": num_rows * num_columns,
    }
    type_counts = Counter(type_name(data_type) for _, data_type in df.dtypes)
    return [
        *(Statistic("size", "table", metric, value) for metric, value in size.items()),
        *(
            Statistic("types", name, "column_count", count)
            for name, count in type_counts.items()
        ),
        *column_stats,
    ], is_approx


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute the data-dependent statistics in two scans, without caching.

    One aggregation computes per-column null counts, moments and HLL sketches; the other computes
    the correlations.
    """
    names = df.columns
    numeric_cols = numeric_columns(df)
    hashes = (fingerprint(df, name).alias(f"hash_{i}") for i, name in enumerate(names))
    doubles = (
        expr(f"double({quoted(n) if n in numeric_cols else 'NULL'})") for n in names
    )
    wide_df = df.select(
        *hashes, *(col.alias(f"number_{i}") for i, col in enumerate(doubles))
    )
    stack_args = ", ".join(f"{i}, hash_{i}, number_{i}" for i in range(len(names)))
    long_df = wide_df.selectExpr(
        f"stack({len(names)}, {stack_args}) AS ({POSITION}, hash, number)"
    )
    row_count = F.count("*")
    null_count = F.count("*") - F.count("hash")
    approx_distinct = hll_sketch_estimate(hll_sketch("hash"))
    agg_exprs = {
        "num_rows": row_count,
        "null_count": null_count,
        "null_percentage": rounded_ratio(null_count * 100, row_count, 2),
        "unique_values": approx_distinct,
        "uniqueness_ratio": rounded_ratio(approx_distinct, row_count, RATIO_DECIMALS),
        **moments(F.col("number")),
    }
    stats_df = _unpivot_statistics(
        aggregate_per_column(long_df, names, agg_exprs),
        _ROWS,
        "missing",
        "numeric",
        _UNIQUE,
    )
    correlations_df = correlate_zero_filled(df, numeric_cols).select(
        concat_ws("_vs_", "column_x", "column_y").alias("column_name"),
        F.col("correlation").alias("pearson"),
    )
    is_applicable = (F.col("section") != "numeric") | F.col("column_name").isin(
        numeric_cols
    )
    return stats_df.filter(is_applicable).union(
        _unpivot_statistics(correlations_df, "correlation")
    )


def _unpivot_statistics(wide_df: DataFrame, *sections: str) -> DataFrame:
    entries = [
        f"'{name}', '{col}', double({col})"
        for name in sections
        for col in _METRICS[name]
    ]
    stack_expr = (
        f"stack({len(entries)}, {', '.join(entries)}) AS (section, metric, number)"
    )
    return wide_df.selectExpr("column_name", stack_expr).select(
        "section", "column_name", "metric", "number"
    )


def _nest_by_section(stats: Iterable[Statistic]) -> dict:
    sections = defaultdict(dict)
    for section, subject, metric, value in stats:
        sections[section].setdefault(subject, {})[metric] = value
    return dict(sections)
