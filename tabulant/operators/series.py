"""Roll-ups of a value column by calendar day, month or year.

Rows with a missing or unparseable date form one period whose date parts are all null. Only finite
values are aggregated, so a single NaN doesn't propagate to its period's totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    row_number,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tabulant.functions.columns import column, require_columns
from tabulant.functions.dates import extract_date
from tabulant.functions.numbers import finite_or_null
from tabulant.operators.distinct import fingerprint, hll_sketch

# The date parts that identify a period at each granularity.
PERIOD_PARTS = {
    "daily": ("year", "month", "day"),
    "monthly": ("year", "month"),
    "yearly": ("year",),
}
DEFAULT_PERIOD = "monthly"

_TOTALS = ("total", "average", "count")
_EXTRACT = {"year": year, "month": month, "day": dayofmonth}


def parts_of(period: str) -> tuple[str, ...]:
    """Return the date parts for ``period``, raising ``ValueError`` if it is unknown."""
    if period not in PERIOD_PARTS:
        raise ValueError(f"Unknown period {period!r}; use {', '.join(PERIOD_PARTS)}")
    return PERIOD_PARTS[period]


def with_period(
    df: DataFrame, date_column: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Add the date part columns that identify each row's period."""
    require_columns(df, [date_column])
    parts = {part: _EXTRACT[part]("_day") for part in parts_of(period)}
    return (
        df.withColumn("_day", extract_date(df, date_column))
        .withColumns(parts)
        .drop("_day")
    )


def roll_up(
    df: DataFrame,
    date_column: str,
    value_column: str,
    period: str = DEFAULT_PERIOD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``total``, ``average`` and ``count`` per ``by`` group and period.

    All three are 0 for groups with no finite values. This runs in a single pass with partial
    aggregation and supports streaming DataFrames.
    """
    require_columns(df, [value_column, *by])
    values_df = df.withColumn(
        "_value", finite_or_null(column(value_column).try_cast("double"))
    )
    grouped = with_period(values_df, date_column, period).groupBy(
        *map(column, by), *parts_of(period)
    )
    return _aggregate_totals(grouped, F.sum("_value"), F.count("_value"))


def roll_up_all_periods(
    df: DataFrame, date_column: str, value_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return daily, monthly and yearly roll-ups in one DataFrame, labeled by ``period``.

    The input is scanned and aggregated by day once; months and years are derived from that result.
    """
    daily = roll_up(df, date_column, value_column, "daily", by)
    coarser_rollups = _aggregate_totals(
        _group_by_periods(daily, ("monthly", "yearly"), by),
        F.sum("total"),
        F.sum("count"),
    )
    labeled_daily = daily.select(
        *map(column, by), lit("daily").alias("period"), *daily.columns[len(by) :]
    )
    return labeled_daily.unionByName(coarser_rollups, allowMissingColumns=True)


def merge_series(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two ``roll_up`` results without rescanning the source rows."""
    keys = [column(name) for name in first.columns if name not in _TOTALS]
    return _aggregate_totals(
        first.unionByName(second).groupBy(*keys), F.sum("total"), F.sum("count")
    )


def sort_by_period(series: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Sort an ungrouped roll-up and add ``period_no`` and ``num_periods``; null dates sort first.

    The window uses a single partition, which is safe with at most 366 rows per year.
    """
    parts = parts_of(period)
    if set(series.columns) != {*parts, *_TOTALS}:
        raise ValueError(f"Expected a {period} roll-up without groups")
    window = Window.orderBy(*parts)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return series.select(
        row_number().over(window).alias("period_no"),
        "*",
        F.count("*").over(unbounded_window).cast("int").alias("num_periods"),
    )


def estimate_distinct_by_period(
    df: DataFrame,
    date_column: str,
    column_map: Mapping[str, str],
    periods: Sequence[str] = ("monthly", "yearly"),
) -> DataFrame:
    """Compute ``num_rows`` and approximate distinct counts per period.

    ``column_map`` maps each output column to the column it counts. Distinct counts are not
    additive, but HLL sketches can be merged, so coarser periods are derived from the finest one
    without another scan.
    """
    finest_period = max(periods, key=lambda period: len(parts_of(period)))
    sketches = (
        df.withColumns(
            {name: fingerprint(df, source) for name, source in column_map.items()}
        )
        .transform(with_period, date_column, finest_period)
        .groupBy(*parts_of(finest_period))
        .agg(
            F.count("*").alias("num_rows"),
            *(hll_sketch(name).alias(name) for name in column_map),
        )
    )
    return _group_by_periods(sketches, periods).agg(
        F.sum("num_rows").alias("num_rows"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in column_map),
    )


def _group_by_periods(
    df: DataFrame, periods: Sequence[str], by: Sequence[str] = ()
) -> GroupedData:
    """Explode finest-granularity rows across ``periods`` and group by each period's date parts."""
    parts = max(map(parts_of, periods), key=len)
    masked_parts = {
        part: when(
            col("period").isin([p for p in periods if part in parts_of(p)]), col(part)
        )
        for part in parts
    }
    return (
        df.withColumn("period", explode(lit(list(periods))))
        .withColumns(masked_parts)
        .groupBy(*map(column, by), "period", *parts)
    )


def _aggregate_totals(grouped: GroupedData, total: Column, count: Column) -> DataFrame:
    return grouped.agg(
        zeroifnull(total).alias("total"),
        zeroifnull(try_divide(total, count)).alias("average"),
        count.alias("count"),
    )
