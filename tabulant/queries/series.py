"""Time series rollups of meter readings, orders and rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulant.operators import series
from tabulant.plans.series import run_time_series
from tabulant.queries.datasets import results_store
from tabulant.sources.tables import read_table


def time_series_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate energy by month from manually entered dates and save the result.

    Returns one row per month in chronological order. Readings with unparseable dates are grouped
    into a leading null period, so the totals cover all readings.
    """
    readings = read_table(spark, data_dir, "readings")
    return run_time_series(
        readings, results_store(spark, folder), "read_on", "kwh"
    ).table


def series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy by day from manually entered dates, in chronological order.

    Returns one row per day with readings, preceded by one row for unparseable dates.
    """
    daily_totals = series.roll_up(
        read_table(spark, data_dir, "readings"), "read_on", "kwh", "daily"
    )
    return series.sort_by_period(daily_totals, "daily").drop("num_periods")


def series_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order value by year.

    Returns one row per year in chronological order, covering all orders regardless of status.
    """
    orders = read_table(spark, data_dir, "orders")
    yearly_totals = series.roll_up(orders, "o_orderdate", "o_totalprice", "yearly")
    return series.sort_by_period(yearly_totals, "yearly").drop("num_periods")


def series_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fleet's fares by day, month and year.

    Returns one row per fleet and period at each granularity. All three granularities come from a
    single scan, so their totals always reconcile.
    """
    rides = read_table(spark, data_dir, "rides")
    return series.roll_up_all_periods(rides, "started_at", "fare", by=["fleet_id"])


def series_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of rides, fleets and promo codes by month and year.

    Returns one row per period. A fleet active in several months counts once for the year.
    """
    columns_by_alias = {
        "unique_rides": "ride_id",
        "unique_fleets": "fleet_id",
        "unique_codes": "promo_code",
    }
    rides = read_table(spark, data_dir, "rides")
    return series.estimate_distinct_by_period(rides, "started_at", columns_by_alias)
