"""Data profiling: missing values, moments, distinct counts, frequent values and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType

from tabulant.operators import catalogue, distinct, frequency, missing, overview
from tabulant.operators.correlation import correlate
from tabulant.operators.series import with_period
from tabulant.operators.summary import MOMENTS, describe, summarize
from tabulant.plans.statistics import report_statistics
from tabulant.queries.datasets import (
    BOARD_PROBES,
    RIDE_MEASURES,
    TRIP_FEATURES,
    results_store,
    read_homes,
)
from tabulant.sources.tables import read_table

LOADED_DATASETS = ("rides", "board_checks", "readings", "baskets")
WAREHOUSE_TABLES = ("customer", "orders", "lineitem", "part", "events")
BOARD_MEASURES = (*BOARD_PROBES, "life_years")
EXACT_DISTINCT_ROWS = 10_000
FLEET_MEASURES = (*TRIP_FEATURES, "temperature_c", "tip")


def statistics_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute and save a statistics report for all columns of the raw home listings.

    Returns one row per statistic: size, types, missing values, moments, correlations and distinct
    counts. Review it before modeling a dataset. For up to 10,000 listings, distinct counts are
    exact and include null; above that they are approximate and exclude null.
    """
    homes = read_homes(spark, data_dir).table()
    store = results_store(spark, folder)
    return report_statistics(homes, store, "homes", EXACT_DISTINCT_ROWS).table


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, column types and data size of each loaded dataset.

    Returns one row per dataset. Data size covers only the values and is meant for memory sizing.
    """
    tables = {name: read_table(spark, data_dir, name) for name in LOADED_DATASETS}
    return catalogue.analyze_tables(tables, overview.table_info)


def multi_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of all warehouse tables in a single catalogue.

    Returns one row per table and column, with null count, exact distinct count and numeric moments.
    """
    tables = {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    return catalogue.analyze_tables(tables, catalogue.profile_columns).drop("data_type")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs in every column of the rides table.

    Returns one row per column. They are counted separately because NaN usually indicates a failed
    calculation, while null indicates a missing value.
    """
    return missing.count_missing(read_table(spark, data_dir, "rides")).drop(
        "rank", "num_rows"
    )


def missing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the board check columns by descending null count.

    Returns one row per column with nulls. Models drop incomplete rows, so the top-ranked columns
    cause the most data loss.
    """
    return missing.rank_missing(read_table(spark, data_dir, "board_checks"))


def missing_values_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quick null check on a random sample of 1,000 rides.

    Returns one row per column. Sampling is uniform regardless of how the data is partitioned.
    """
    return missing.sample_missing(read_table(spark, data_dir, "rides"))


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of every numeric ride column.

    Returns one row per column. NaNs propagate to the max, mean and standard deviation, so they
    can't go unnoticed.
    """
    return describe(read_table(spark, data_dir, "rides"))


def unique_values_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for every ride column, including nested columns.

    Returns one row per column. A ``uniqueness_ratio`` near 1 suggests a key, and one near 0 a
    categorical column.
    """
    counts = distinct.count_distinct(read_table(spark, data_dir, "rides"))
    return counts.drop("num_rows", "null_count")


def unique_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for the ride columns with atomic types.

    Returns one row per column, usually accurate to within a few percent. Unlike the exact count,
    this does not shuffle the column values.
    """
    rides = read_table(spark, data_dir, "rides")
    atomic_cols = [
        field.name for field in rides.schema if isinstance(field.dataType, AtomicType)
    ]
    return distinct.estimate_distinct(rides, atomic_cols)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequent values of every string column in the rides table.

    Returns one row per column and rank. Nulls, empty strings and spelling variants are counted
    separately to expose dirty categorical data.
    """
    return frequency.top_values(read_table(spark, data_dir, "rides"))


def top_values_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fleet's ten most frequent pickup zones and promo codes, with their shares.

    Returns one row per fleet, column and rank. Shares make fleets of different sizes comparable.
    """
    rides = read_table(spark, data_dir, "rides")
    return frequency.top_value_shares(
        rides, ["pickup_zone", "promo_code"], by=["fleet_id"]
    )


def top_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten most frequent promo codes and pickup zones in bounded memory.

    Returns one row per column and rank, with errors of at most 0.1% of the column's value count.
    Most codes occur only once, so an exact count would mostly shuffle irrelevant values.
    """
    rides = read_table(spark, data_dir, "rides")
    return frequency.estimate_top_values(rides, ["promo_code", "pickup_zone"])


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both pairwise-complete and zero-filled correlations of the ride measures.

    Returns one row per pair. A difference between the two indicates informative missingness.
    """
    return correlate(
        read_table(spark, data_dir, "rides"), RIDE_MEASURES, also_nulls_as_zero=True
    )


def wide_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, NaN, infinite and distinct counts and moments for all 121 board measures.

    Returns one row per measure, to identify probes with missing, constant or out-of-range readings.
    """
    boards = read_table(spark, data_dir, "board_checks")
    return catalogue.profile_measures(boards, BOARD_MEASURES).select(
        "column_name",
        "null_count",
        "nan_count",
        "infinite_count",
        "finite_count",
        "unique_values",
        *MOMENTS,
    )


def wide_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise-complete correlations for all 7,260 pairs of board measures.

    Returns one row per pair, to identify probes that are redundant or correlate with board lifetime.
    """
    return correlate(read_table(spark, data_dir, "board_checks"), BOARD_MEASURES)


def profile_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ride measures by fleet, including their correlation with the fare.

    Returns one row per fleet and measure, so the largest fleet doesn't mask differences in the rest.
    """
    rides = read_table(spark, data_dir, "rides")
    profile = summarize(rides, FLEET_MEASURES, by=["fleet_id"], correlate_with="fare")
    return profile.select(
        "fleet_id", "column_name", "num_rows", "missing_count", *MOMENTS, "correlation"
    ).withColumnRenamed("correlation", "fare_correlation")


def monthly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly missing count, min, max, mean and standard deviation of each ride measure.

    Returns one row per month and measure, to detect data drift or a source that stopped reporting.
    """
    rides = with_period(read_table(spark, data_dir, "rides"), "started_at", "monthly")
    return summarize(rides, RIDE_MEASURES, by=["year", "month"]).select(
        "year", "month", "column_name", "num_rows", "missing_count", *MOMENTS
    )
