"""Storage queries: file inventory, profiling backlog and retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tabulant.functions.dates import timestamp_ntz_literal
from tabulant.functions.numbers import finite_or_null
from tabulant.operators import storage
from tabulant.plans.retention import write_removal_list
from tabulant.queries.datasets import results_store
from tabulant.sources.tables import read_table
from tabulant.workspace import new_folder

# Snapshot time of the storage listing, and run timestamps of the fleet totals job.
LISTED_AT = datetime(2025, 1, 1)
FLEET_TOTALS_RUNS = (datetime(2024, 1, 1), datetime(2026, 1, 1))


def upload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored uploads, newest first, with human-readable sizes and a size limit flag.

    Returns one row per file directly in the uploads folder. Use ``position`` for pagination.
    """
    return storage.list_uploads(read_table(spark, data_dir, "stored_files"))


def result_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List saved JSON results, newest first, with their base names.

    Returns one row per JSON file directly in the results folder. ``base_name`` is null for files
    not written by a job.
    """
    return storage.list_results(read_table(spark, data_dir, "stored_files"))


def uploads_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each upload to its latest statistics report and flag missing or stale reports.

    Returns one row per upload. Rows with ``needs_report`` set form the profiling backlog.
    """
    return storage.match_reports(read_table(spark, data_dir, "stored_files"))


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file counts, total bytes and expired bytes by folder and day.

    Use it to track storage growth and how much space a cleanup would reclaim.
    """
    return storage.usage_by_day(read_table(spark, data_dir, "stored_files"), LISTED_AT)


def retention_cleanup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the list of uploads and results older than seven days. Nothing is deleted.

    Returns one row per expired file, with its size and age at the time of the listing.
    """
    folder = folder or new_folder(spark, "removal-list")
    listing = read_table(spark, data_dir, "stored_files")
    return write_removal_list(listing, folder, LISTED_AT)


def result_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save each fleet totals run to the same results folder and read all runs back.

    Returns one row per run and fleet. Each run is a point-in-time snapshot of the rides received
    before its timestamp.
    """
    rides = read_table(spark, data_dir, "rides")
    store = results_store(spark, folder)
    totals_by_run = {
        run_ts: _fleet_totals(rides, run_ts) for run_ts in FLEET_TOTALS_RUNS
    }
    for run_ts, totals in totals_by_run.items():
        store.save_table("fleet_totals", totals, at=run_ts)
    return store.history(
        "fleet_totals", totals_by_run[FLEET_TOTALS_RUNS[0]].schema
    ).select(
        "run_ts", "fleet_id", "result_name", "num_rows", "fare_total", "last_started"
    )


def _fleet_totals(rides: DataFrame, run_ts: datetime) -> DataFrame:
    return (
        rides.filter(col("received_at") < timestamp_ntz_literal(run_ts))
        .groupBy("fleet_id")
        .agg(
            count("*").alias("num_rows"),
            zeroifnull(F.sum(finite_or_null(col("fare")))).alias("fare_total"),
            F.max("started_at").alias("last_started"),
        )
    )
