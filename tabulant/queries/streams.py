"""Streaming queries over the service's tables, each run until all available data is processed.

Each query stores its tables and checkpoint in ``folder``. Rerunning with the same folder processes
only new data. Without a folder, the query starts from scratch in the shared workspace.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulant.functions.dates import timestamp_ntz_literal
from tabulant.operators.baskets import ITEMS, baskets_from_column
from tabulant.queries.datasets import BOARD_PROBES, LEDGER_SCHEMA, TRIP_FEATURES
from tabulant.sources.tables import read_table, stream_table
from tabulant.streaming.ingest import ingest_delimited_files, route_uploads
from tabulant.streaming.rollups import maintain_profile, maintain_series
from tabulant.streaming.scaling import keep_scaling_summary
from tabulant.streaming.scoring import score_and_track_errors
from tabulant.streaming.top_items import maintain_top_items
from tabulant.workspace import new_folder

# Rides received before this cutoff train the fare model; the rest are scored by it.
HISTORY_CUTOFF = datetime(2023, 1, 1)


def stream_upload_gate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Route incoming uploads by file extension and size, and maintain daily counts.

    Returns one row per day and outcome. Accepted and rejected uploads are appended to separate tables.
    """
    folder = folder or new_folder(spark, "upload-gate")
    return route_uploads(stream_table(spark, data_dir, "uploads"), folder)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest incoming ledger files and maintain monthly totals per account.

    Returns one row per account and month. Each file's entries are appended to a typed table
    exactly once.
    """
    folder = folder or new_folder(spark, "ledger-ingest")
    files = stream_table(spark, data_dir, "ledger_txt")
    return ingest_delimited_files(
        files, LEDGER_SCHEMA, folder, "booked_on", "amount", ["account"]
    )


def stream_daily_series(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain daily fare totals, including rides that arrive arbitrarily late.

    Returns one row per day, always matching a batch rollup of all rides received so far.
    """
    folder = folder or new_folder(spark, "daily-fares")
    rides = stream_table(spark, data_dir, "rides")
    return maintain_series(rides, folder, "started_at", "fare")


def stream_column_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a column profile for every probe on every test bench.

    Returns one row per bench and probe, so drift is visible while boards are still under test.
    """
    folder = folder or new_folder(spark, "bench-profile")
    boards = stream_table(spark, data_dir, "board_checks")
    return maintain_profile(boards, folder, BOARD_PROBES, by=["bench"])


def stream_top_items(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the ten most frequent items per shop.

    Returns one row per shop and rank, with exact counts over all purchases so far.
    """
    purchases = baskets_from_column(
        stream_table(spark, data_dir, "baskets"), "item_text"
    )
    folder = folder or new_folder(spark, "top-goods")
    return maintain_top_items(purchases.select("shop_id", ITEMS), folder, "shop_id")


def stream_scoring_errors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score incoming rides with a fare model trained on historical rides and track monthly error.

    Returns one row per arrival month. The model is static, so a rising error signals when to retrain.
    """
    folder = folder or new_folder(spark, "fare-scoring")
    is_historical = col("received_at") < timestamp_ntz_literal(HISTORY_CUTOFF)
    incoming_rides = stream_table(spark, data_dir, "rides").filter(~is_historical)
    error_metrics = score_and_track_errors(
        incoming_rides.select("ride_id", "received_at", *TRIP_FEATURES, "fare"),
        read_table(spark, data_dir, "rides").filter(is_historical),
        folder,
        TRIP_FEATURES,
        label="fare",
        date_column="received_at",
    )
    return error_metrics.drop("r2")


def stream_scaling_summary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each scaling test's baseline and best speedup.

    Returns one row per test. Runs are deduplicated, and a late-arriving run with fewer cores
    becomes the new baseline.
    """
    folder = folder or new_folder(spark, "scaling-summary")
    run_log = stream_table(spark, data_dir, "run_log")
    return keep_scaling_summary(run_log, folder)
