"""Baseline and best run per scaling test, tolerating late, duplicate and out-of-order runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tabulant.operators.scaling import execution_time
from tabulant.streaming.sinks import accumulate_batches, use_rocksdb_state_store


def keep_scaling_summary(log: DataFrame, folder: str) -> DataFrame:
    """Add new runs to the ``tests`` table and return the current summary of each test.

    Duplicates can arrive arbitrarily far apart, so every run ID stays in the RocksDB state store.
    """
    seconds = execution_time().alias("seconds")
    runs = log.select("run_id", "test_id", "configuration", "num_cores", seconds)
    with use_rocksdb_state_store(log.sparkSession):
        summaries = accumulate_batches(
            _to_test_summaries(runs.dropDuplicates(["run_id"])),
            folder,
            "tests",
            _merge_summaries,
        )
    return summaries.drop("baseline", "best")


def _to_test_summaries(runs: DataFrame) -> DataFrame:
    """Convert each run to a partial summary. ``_merge_summaries`` keeps the minimum structs."""
    is_valid = col("seconds").isNotNull()
    return runs.select(
        "test_id",
        lit(1).alias("configurations_tested"),
        is_valid.cast("int").alias("valid_results"),
        when(is_valid, struct("num_cores", "run_id", "seconds")).alias("baseline"),
        when(is_valid, struct("seconds", "num_cores", "run_id", "configuration")).alias(
            "best"
        ),
    )


def _merge_summaries(parts: DataFrame) -> DataFrame:
    merged_df = parts.groupBy("test_id").agg(
        F.sum("configurations_tested").alias("configurations_tested"),
        F.sum("valid_results").alias("valid_results"),
        F.min("baseline").alias("baseline"),
        F.min("best").alias("best"),
    )
    return merged_df.withColumns(
        {
            "baseline_time": col("baseline.seconds"),
            "best_time": col("best.seconds"),
            "best_config": col("best.configuration"),
            "best_speedup": col("baseline.seconds") / col("best.seconds"),
        }
    )
