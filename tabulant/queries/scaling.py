"""Job scalability queries over the service's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulant.operators import scaling
from tabulant.plans.scaling import summarize_scaling, report_scaling
from tabulant.queries.datasets import results_store
from tabulant.sources.tables import read_table


def scaling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid run's time, speedup and efficiency against its test's baseline.

    Returns one row per run. The baseline is the test's valid run with the fewest cores.
    """
    return scaling.filter_valid_runs(
        scaling.compute_run_metrics(read_table(spark, data_dir, "run_log"))
    )


def scaling_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save a report of each test's baseline, best speedup, best efficiency and assessment.

    Returns one row per test, even if all its runs failed. Shows whether more cores justify the cost.
    """
    run_log = read_table(spark, data_dir, "run_log")
    return report_scaling(run_log, results_store(spark, folder)).table


def scaling_overview(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assess each test on model run time only, using the stricter thresholds.

    Returns one row per test with valid runs. Excluding load time isolates how the model scales.
    """
    run_log = read_table(spark, data_dir, "run_log")
    return summarize_scaling(run_log, results_store(spark, folder)).table


def scaling_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures, execution time and speedup by job, configuration and month.

    Use it to detect rising failure rates or scaling regressions.
    """
    return scaling.monthly_history(
        scaling.compute_run_metrics(read_table(spark, data_dir, "run_log"))
    )
