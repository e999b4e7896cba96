"""Build and save reports from a log of scaling tests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabulant.operators.scaling import (
    STANDARD,
    STRICT,
    Thresholds,
    compute_run_metrics,
    summarize_tests,
    report_tests,
    filter_valid_runs,
)
from tabulant.plans.outcome import JobResult
from tabulant.sources.results import ResultStore
from tabulant.workspace import materialize


def report_scaling(
    log: DataFrame, store: ResultStore, thresholds: Thresholds = STANDARD
) -> JobResult:
    """Report on every test by load plus run time, also saving the raw runs and their metrics."""
    runs_df = compute_run_metrics(log)
    tests_df = materialize(report_tests(runs_df, thresholds))
    summary = {"timed": "load and run", "thresholds": thresholds._asdict()}
    result_name = store.save_tables(
        "scaling_report", summary, {"tests": tests_df, "runs": runs_df}
    )
    return JobResult(tests_df, summary, result_name)


def summarize_scaling(
    log: DataFrame, store: ResultStore, thresholds: Thresholds = STRICT
) -> JobResult:
    """Evaluate every test by run time alone, and save the metrics of its valid runs."""
    valid_runs_df = filter_valid_runs(compute_run_metrics(log, include_load=False))
    summary = {"timed": "run", "thresholds": thresholds._asdict()}
    result_name = store.save_tables(
        "scaling_overview", summary, {"runs": valid_runs_df}
    )
    return JobResult(summarize_tests(valid_runs_df, thresholds), summary, result_name)
