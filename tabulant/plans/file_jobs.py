"""Load and validate user-supplied files, then run model jobs on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tabulant.operators.features import cast_mostly_numeric_columns
from tabulant.operators.validation import (
    REJECTION_CODES,
    InvalidDataset,
    require_valid_dataset,
)
from tabulant.plans.baskets import run_association_rules
from tabulant.plans.models import run_kmeans, run_linear_regression, run_random_forest
from tabulant.plans.outcome import JobResult
from tabulant.plans.series import run_time_series
from tabulant.sources.readers import UnreadableDatasetError, load_dataset
from tabulant.sources.results import ResultStore
from tabulant.sources.tables import create_local_df, write_table
from tabulant.workspace import new_folder

MODEL_JOBS = {
    "regression": run_linear_regression,
    "forest": run_random_forest,
    "clustering": run_kmeans,
    "rules": run_association_rules,
    "series": run_time_series,
}

_REPORT_SCHEMA = """job string, verdict string, reason string, rows_used bigint, result_rows bigint,
             score double"""


def run_model_job(df: DataFrame, store: ResultStore, job: str, **choices) -> JobResult:
    """Run one of ``MODEL_JOBS``. Selected string columns are categorical unless mostly numeric."""
    selected_cols = [choices.get("label"), *(choices.get("features") or ())]
    return MODEL_JOBS[job](
        cast_mostly_numeric_columns(df, selected_cols), store, **choices
    )


def run_on_files(
    spark: SparkSession, path: str, jobs: Mapping[str, Mapping], store: ResultStore
) -> DataFrame:
    """Run ``jobs``, a mapping of job name to column options, on the dataset at ``path``.

    Returns one row per job. A completed job has the ``verdict`` ``done``, its ``rows_used``, the
    number of features, clusters, rules or periods in ``result_rows``, and r2 or the silhouette as
    ``score``. A dataset that is ``unreadable``, ``empty`` or has ``too_few_rows`` or
    ``too_few_columns`` is rejected with a one-line ``reason`` before any column is resolved, and
    no result is saved for it.
    """
    if unknown_jobs := sorted(set(jobs) - set(MODEL_JOBS)):
        raise ValueError(
            f"Unknown jobs: {', '.join(unknown_jobs)}; use {', '.join(MODEL_JOBS)}"
        )
    try:
        valid_df = require_valid_dataset(load_dataset(spark, path))
    except (UnreadableDatasetError, InvalidDataset) as error:
        rejection = {
            "verdict": REJECTION_CODES.get(str(error), "unreadable"),
            "reason": str(error),
        }
        return create_local_df(
            spark, [{"job": job} | rejection for job in jobs], _REPORT_SCHEMA
        )
    staged_df = write_table(valid_df, new_folder(spark, "dataset"))
    rows = [
        (
            job,
            "done",
            None,
            *_extract_job_metrics(job, run_model_job(staged_df, store, job, **options)),
        )
        for job, options in jobs.items()
    ]
    return create_local_df(spark, rows, _REPORT_SCHEMA)


def _extract_job_metrics(job: str, result: JobResult) -> tuple[int, int, float | None]:
    summary = result.summary
    if job == "series":
        valid_periods_df = result.table.filter("year IS NOT NULL AND count > 0")
        return (
            *valid_periods_df.agg(zeroifnull(F.sum("count")), count("*")).first(),
            None,
        )
    if job == "rules":
        return summary["num_transactions"], summary["num_rules"], None
    if job == "clustering":
        return summary["total_samples"], len(summary["sizes"]), summary["silhouette"]
    rows_used = summary["training_samples"] + summary["test_samples"]
    return rows_used, len(summary["features"]), summary["metrics"]["r2"]
