"""The job result type, and helpers for timing jobs and saving their results."""

from __future__ import annotations

import time
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabulant.sources.results import ResultStore


class JobResult(NamedTuple):
    """A job's output ``table``, its saved ``summary``, and the ``name`` it was saved under."""

    table: DataFrame
    summary: Mapping
    name: str


class Stopwatch:
    """Measures wall-clock time elapsed since construction."""

    def __init__(self):
        self._start = time.perf_counter()

    def seconds(self) -> float:
        """Return the elapsed seconds, rounded to the millisecond."""
        return round(time.perf_counter() - self._start, 3)


def save_job_result(
    store: ResultStore,
    base_name: str,
    result_df: DataFrame,
    summary: Mapping,
    stopwatch: Stopwatch,
) -> JobResult:
    """Save a job's summary together with its elapsed time."""
    timed_summary = {**summary, "elapsed_seconds": stopwatch.seconds()}
    return JobResult(result_df, timed_summary, store.save(base_name, timed_summary))
