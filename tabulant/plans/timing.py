"""Benchmark caller-supplied jobs and log their timings for the scaling reports."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulant.functions.numbers import round_half_even
from tabulant.operators.scaling import TIME_DECIMALS
from tabulant.plans.outcome import Stopwatch
from tabulant.sources.results import utc_now
from tabulant.sources.tables import create_local_df
from tabulant.workspace import persisted

RUN_SCHEMA = """run_id bigint, test_id bigint, job_no int, job string, configuration string,
                num_cores int, memory string, load_time double, run_time double,
                result_rows bigint, error string, started_at timestamp_ntz"""


@dataclass(frozen=True)
class Job:
    """A named DataFrame transformation and its keyword arguments."""

    name: str
    function: Callable[..., DataFrame]
    parameters: Mapping = field(default_factory=dict)


class RunLog:
    """A Parquet table with one record per timed run."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self, test_id: int | None = None) -> DataFrame:
        """Return the logged runs, optionally filtered by ``test_id``."""
        runs = self._spark.read.schema(RUN_SCHEMA).parquet(self._path)
        return runs if test_id is None else runs.filter(col("test_id") == test_id)

    def time(
        self, load: Callable[[], DataFrame], job: Job, test_id: int, job_no: int = 1
    ) -> None:
        """Time ``load`` and then ``job`` on the session's cores, and append the run to the log.

        A scaling test runs the same ``test_id`` in applications of different sizes. A failed job is
        logged with its error and null timings, so it can't be mistaken for a fast run.
        """
        num_cores = self._spark.sparkContext.defaultParallelism
        record = {
            "run_id": new_id(),
            "test_id": test_id,
            "job_no": job_no,
            "job": job.name,
            "configuration": f"cpu{num_cores}",
            "num_cores": num_cores,
            "memory": self._spark.conf.get("spark.executor.memory", None),
            "started_at": utc_now(),
        }
        try:
            record |= time_run(load, job)
        except Exception as error:
            record["error"] = f"{type(error).__name__}: {error}"
        create_local_df(self._spark, [record], RUN_SCHEMA).write.mode("append").parquet(
            self._path
        )


def new_id() -> int:
    """Return a time-ordered ID for a run or test."""
    return time.time_ns()


def time_run(load: Callable[[], DataFrame], job: Job) -> dict:
    """Run ``job`` once and return its ``load_time``, ``run_time`` and ``result_rows``."""
    stopwatch = Stopwatch()
    # Cache to materialize every column within each timed step; count() alone would prune them.
    with persisted(load()) as input_df:
        input_df.count()
        load_time, stopwatch = stopwatch.seconds(), Stopwatch()
        with persisted(input_df.transform(job.function, **job.parameters)) as result_df:
            result_rows = result_df.count()
            return {
                "result_rows": result_rows,
                "load_time": load_time,
                "run_time": stopwatch.seconds(),
            }


def time_jobs(
    load: Callable[[], DataFrame], jobs: Sequence[Job], run_log: RunLog
) -> DataFrame:
    """Run ``jobs`` sequentially, continuing on failure, and return their logged results."""
    test_id = new_id()
    for job_no, job in enumerate(jobs, start=1):
        run_log.time(load, job, test_id, job_no)
    return run_log.read(test_id).select(
        "job_no",
        "job",
        col("error").isNull().alias("succeeded"),
        "result_rows",
        "load_time",
        "run_time",
        round_half_even(col("load_time") + col("run_time"), TIME_DECIMALS).alias(
            "total_time"
        ),
        "error",
    )
