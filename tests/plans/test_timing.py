"""Tests for benchmarking user-defined jobs."""

import time

import pytest
from pyspark.sql.functions import col, raise_error, udf

from tabulant.plans.timing import Job, RunLog, time_run, time_jobs


def test_task_failure_is_logged_and_next_job_runs(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path / "log"))
    jobs = [
        Job("broken", lambda df: df.select(raise_error("no luck").cast("int"))),
        Job("small", lambda df, below: df.filter(col("id") < below), {"below": 3}),
    ]
    failed, succeeded = sorted(
        time_jobs(lambda: spark.range(10, numPartitions=1), jobs, run_log).collect()
    )
    assert failed[:-1] == (1, "broken", False, None, None, None, None)
    assert "no luck" in failed.error
    assert (*succeeded[:4], succeeded.error) == (2, "small", True, 3, None)
    assert succeeded.total_time == pytest.approx(
        succeeded.load_time + succeeded.run_time
    )
    assert time_jobs(lambda: spark.range(1), jobs[1:], run_log).count() == 1
    assert run_log.read().count() == 3


def test_slow_load_is_attributed_to_load_time(spark):
    def load():
        return spark.range(1, numPartitions=1).select(
            udf(lambda _: time.sleep(3))("id")
        )

    timings = time_run(load, Job("nothing", lambda df: df))
    assert timings["load_time"] > 3 > timings["run_time"]
