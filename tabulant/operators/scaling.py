"""Speedup, efficiency and verdicts from a log of timed runs.

A run has ``run_id``, ``test_id``, ``job``, ``configuration``, ``num_cores``, ``load_time``,
``run_time``, ``error`` and ``started_at``. A test's valid runs are ordered by cores, then id; the
first is its baseline. Failed runs are counted but never void their test.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    expr,
    lag,
    max_by,
    min_by,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tabulant.functions.numbers import finite_or_null, round_half_even
from tabulant.operators.joins import salted_join
from tabulant.operators.series import with_period
from tabulant.workspace import materialize


class Thresholds(NamedTuple):
    """The speedups that a test's last run must exceed for each verdict."""

    excellent: float
    good: float


# For tests of up to 4 cores, and the stricter ones for tests of up to 8.
STANDARD = Thresholds(excellent=2.5, good=1.5)
STRICT = Thresholds(excellent=6.0, good=4.0)

TIME_DECIMALS = 3
SPEEDUP_DECIMALS = 3
EFFICIENCY_DECIMALS = 2


def execution_time(include_load: bool = True) -> Column:
    """A valid run's seconds; null for a run that failed, lacks cores or has no positive time."""
    seconds = col("run_time")
    if include_load:
        seconds = round_half_even(zeroifnull("load_time") + seconds, TIME_DECIMALS)
    succeeded = col("error").isNull() & col("num_cores").isNotNull()
    return when(succeeded & (seconds > 0), finite_or_null(seconds))


def compute_run_metrics(log: DataFrame, include_load: bool = True) -> DataFrame:
    """Every run once, with its ``execution_time`` and its test's ``baseline_time``.

    Valid runs get ``exact_speedup``, and the rounded ``speedup`` and ``efficiency`` (percent of
    ideal; 0 without positive cores). The log is read once, and stored without its repeated rows.
    """
    time = col("execution_time")
    cores = col("num_cores")
    ratio = col("exact_speedup")
    timed = materialize(
        log.distinct().withColumn("execution_time", execution_time(include_load))
    )
    # As one number, a run's place lets the baselines be found by hashing instead of sorting.
    place = expr(f"num_cores * {2**64} + run_id")
    baselines = timed.groupBy("test_id").agg(
        min_by(time, when(time.isNotNull(), place)).alias("baseline_time")
    )
    runs = salted_join(timed, baselines, "test_id", "left", col("run_id"))
    efficiency = when(
        cores > 0, round_half_even(100 * ratio / cores, EFFICIENCY_DECIMALS)
    )
    return runs.withColumn("exact_speedup", col("baseline_time") / time).withColumns(
        {
            "speedup": round_half_even(ratio, SPEEDUP_DECIMALS),
            "efficiency": efficiency.when(ratio.isNotNull(), 0.0),
        }
    )


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """The metrics of the valid ones among ``measure_runs``."""
    return runs.filter(col("execution_time").isNotNull()).select(
        "run_id",
        "test_id",
        "configuration",
        "num_cores",
        "execution_time",
        "baseline_time",
        "speedup",
        "efficiency",
    )


def report_tests(runs: DataFrame, thresholds: Thresholds = STANDARD) -> DataFrame:
    """Per test of ``measure_runs``: counts, baseline, best runs, average speedup and a verdict.

    The ``assessment`` is ``insufficient`` under two valid runs and ``poor`` if speedup ever falls
    from one run to the next; otherwise the last speedup decides. Ties go to the earlier run.

    Runs are first reduced to one row per rounded speedup, so a test of any length fits a task:
    speedup never falls exactly if every level's runs all come after those of the level below.
    """
    place = _run_sort_key("configuration")
    most_efficient = struct((-col("efficiency")).alias("loss"), place.alias("place"))
    levels = runs.groupBy("test_id", "baseline_time", "speedup").agg(
        count("*").alias("runs"),
        count("speedup").alias("valid"),
        F.min(place).alias("first"),
        F.max(place).alias("last"),
        F.min(when(col("speedup").isNotNull(), most_efficient)).alias("efficient"),
    )
    valid_last = when(col("speedup").isNotNull(), col("last"))
    level_below = lag(valid_last).over(Window.partitionBy("test_id").orderBy("speedup"))
    scale = 10**SPEEDUP_DECIMALS
    speedup_units = F.sum(rint(col("speedup") * scale) * col("valid"))
    assessment = (
        when(F.sum("valid") < 2, "insufficient")
        .when(bool_or("falls"), "poor")
        .otherwise(_classify_speedup(F.max("speedup"), thresholds))
    )
    return (
        levels.withColumn("falls", level_below > col("first"))
        .groupBy("test_id")
        .agg(
            F.sum("runs").alias("configurations_tested"),
            F.sum("valid").alias("valid_results"),
            F.max("baseline_time").alias("baseline_time"),
            F.max("speedup").alias("best_speedup"),
            max_by("first.configuration", "speedup").alias("best_speedup_config"),
            (-F.min("efficient").loss).alias("best_efficiency"),
            F.min("efficient").place.configuration.alias("best_efficiency_config"),
            (rint(try_divide(speedup_units, F.sum("valid"))) / scale).alias(
                "average_speedup"
            ),
            assessment.alias("assessment"),
        )
    )


def summarize_tests(runs: DataFrame, thresholds: Thresholds = STRICT) -> DataFrame:
    """Per test with valid runs: mean speedup, peak efficiency and a verdict on its last run."""
    final_speedup = max_by("speedup", _run_sort_key())
    return (
        filter_valid_runs(runs)
        .groupBy("test_id")
        .agg(
            count("*").alias("valid_results"),
            avg("speedup").alias("average_speedup"),
            F.max("efficiency").alias("peak_efficiency"),
            final_speedup.alias("final_speedup"),
            _classify_speedup(final_speedup, thresholds).alias("assessment"),
        )
    )


def monthly_history(runs: DataFrame) -> DataFrame:
    """Failures, time and unrounded speedup per job, configuration and month, across all tests."""
    return (
        with_period(runs, "started_at", "monthly")
        .groupBy("job", "configuration", "year", "month")
        .agg(
            count("*").alias("tested"),
            count("execution_time").alias("valid_results"),
            count("error").alias("failed"),
            avg("execution_time").alias("mean_time"),
            avg("exact_speedup").alias("mean_speedup"),
            F.max("exact_speedup").alias("best_speedup"),
        )
    )


def _run_sort_key(*carried: str) -> Column:
    """A run's place in its test's order, with further columns carried along."""
    return struct("num_cores", "run_id", *carried)


def _classify_speedup(speedup: Column, thresholds: Thresholds) -> Column:
    return (
        when(speedup > thresholds.excellent, "excellent")
        .when(speedup > thresholds.good, "good")
        .otherwise("moderate")
    )
