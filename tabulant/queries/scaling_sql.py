"""DuckDB SQL equivalents of the scaling queries."""

from __future__ import annotations

from tabulant.queries.fragments_sql import round_half_even


def _runs_cte(seconds_expr: str) -> str:
    """Build the ``runs`` CTE: deduplicated runs with metrics and the previous run's speedup."""
    return f"""
    WITH logged AS (SELECT DISTINCT *, {seconds_expr} AS seconds FROM run_log),
    timed AS (
        SELECT *, CASE WHEN error IS NULL AND num_cores IS NOT NULL AND isfinite(seconds)
                            AND seconds > 0 THEN seconds END AS execution_time
        FROM logged
    ),
    compared AS (
        SELECT *, row_number() OVER test AS place, first(execution_time) OVER test AS baseline_time
        FROM timed
        WINDOW test AS (PARTITION BY test_id ORDER BY execution_time IS NULL, num_cores, run_id)
    ),
    rated AS (
        SELECT *, baseline_time / execution_time AS ratio, {round_half_even("ratio", 3)} AS speedup,
               CASE WHEN num_cores > 0 THEN {round_half_even("100 * ratio / num_cores", 2)}
                    ELSE 0 * ratio END AS efficiency
        FROM compared
    ),
    runs AS (
        SELECT *, lag(speedup) OVER (PARTITION BY test_id ORDER BY place) AS previous FROM rated
    )"""


RUNS = _runs_cte(round_half_even("coalesce(load_time, 0) + run_time", 3))

SCALING_METRICS = f"""
{RUNS}
SELECT run_id, test_id, configuration, num_cores, execution_time, baseline_time, speedup, efficiency
FROM runs WHERE execution_time IS NOT NULL
"""

SCALING_REPORT = f"""
{RUNS}
SELECT test_id, count(*) AS configurations_tested, count(ratio) AS valid_results,
       max(baseline_time) AS baseline_time, max(speedup) AS best_speedup,
       first(configuration ORDER BY speedup DESC, place) FILTER (ratio IS NOT NULL)
           AS best_speedup_config,
       max(efficiency) AS best_efficiency,
       first(configuration ORDER BY efficiency DESC, place) FILTER (ratio IS NOT NULL)
           AS best_efficiency_config,
       {round_half_even("avg(speedup)", 3)} AS average_speedup,
       CASE WHEN count(ratio) < 2 THEN 'insufficient'
            WHEN bool_or(speedup < previous) THEN 'poor'
            WHEN arg_max(speedup, place) > 2.5 THEN 'excellent'
            WHEN arg_max(speedup, place) > 1.5 THEN 'good'
            ELSE 'moderate' END AS assessment
FROM runs GROUP BY test_id
"""

SCALING_OVERVIEW = f"""
{_runs_cte("run_time")}
SELECT test_id, count(*) AS valid_results, avg(speedup) AS average_speedup,
       max(efficiency) AS peak_efficiency, arg_max(speedup, place) AS final_speedup,
       CASE WHEN final_speedup > 6 THEN 'excellent' WHEN final_speedup > 4 THEN 'good'
            ELSE 'moderate' END AS assessment
FROM runs WHERE execution_time IS NOT NULL GROUP BY test_id
"""

SCALING_HISTORY = f"""
{RUNS}
SELECT job, configuration, year(started_at)::INT AS year, month(started_at)::INT AS month,
       count(*) AS tested, count(ratio) AS valid_results, count(error) AS failed,
       avg(execution_time) AS mean_time, avg(ratio) AS mean_speedup, max(ratio) AS best_speedup
FROM runs GROUP BY ALL
"""
