"""Expected final results of the streaming queries, as DuckDB SQL over the full tables."""

from __future__ import annotations

from tabulant.queries.baskets_sql import PURCHASES
from tabulant.queries.datasets import BOARD_PROBES
from tabulant.queries.fragments_sql import MISSING_AND_MOMENTS, TOTALS, finite_cells
from tabulant.queries.scaling_sql import RUNS
from tabulant.queries.series_sql import RIDE_DAYS, calendar_parts_sql

UPLOAD_GATE_COUNTS = r"""
SELECT uploaded_at::DATE AS uploaded_on,
       CASE WHEN NOT regexp_matches(lower(file_name), '\.(csv|json|txt|pdf|xlsx|xls)$')
                 THEN 'bad_extension'
            WHEN size_bytes > 524288000 THEN 'too_large' ELSE 'passed' END AS outcome,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
FROM uploads GROUP BY ALL
"""

DAILY_FARES = f"SELECT {calendar_parts_sql(3)}, {TOTALS} FROM {RIDE_DAYS} GROUP BY ALL"

BENCH_PROFILE = f"""
SELECT bench, column_name, {MISSING_AND_MOMENTS}
FROM {finite_cells("board_checks", BOARD_PROBES, "bench")} GROUP BY bench, column_name
"""

TOP_ITEMS_BY_SHOP = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY shop_id) AS n FROM ({PURCHASES})),
counts AS (
    SELECT shop_id, n, item, count(*) AS freq
    FROM (SELECT shop_id, n, unnest(items) AS item FROM sized) GROUP BY ALL
)
SELECT shop_id, (row_number() OVER (PARTITION BY shop_id ORDER BY freq DESC, item))::INT AS rank,
       item, freq, freq / n AS support
FROM counts QUALIFY rank <= 10
"""

SCALING_SUMMARY = f"""
{RUNS}
SELECT test_id, count(*) AS configurations_tested, count(ratio) AS valid_results,
       max(baseline_time) AS baseline_time, min(execution_time) AS best_time,
       first(configuration ORDER BY execution_time, place) FILTER (ratio IS NOT NULL)
           AS best_config,
       max(ratio) AS best_speedup
FROM runs GROUP BY test_id
"""
