"""DuckDB SQL equivalents of the exact profiling queries."""

from __future__ import annotations

from tabulant.queries.datasets import RIDE_MEASURES
from tabulant.queries.fragments_sql import (
    MISSING_AND_MOMENTS,
    MOMENTS,
    finite,
    finite_cells,
    round_half_even,
    union_all_sql,
    value_counts,
)
from tabulant.queries.profiling import BOARD_MEASURES, FLEET_MEASURES

_RIDE_TEXT_COLUMNS = (
    "pickup_zone",
    "vehicle_class",
    "pay_method",
    "weather",
    "promo_code",
    "remark",
)
_FLOAT_COLUMNS = (
    "distance_km",
    "duration_min",
    "quoted_min",
    "surge",
    "temperature_c",
    "tip",
    "fare",
)
_RIDE_COLUMNS = (
    *("ride_id", "fleet_id", "started_at", "received_at", "billed_on"),
    *_RIDE_TEXT_COLUMNS,
    *RIDE_MEASURES,
    *("is_pooled", "extras", "device"),
)


def _pearson(x: str, y: str) -> str:
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({expr}) {pair_filter} < max({expr}) {pair_filter}" for expr in (x, y)
    )
    return f"CASE WHEN {has_variance} THEN {round_half_even(f'corr({x}, {y})', 4)} END"


def _correlation_pairs_sql(
    table: str, columns: tuple[str, ...], extra_select: str = ""
) -> str:
    return f"""
    WITH vectors AS (SELECT [{", ".join(map(finite, columns))}] AS v FROM {table}),
    firsts AS (SELECT v, unnest(range(1, {len(columns)})) AS i FROM vectors),
    cells AS (
        SELECT i, v[i] AS x, unnest(range(i + 1, {len(columns) + 1})) AS j, unnest(v[i + 1:]) AS y
        FROM firsts
    )
    SELECT {list(columns)}[i] AS column_x, {list(columns)}[j] AS column_y,
           count(x + y) AS pair_count, {_pearson("x", "y")} AS correlation {extra_select}
    FROM cells GROUP BY i, j
    """


MISSING_VALUES = union_all_sql(
    f"""SELECT '{name}' AS column_name, {position} AS position,
               count(*) - count({name}) AS null_count,
               {round_half_even("100 * null_count / greatest(count(*), 1)", 2)} AS null_percentage,
               {f"count(*) FILTER (isnan({name}))" if name in _FLOAT_COLUMNS else "NULL::BIGINT"}
                   AS nan_count
        FROM rides""" for position, name in enumerate(_RIDE_COLUMNS, start=1)
)

MISSING_RANKING = f"""
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM board_checks)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
size AS (SELECT count(*) AS num_rows FROM board_checks)
SELECT column_name, (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS rank,
       null_count, {round_half_even("100 * null_count / num_rows", 2)} AS null_percentage
FROM nulls, size WHERE null_count > 0
"""

NUMERIC_STATS = f"""
SELECT column_name, count(raw) AS count, min(raw) AS min, max(raw) AS max, avg(raw) AS mean,
       CASE WHEN count(raw) < 2 THEN NULL
            WHEN count(raw) > count(x) THEN 'nan'::DOUBLE
            ELSE stddev_samp(x) END AS std
FROM {finite_cells("rides", ("ride_id", "fleet_id", *RIDE_MEASURES))} GROUP BY column_name
"""

UNIQUE_VALUES_EXACT = union_all_sql(
    f"""SELECT '{name}' AS column_name, count(value) AS unique_values, count(*) AS unique_with_null,
               {round_half_even("count(*) / coalesce(sum(copies), 1)", 4)} AS uniqueness_ratio
        FROM (SELECT {name} AS value, count(*) AS copies FROM rides GROUP BY 1)"""
    for name in _RIDE_COLUMNS
)

VALUE_DISTRIBUTION = f"""
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value NULLS LAST))::INT
           AS rank,
       value, count
FROM {value_counts("rides", _RIDE_TEXT_COLUMNS)} QUALIFY rank <= 10
"""

TOP_VALUES_BY_FLEET = f"""
SELECT fleet_id, column_name,
       (row_number() OVER (fleet ORDER BY count DESC, value NULLS LAST))::INT AS rank,
       value, count, count / sum(count) OVER fleet AS share
FROM {value_counts("rides", ("pickup_zone", "promo_code"), "fleet_id")}
WINDOW fleet AS (PARTITION BY fleet_id, column_name) QUALIFY rank <= 10
"""

CORRELATION_PAIRS = _correlation_pairs_sql(
    "rides",
    RIDE_MEASURES,
    f", {_pearson('coalesce(x, 0)', 'coalesce(y, 0)')} AS correlation_nulls_as_zero",
)

WIDE_CORRELATION_MATRIX = _correlation_pairs_sql("board_checks", BOARD_MEASURES)

WIDE_TABLE_PROFILE = f"""
SELECT column_name, count(*) - count(raw) AS null_count, count(*) FILTER (isnan(raw)) AS nan_count,
       count(*) FILTER (isinf(raw)) AS infinite_count, count(x) AS finite_count,
       count(DISTINCT x) AS unique_values, {MOMENTS}
FROM {finite_cells("board_checks", BOARD_MEASURES)} GROUP BY column_name
"""

PROFILE_BY_FLEET = f"""
SELECT fleet_id, column_name, {MISSING_AND_MOMENTS}, {_pearson("x", "y")} AS fare_correlation
FROM {finite_cells("rides", FLEET_MEASURES, f"fleet_id, {finite('fare')} AS y")}
GROUP BY fleet_id, column_name
"""

_MONTH = "year(started_at)::INT AS year, month(started_at)::INT AS month"

MONTHLY_COLUMN_PROFILE = f"""
SELECT year, month, column_name, {MISSING_AND_MOMENTS}
FROM {finite_cells("rides", RIDE_MEASURES, _MONTH)} GROUP BY year, month, column_name
"""
