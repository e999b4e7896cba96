"""DuckDB reference queries for feature preparation."""

from __future__ import annotations

from tabulant.queries.datasets import RIDE_MEASURES
from tabulant.queries.features import RIDE_CATEGORIES, SCALED_FEATURES
from tabulant.queries.fragments_sql import (
    all_finite,
    finite_cells,
    keyed_split_sql,
    value_counts,
)

STRING_INDEX = f"""
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS value_index,
       value, count
FROM {value_counts("rides", RIDE_CATEGORIES)} WHERE value IS NOT NULL
"""

FEATURE_VECTORS = f"""
WITH codes AS ({STRING_INDEX})
SELECT ride_id, fare,
       [distance_km, v.value_index, duration_min, p.value_index,
        passengers, w.value_index, tolls, z.value_index]::DOUBLE[] AS features
FROM rides
JOIN codes v ON v.column_name = 'vehicle_class' AND v.value = vehicle_class
JOIN codes p ON p.column_name = 'pay_method' AND p.value = pay_method
JOIN codes w ON w.column_name = 'weather' AND w.value = weather
JOIN codes z ON z.column_name = 'pickup_zone' AND z.value = pickup_zone
WHERE {all_finite(("distance_km", "duration_min", "passengers", "tolls"))}
"""


def scaled(column: str) -> str:
    """Return SQL dividing a column by its sample standard deviation over the selected rows.

    The expression evaluates to 0 if the standard deviation is zero or undefined.
    """
    return f"coalesce({column} / nullif(stddev_samp({column}) OVER (), 0), 0)"


STANDARDIZE_FEATURES = f"""
SELECT ride_id, {", ".join(f"{scaled(name)} AS {name}_scaled" for name in SCALED_FEATURES)}
FROM rides WHERE {all_finite(SCALED_FEATURES)}
"""

KEYED_SPLIT_BALANCE = f"""
SELECT split, column_name, count(*) AS num_rows, count(x) AS finite_count,
       avg(x) AS mean, stddev_samp(x) AS std
FROM {finite_cells("rides", RIDE_MEASURES, f"{keyed_split_sql('ride_id')} AS split")}
GROUP BY split, column_name
"""
