"""DuckDB SQL equivalents of the regression queries that have a closed-form solution."""

from __future__ import annotations

from tabulant.queries.fragments_sql import all_finite

REGRESSION_METRICS = f"""
SELECT CASE WHEN grouping(vehicle_class) = 1 THEN 'all' ELSE 'class' END AS scope, vehicle_class,
       count(*) AS samples, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       1 - avg(miss * miss) / nullif(var_pop(duration_min), 0) AS r2
FROM (SELECT *, quoted_min - duration_min AS miss FROM rides)
WHERE {all_finite(("quoted_min", "duration_min"))}
GROUP BY ROLLUP (vehicle_class)
"""

REGRESSION_PER_FLEET = f"""
WITH trips AS (
    SELECT fleet_id, distance_km AS a, duration_min AS b, fare AS y FROM rides
    WHERE fleet_id IS NOT NULL AND {all_finite(("distance_km", "duration_min", "fare"))}
),
fleets AS (
    SELECT fleet_id,
           CASE WHEN min(a) < max(a) AND min(b) < max(b) AND abs(corr(a, b)) <= 0.9999
                THEN var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2 END AS determinant,
           (var_pop(b) * covar_pop(a, y) - covar_pop(a, b) * covar_pop(b, y))
               / determinant AS per_a,
           (var_pop(a) * covar_pop(b, y) - covar_pop(a, b) * covar_pop(a, y))
               / determinant AS per_b,
           avg(y) - per_a * avg(a) - per_b * avg(b) AS intercept
    FROM trips GROUP BY fleet_id HAVING count(*) >= 10
)
SELECT fleet_id, count(*) AS samples, intercept,
       per_a AS distance_coefficient, per_b AS duration_coefficient,
       sqrt(avg((y - intercept - per_a * a - per_b * b) ** 2)) AS rmse,
       1 - rmse ** 2 / nullif(var_pop(y), 0) AS r2
FROM trips JOIN fleets USING (fleet_id) GROUP BY fleet_id, intercept, per_a, per_b
"""
