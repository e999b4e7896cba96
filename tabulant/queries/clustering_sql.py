"""DuckDB reference query for the silhouette scores of predefined groups."""

from __future__ import annotations

from tabulant.queries.datasets import TRIP_FEATURES
from tabulant.queries.features_sql import scaled
from tabulant.queries.fragments_sql import all_finite

SILHOUETTE_OF_GROUPS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, vehicle_class, {scaled("distance_km")} AS x,
           {scaled("duration_min")} AS y, {scaled("climb_m")} AS z
    FROM rides WHERE vehicle_class IS NOT NULL AND {all_finite(TRIP_FEATURES)}
),
classes AS (
    SELECT vehicle_class AS other, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz,
           sum(x * x + y * y + z * z) AS squares
    FROM points GROUP BY vehicle_class
),
sums AS (
    SELECT id, vehicle_class, other, n,
           n * (x * x + y * y + z * z) + squares - 2 * (x * sx + y * sy + z * sz) AS total
    FROM points, classes
),
scores AS (
    SELECT vehicle_class,
           max(total / nullif(n - 1, 0)) FILTER (other = vehicle_class) AS a,
           min(total / n) FILTER (other <> vehicle_class) AS b,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                ELSE (b - a) / greatest(a, b) END AS score
    FROM sums GROUP BY id, vehicle_class
)
SELECT vehicle_class, count(*) AS size, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY vehicle_class
"""
