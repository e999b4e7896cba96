"""DuckDB SQL equivalents of the storage queries."""

from __future__ import annotations

from tabulant.queries.fragments_sql import finite

_FILES = """files AS (
    SELECT *, split_part(file_path, '/', 2) AS folder, split_part(file_path, '/', 3) AS file_name
    FROM stored_files
    WHERE is_file AND regexp_full_match(file_path, 'data/(uploads|results)/[^/]+')
)"""
_POSITION = "row_number() OVER (ORDER BY modified_at DESC, entry_id) AS position"
_EXPIRED_PREDICATE = "modified_at < TIMESTAMP '2024-12-25'"


def _format_size_sql(size_expr: str) -> str:
    when_clauses = " ".join(
        f"WHEN {size_expr} < {1024 ** (power + 1)} THEN printf('%.2f {unit}', {size_expr} / {1024**power})"
        for power, unit in enumerate(("B", "KB", "MB", "GB"))
    )
    return f"CASE {when_clauses} ELSE printf('%.2f TB', {size_expr} / {1024**4}) END"


UPLOAD_INVENTORY = f"""
WITH {_FILES}
SELECT entry_id, {_POSITION}, file_name, file_path, size_bytes,
       {_format_size_sql("size_bytes")} AS size_text, size_bytes <= 524288000 AS within_size, modified_at
FROM files WHERE folder = 'uploads'
"""

RESULT_INVENTORY = rf"""
WITH {_FILES}
SELECT entry_id, {_POSITION}, file_name,
       nullif(regexp_extract(file_name, '(?s)^\d{{8}}_\d{{6}}_(.+)_results\.json$', 1), '')
           AS base_name,
       size_bytes, modified_at
FROM files WHERE folder = 'results' AND ends_with(file_name, '.json') AND file_name <> '.json'
"""

UPLOADS_LATEST_REPORT = rf"""
WITH {_FILES},
offered AS (
    SELECT *, regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM files WHERE folder = 'uploads'
),
reports AS (
    SELECT * FROM files WHERE folder = 'results' AND regexp_matches(file_name, '^\d{{8}}_\d{{6}}_')
)
SELECT u.entry_id, u.file_name, count(r.entry_id) AS report_count,
       first(r.entry_id ORDER BY r.modified_at DESC, r.entry_id DESC) AS latest_report_id,
       max(r.modified_at) AS latest_report_at,
       coalesce(max(r.modified_at) < u.modified_at, true) AS needs_report
FROM offered u LEFT JOIN reports r ON substr(r.file_name, 17) = u.stem || '_statistics_results.json'
GROUP BY u.entry_id, u.file_name, u.modified_at
"""

STORAGE_USAGE = f"""
WITH {_FILES}
SELECT folder, modified_at::DATE AS modified_on, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes, {_format_size_sql("sum(size_bytes)")} AS total_text,
       max(size_bytes) AS largest_bytes,
       coalesce(sum(size_bytes) FILTER ({_EXPIRED_PREDICATE}), 0)::BIGINT AS expired_bytes
FROM files GROUP BY folder, modified_on
"""

RETENTION_CLEANUP = f"""
WITH {_FILES}
SELECT entry_id, folder, file_path, size_bytes,
       ((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(modified_at)) // 86400000000)::INT AS age_days
FROM files WHERE {_EXPIRED_PREDICATE}
"""

RESULT_HISTORY = f"""
SELECT run_ts, fleet_id,
       strftime(run_ts, '%Y%m%d_%H%M%S') || '_fleet_totals_results.json' AS result_name,
       count(*) AS num_rows, coalesce(sum({finite("fare")}), 0) AS fare_total,
       max(started_at) AS last_started
FROM rides JOIN (VALUES (TIMESTAMP '2024-01-01'), (TIMESTAMP '2026-01-01')) runs(run_ts)
     ON received_at < run_ts
GROUP BY run_ts, fleet_id
"""
