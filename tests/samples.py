"""Shared test schemas and a synthetic run log with a scaling test for each verdict."""

from datetime import datetime

from tests.support import NAN

UPLOADS_SCHEMA = """upload_id bigint, file_name string, size_bytes bigint, uploaded_at timestamp_ntz,
             body string"""
RUN_LOG_SCHEMA = """run_id bigint, job string, started_at timestamp_ntz, test_id bigint,
             configuration string, num_cores int, load_time double, run_time double, error string"""

_TIMINGS = [
    (1, "c", 4, 4.0, 1.0, None),
    (1, "d", None, None, None, "out of memory"),
    (1, "b", 2, 1.0, 4.0, None),
    (1, "a", 1, 2.0, 8.0, None),
    (2, "a", 1, None, 10.0, None),
    (2, "b", 2, None, 4.0, None),
    (2, "c", 4, None, 5.0, None),
    (3, "a", 1, 0.0, 1.0, ""),
    (3, "b", 2, 0.0, 6.0, None),
    (3, "c", 4, 0.0, 2.0, None),
    (4, "a", 1, 0.0, 0.0, None),
    (4, "b", 2, 1.0, NAN, None),
    (4, "c", None, 1.0, 1.0, None),
    (5, "a", 0, 0.0, 3.0, None),
    (5, "b", 1, 0.0, 2.0, None),
    (6, "a", 1, 0.0, 4.0, None),
    (6, "b", 2, 0.0, 2.0, None),
    (6, "c", 2, 0.0, 4.0, None),
]
RUNS = [
    (run_id, "kmeans", datetime(2024, 1, 1), *run)
    for run_id, run in enumerate(_TIMINGS)
]
