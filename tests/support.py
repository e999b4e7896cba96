"""Test helpers for order-independent DataFrame assertions and query plan inspection."""

import math
import re
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

NAN, INF = math.nan, math.inf


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_rows(df: DataFrame, expected, tolerance: float = 1e-7) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order.

    Floats are compared within ``tolerance``, and NaN is treated as equal to NaN.
    """
    actual, expected = sorted(collect_rows(df), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not _is_close(a, e, tolerance)
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, duckdb_conn, sql: str) -> None:
    expected = duckdb_conn.sql(sql)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"(?:^|- )Exchange ", physical_plan(df)))


def max_codegen_method_size(df: DataFrame) -> int:
    """Return the bytecode size of the largest generated method.

    The JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    code = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        floats_last = sorted(value, key=lambda item: isinstance(item, float))
        return 2, [_sort_key(item) for item in floats_last]
    if isinstance(value, float):
        return 1, f"{value + 0.0:.6e}"
    return 0, repr(value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        same_length = len(actual) == len(expected)
        return same_length and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        within_tolerance = math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
        return within_tolerance or (math.isnan(actual) and math.isnan(expected))
    return actual == expected
