"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable

MOMENTS = """min(x) AS min, max(x) AS max, avg(x) AS mean,
    CASE WHEN count(x) > 1 AND min(x) = max(x) THEN 0 ELSE stddev_samp(x) END AS std"""
MISSING_AND_MOMENTS = (
    f"count(*) AS num_rows, count(*) - count(x) AS missing_count, {MOMENTS}"
)
TOTALS = (
    "coalesce(sum(x), 0) AS total, coalesce(avg(x), 0) AS average, count(x) AS count"
)


def finite(value: str) -> str:
    """Return SQL that casts ``value`` to double, replacing NaN and infinities with null."""
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def all_finite(columns: Iterable[str]) -> str:
    """Return a SQL predicate that checks that all ``columns`` are finite."""
    return " AND ".join(f"isfinite({name}::DOUBLE)" for name in columns)


def round_half_even(value: str, decimals: int) -> str:
    """Return SQL that rounds ``value`` to ``decimals`` places using banker's rounding."""
    return f"round_even(round(({value}) * 1e{decimals}, 8), 0) / 1e{decimals}"


def union_all_sql(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(selects)


def finite_cells(table: str, columns: Iterable[str], id_exprs: str = "1 AS one") -> str:
    """Return an unpivot subquery: ``id_exprs``, ``column_name``, ``raw`` and finite-only ``x``."""
    selects = (
        f"SELECT {id_exprs}, '{name}' AS column_name, {name}::DOUBLE AS raw, {finite(name)} AS x"
        f" FROM {table}"
        for name in columns
    )
    return f"({union_all_sql(selects)})"


def value_counts(table: str, columns: Iterable[str], id_exprs: str = "1 AS one") -> str:
    """Return a subquery with the row ``count`` per ``id_exprs``, ``column_name`` and ``value``."""
    selects = (
        f"SELECT {id_exprs}, '{name}' AS column_name, {name} AS value, count(*) AS count"
        f" FROM {table} GROUP BY ALL"
        for name in columns
    )
    return f"({union_all_sql(selects)})"


def keyed_split_sql(key: str) -> str:
    """Return SQL that assigns rows to an 80/20 train/test split by hashing ``key``."""
    bucket = f"('0x' || left(md5('42:' || {key}), 8))::BIGINT % 100"
    return f"CASE WHEN {bucket} < 80 THEN 'train' ELSE 'test' END"
