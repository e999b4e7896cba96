"""DuckDB SQL equivalents of the exact time series queries."""

from __future__ import annotations

from tabulant.queries.fragments_sql import TOTALS, finite, union_all_sql

READING_DAYS = rf"""(
    SELECT meter_id, {finite("kwh")} AS x, try_cast(
        CASE WHEN regexp_full_match(typed, '\d{{4}}') THEN typed || '-1-1'
             WHEN regexp_full_match(typed, '\d{{4}}-\d\d?') THEN typed || '-1'
             ELSE regexp_extract(typed, '^(\d{{4}}-\d\d?-\d\d?)($|[ T])', 1) END AS DATE) AS moment
    FROM (SELECT *, trim(read_on, ' ') AS typed FROM readings)
)"""
RIDE_DAYS = f"(SELECT fleet_id, {finite('fare')} AS x, started_at AS moment FROM rides)"
_ORDER_DAYS = (
    f"(SELECT {finite('o_totalprice')} AS x, o_orderdate AS moment FROM orders)"
)

_PARTS = ("year", "month", "day")


def calendar_parts_sql(num_parts: int, pad_to: int | None = None) -> str:
    """Select the first ``num_parts`` date parts of ``moment``, null-padded to ``pad_to`` columns."""
    return ", ".join(
        f"{f'{part}(moment)' if index < num_parts else 'NULL'}::INT AS {part}"
        for index, part in enumerate(_PARTS[: pad_to or num_parts])
    )


def _numbered_series_sql(source: str, num_parts: int, extra_select: str = "") -> str:
    order_by = ", ".join(f"{part} NULLS FIRST" for part in _PARTS[:num_parts])
    return f"""
    SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS period_no, * {extra_select}
    FROM (SELECT {calendar_parts_sql(num_parts)}, {TOTALS} FROM {source} GROUP BY ALL)
    """


SERIES_MONTHLY = _numbered_series_sql(
    READING_DAYS, 2, ", (count(*) OVER ())::INT AS num_periods"
)
SERIES_DAILY = _numbered_series_sql(READING_DAYS, 3)
SERIES_YEARLY = _numbered_series_sql(_ORDER_DAYS, 1)
SERIES_BY_FLEET = union_all_sql(
    f"""SELECT fleet_id, '{period}' AS period, {calendar_parts_sql(num_parts, 3)}, {TOTALS}
        FROM {RIDE_DAYS} GROUP BY ALL"""
    for num_parts, period in enumerate(("yearly", "monthly", "daily"), start=1)
)
