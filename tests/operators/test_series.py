"""Tests for time series aggregation by calendar period."""

import pytest

from tabulant.operators import series
from tests.support import INF, NAN, assert_rows

SCHEMA = "meter int, day string, year double"
ROWS = [
    (1, "2024-1-10", 1.0),
    (1, "2024-1-10", 1.0),
    (1, "2024-1-9", -5.0),
    (1, "2023-12", NAN),
    (None, "never", 4.0),
    (None, None, INF),
]


def test_daily_rollup_sorts_chronologically_with_nulls_first(table):
    daily_df = series.roll_up(table(SCHEMA, ROWS), "day", "year", "daily")
    expected = [
        (1, None, None, None, 4.0, 4.0, 1, 4),
        (2, 2023, 12, 1, 0.0, 0.0, 0, 4),
        (3, 2024, 1, 9, -5.0, -5.0, 1, 4),
        (4, 2024, 1, 10, 2.0, 1.0, 2, 4),
    ]
    assert [
        tuple(row) for row in series.sort_by_period(daily_df, "daily").collect()
    ] == expected


def test_roll_up_all_periods_matches_individual_rollups(table):
    df = table(SCHEMA, ROWS)
    expected = [
        (row.meter, period, *(*row[1:-3], None, None)[:3], *row[-3:])
        for period in series.PERIOD_PARTS
        for row in series.roll_up(df, "day", "year", period, ["meter"]).collect()
    ]
    assert_rows(series.roll_up_all_periods(df, "day", "year", ["meter"]), expected)


def test_yearly_distinct_count_deduplicates_across_months(table):
    rows = [("2024-1", ""), ("2024-2", ""), ("2024-2", "a"), (None, None)]
    df = table("day string, code string", rows)
    expected = [
        ("monthly", 2024, 1, 1, 1),
        ("monthly", 2024, 2, 2, 2),
        ("yearly", 2024, None, 3, 2),
        ("monthly", None, None, 1, 0),
        ("yearly", None, None, 1, 0),
    ]
    assert_rows(
        series.estimate_distinct_by_period(df, "day", {"codes": "code"}), expected
    )


def test_rejects_unknown_periods_and_columns(table):
    for args in (("day", "year", "weekly"), ("day", "absent"), ("absent", "year")):
        with pytest.raises(ValueError, match="Unknown"):
            series.roll_up(table(SCHEMA, ROWS), *args)
