"""Edge case tests for column expressions."""

import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from tabulant.functions.dates import extract_date, format_timestamp
from tabulant.functions.files import size_text, file_stem, file_extension
from tabulant.functions.numbers import finite_or_null, round_half_even
from tabulant.functions.parsing import TYPE_PATTERNS, SAFE_CAST_PATTERNS, parse
from tests import brute_force
from tests.support import INF, NAN, assert_rows

# Synthetic field values, most of them intentionally malformed.
FIELD_TEXTS = [
    *("1", "+1", "-0", "007", " 1", "1 ", "1\n", "1d", "1_0", "0x1", "١", "", None),
    *("2147483647", "2147483648", "-2147483649", "9223372036854775808"),
    *("1.", ".5", ".", "1e3", "1E-3", "1e", "NaN", "Infinity", "12,5"),
    *("2024-02-29", "2023-02-29", "2024-2-3", "2024", "0000-01-01", "2024-01-01 "),
    *("2024-03-10 02:30:00", "2024-01-01 23:60:00", "2024-01-01T00:00:00"),
    *("true", "FALSE", "tRuE", "yes", "t"),
]


def test_format_size_selects_unit_before_rounding(table):
    expected = {
        0: "0.00 B",
        1023: "1023.00 B",
        1024: "1.00 KB",
        1152: "1.12 KB",
        1408: "1.38 KB",
        2**20 - 1: "1024.00 KB",
        2**30: "1.00 GB",
        2**52: "4096.00 TB",
        None: None,
    }
    df = table("n bigint", [(n,) for n in expected])
    assert_rows(df.select("n", size_text(col("n"))), expected.items())


def test_extension_and_stem_split_at_last_dot(table):
    expected = [
        ("a.b.CSV", "csv", "a.b"),
        ("csv", None, "csv"),
        (".gz", "gz", ""),
        ("a.", "", "a"),
    ]
    df = table("name string", [row[:1] for row in expected])
    name_col = col("name")
    assert_rows(
        df.select(name_col, file_extension(name_col), file_stem(name_col)), expected
    )


def test_extract_date_handles_loosely_formatted_strings(table):
    expected = {
        " 2024-1-2 ": date(2024, 1, 2),
        "2024-01-02T23:30:00-08:00": date(2024, 1, 2),
        "2024-01-02 whenever": date(2024, 1, 2),
        "2024": date(2024, 1, 1),
        "2024-7": date(2024, 7, 1),
    }
    invalid_dates = (
        "2023-02-29",
        "2024/01/02",
        "2024-01-021",
        "2024-01 10:00",
        "\t2024",
        "",
        None,
    )
    expected |= dict.fromkeys(invalid_dates)
    df = table("`read.on` string", [(text,) for text in expected])
    assert_rows(df.select("*", extract_date(df, "read.on")), expected.items())


def test_format_timestamp_preserves_time_in_session_dst_gap(table):
    df = table("at timestamp_ntz", [(datetime(2024, 3, 10, 2, 30, 5, 999),)])
    assert_rows(df.select(format_timestamp(col("at"))), [("20240310_023005",)])


def test_rounds_half_to_even_and_nulls_non_finite_values(table):
    expected = [
        (0.125, 0.12),
        (0.135, 0.14),
        (2.675, 2.68),
        (-0.001, 0.0),
        (0.12501, 0.13),
    ]
    expected += [(NAN, None), (INF, None), (-INF, None)]
    df = table("x double", [row[:1] for row in expected])
    assert_rows(df.select("x", round_half_even(finite_or_null(col("x")), 2)), expected)


@pytest.mark.parametrize("data_type", TYPE_PATTERNS)
def test_parse_matches_python_reference(table, data_type):
    df = table("text string", [(text,) for text in FIELD_TEXTS])
    expected = [
        (t, brute_force.parse_field(t, data_type.removesuffix("_ntz")))
        for t in FIELD_TEXTS
    ]
    assert_rows(df.select("text", parse(col("text"), data_type)), expected)


def test_safe_cast_date_pattern_matches_exactly_non_leap_year_dates():
    for month, day in product(range(20), range(40)):
        text = f"2023-{month:02d}-{day:02d}"
        is_valid_date = brute_force.parse_field(text, "date") is not None
        assert bool(re.fullmatch(SAFE_CAST_PATTERNS["date"], text)) == is_valid_date
