"""Edge-case tests for null counts, summary stats, distinct counts, top values and correlations."""

from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tabulant.operators import (
    catalogue,
    distinct,
    frequency,
    missing,
    overview,
    validation,
)
from tabulant.operators.correlation import correlate
from tabulant.operators.summary import MOMENTS, describe, summarize
from tests import brute_force
from tests.support import INF, NAN, assert_rows, collect_by_key, physical_plan

SCHEMA = """`a.b` double, `it's ``x``` string, money decimal(6, 2), tiny tinyint, day date,
            tags array<string>, device struct<model: string, build: int>"""
TEXT_COLUMN = "it's `x`"
NULL_DEVICE = {"model": None, "build": None}
ROWS = [
    (0.0, "", Decimal("1.50"), 1, date(2024, 1, 1), [], NULL_DEVICE),
    (-0.0, "null", Decimal("1.50"), None, None, [None, "é"], NULL_DEVICE),
    (NAN, None, Decimal("1.50"), None, None, [None, "é"], None),
    (NAN, "", None, None, None, None, {"model": "k", "build": 1}),
    (INF, "é", None, None, None, ["é", None], None),
    (None, None, None, None, None, None, None),
]


@pytest.fixture
def awkward(table):
    return table(SCHEMA, ROWS)


def test_only_nulls_count_as_missing(awkward):
    missing_df = missing.count_missing(awkward).drop("position", "num_rows")
    expected = [
        ("day", 1, 5, 83.33, None),
        ("tiny", 2, 5, 83.33, None),
        ("device", 3, 3, 50.0, None),
        ("money", 4, 3, 50.0, None),
        (TEXT_COLUMN, 5, 2, 33.33, None),
        ("tags", 6, 2, 33.33, None),
        ("a.b", 7, 1, 16.67, 2),
    ]
    assert_rows(missing_df, expected)


def test_sample_has_exact_size_and_is_not_biased_by_row_order(spark):
    ordered_df = spark.range(20_000).selectExpr("if(id < 5000, NULL, id) AS late", "id")
    sample_stats = collect_by_key(missing.sample_missing(ordered_df), "column_name")
    assert sample_stats["id"][1:] == (1_000, 0, 0.0)
    assert sample_stats["late"].null_percentage == pytest.approx(25, abs=5)
    small_sample_stats_df = missing.sample_missing(ordered_df.limit(3))
    assert_rows(small_sample_stats_df, [("late", 3, 3, 100.0), ("id", 3, 0, 0.0)])


def test_describe_propagates_nan_and_summarize_excludes_it(awkward):
    money_stats = (1.5, 1.5, 1.5, 0.0)
    tiny_stats = (1.0, 1.0, 1.0, None)
    expected = [
        ("a.b", 5, 0.0, NAN, NAN, NAN),
        ("money", 3, *money_stats),
        ("tiny", 1, *tiny_stats),
    ]
    assert_rows(describe(awkward), expected)
    assert_rows(
        summarize(awkward, ["a.b"]), [("a.b", 6, 1, 2, 1, 4, 2, 0.0, 0.0, 0.0, 0.0)]
    )


def test_stddev_is_numerically_stable_with_large_mean(table):
    values = [1e9 + n / 8 for n in range(50)]
    df = table("x double, same double", [(value, 0.1) for value in values])
    profile_df = catalogue.profile_measures(df, df.columns).select(
        "unique_values", *MOMENTS
    )
    assert_rows(
        profile_df, [(50, *brute_force.moments(values)), (1, 0.1, 0.1, 0.1, 0.0)]
    )


def test_grouped_correlation_uses_pairwise_complete_rows(table):
    rows = [
        (1, 1.0, 2.0),
        (1, 2.0, 1.0),
        (1, 9.0, NAN),
        (None, 1.0, 5.0),
        (None, 2.0, 5.0),
    ]
    df = table("g int, x double, y double", rows)
    stats_df = summarize(df, ["x"], by=["g"], correlate_with="y").select(
        "g", "mean", "correlation"
    )
    assert_rows(stats_df, [(1, 4.0, -1.0), (None, 1.5, None)])


def test_exact_and_approximate_distinct_counts_match_at_low_cardinality(awkward):
    expected = list(zip(awkward.columns, [3, 3, 1, 1, 1, 3, 2]))
    exact_df = distinct.count_distinct(awkward).filter(
        "unique_with_null = unique_values + 1"
    )
    for counts_df in (exact_df, distinct.estimate_distinct(awkward)):
        assert_rows(counts_df.select("column_name", "unique_values"), expected)


def test_table_info_size_includes_nested_values(awkward):
    num_bytes = 5 * 8 + 6 + 3 * 8 + 1 + 4 + 3 * 2 + 5
    assert_rows(
        overview.table_info(awkward),
        [(6, 7, 42, 3, 1, True, num_bytes, num_bytes / 2**20)],
    )


def test_column_types_reports_timestamp_ntz_as_timestamp(table):
    types = overview.column_types(
        table("a int, c timestamp, d timestamp_ntz, e array<int>", [])
    )
    assert_rows(
        types.select("data_type"), zip(["int", "timestamp", "timestamp", "array<int>"])
    )


def test_correlation_is_numerically_stable_at_extreme_magnitudes(spark):
    df = spark.range(25_000, numPartitions=2).selectExpr(
        "id * 1e160 AS huge",
        "id * -1e-170 AS tiny",
        "(id - 12500) * 1.4e304 AS extreme",
    )
    assert_rows(correlate(df).select("correlation"), [(-1.0,), (1.0,), (-1.0,)])


def test_reports_every_column_of_empty_table(table):
    empty_df = table("x int, y double, t string", [])
    null_stats = (None,) * 4
    profile_df = catalogue.profile_columns(empty_df).drop(
        "position", "data_type", "kind"
    )
    assert_rows(profile_df, [(name, 0, 0, 0, *null_stats) for name in "xyt"])
    assert_rows(
        distinct.estimate_distinct(empty_df), [(name, 0, 0, 0.0) for name in "xyt"]
    )
    assert_rows(missing.sample_missing(empty_df), [(name, 0, 0, 0.0) for name in "xyt"])
    assert_rows(
        correlate(empty_df, also_nulls_as_zero=True), [("x", "y", 0, None, None)]
    )
    assert_rows(overview.table_info(empty_df), [(0, 3, 0, 2, 1, False, 0, 0.0)])


def test_returns_no_rows_when_no_column_has_supported_type(table):
    dates_df = table("day date", [(date(2024, 1, 1),)])
    for analysis in (
        describe,
        correlate,
        frequency.top_values,
        frequency.estimate_top_values,
    ):
        assert_rows(analysis(dates_df), [])


def test_top_values_breaks_ties_by_code_point_and_applies_limit_before_shuffle(table):
    values = ["b", "b", None, "a", "Z", "\U0001f600", "\uff5e"]
    top_df = frequency.top_values(
        table("value string", [(value,) for value in values]), top=5
    )
    assert "5, Partial" in physical_plan(top_df)
    expected = enumerate(["b", "Z", "a", "\uff5e", "\U0001f600"], start=1)
    assert_rows(top_df.select("rank", "value"), expected)


def test_top_value_shares_are_relative_to_group_row_count(table):
    df = table(
        "g int, t string",
        [(None, "a"), (None, None), (None, None), (None, "b"), (1, "")],
    )
    shares_df = frequency.top_value_shares(df, ["t"], ["g"], top=1)
    assert_rows(shares_df, [(None, "t", 1, None, 2, 0.5), (1, "t", 1, "", 1, 1.0)])


def test_estimate_top_values_returns_full_top_k_when_sketches_overflow(spark):
    df = spark.range(30_000).selectExpr(
        "string(id) AS single",
        "if(id % 3 = 0, 'hot', string(id)) AS skewed",
        "string(NULL) AS none",
    )
    rows = sorted(frequency.estimate_top_values(df, error=0.05).collect())
    assert [row[:2] for row in rows] == [
        (c, r) for c in ("single", "skewed") for r in range(1, 11)
    ]
    assert rows[10].value == "hot"
    for row in rows:
        assert row.estimate == pytest.approx(
            10_000 if row.value == "hot" else 1, abs=1_500
        )


def test_pairwise_correlations_match_numpy(table):
    rng = np.random.default_rng(1)
    base = rng.normal(size=200)
    first_half = np.arange(200) < 100
    columns = {
        "base": base,
        "shifted": 1e9 + base + rng.normal(size=200),
        "gappy": np.where(rng.random(200) < 0.5, NAN, rng.normal(size=200) - base),
        "early": np.where(first_half, base**2, INF),
        "late": np.where(first_half, NAN, base**3),
        "constant_late": np.where(first_half, 1e6 * base, 0.1),
        "constant": np.full(200, 0.3),
    }

    def pearson(x, y):
        return (
            round(np.corrcoef(x, y)[0, 1], 4)
            if len(set(x)) > 1 and len(set(y)) > 1
            else None
        )

    expected = []
    for (a, x), (b, y) in combinations(columns.items(), 2):
        finite = np.isfinite(x) & np.isfinite(y)
        filled = (np.nan_to_num(values, posinf=0) for values in (x, y))
        expected.append(
            (a, b, int(finite.sum()), pearson(x[finite], y[finite]), pearson(*filled))
        )
    df = table(", ".join(f"{name} double" for name in columns), zip(*columns.values()))
    for num_partitions in (1, 7):
        assert_rows(
            correlate(df.repartition(num_partitions), also_nulls_as_zero=True), expected
        )


def test_validation_reports_first_failure_reason(spark, table):
    df = table("a int, b int", [(None, None)] * 10)
    datasets = {
        "ok": df,
        "nine": df.select("a").limit(9),
        "one": df[["a"]],
        "no": df.select(),
    }
    expected = [
        ("ok", True, None),
        ("nine", False, validation.TOO_FEW_ROWS),
        ("one", False, validation.TOO_FEW_COLUMNS),
        ("no", False, validation.EMPTY),
    ]
    assert_rows(validation.validate_datasets(spark, datasets), expected)
