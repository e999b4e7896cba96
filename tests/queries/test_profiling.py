"""Test the approximate, sampled and multi-table profiling queries on the sample tables."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tabulant.queries import profiling, series
from tests import brute_force
from tests.support import assert_rows, collect_by_key


def test_statistics_report(spark, data_dir, duck):
    raw_columns = brute_force.read_home_listing_fields(duck)
    types = {
        name: brute_force.infer_type(column) for name, column in raw_columns.items()
    }
    values = {
        name: [brute_force.parse_field(t, types[name]) for t in raw_columns[name]]
        for name in raw_columns
    }
    numeric_columns = [
        name for name in raw_columns if types[name] in ("int", "bigint", "double")
    ]
    row_count = len(raw_columns["home_id"])
    exact_stats = {
        ("size", "table", "num_rows"): row_count,
        ("size", "table", "num_columns"): len(raw_columns),
        ("size", "table", "total_cells"): row_count * len(raw_columns),
    }
    exact_stats |= {
        ("types", name, "column_count"): n
        for name, n in Counter(types.values()).items()
    }
    for name, column in values.items():
        exact_stats["missing", name, "null_count"] = column.count(None)
        exact_stats["missing", name, "null_percentage"] = round(
            100 * column.count(None) / row_count, 2
        )
    for name in numeric_columns:
        stats = brute_force.moments(
            [value for value in values[name] if value is not None]
        )
        exact_stats |= {
            ("numeric", name, m): v
            for m, v in zip(("min", "max", "mean", "std"), stats)
        }
    for a, b in combinations(numeric_columns, 2):
        zero_filled = [[value or 0 for value in values[name]] for name in (a, b)]
        exact_stats["correlation", f"{a}_vs_{b}", "pearson"] = round(
            np.corrcoef(zero_filled)[0, 1], 4
        )

    report_df = profiling.statistics_report(spark, data_dir)

    expected = [(*key, float(value), None) for key, value in exact_stats.items()]
    assert_rows(report_df.filter("section != 'unique'"), expected)
    cardinality_rows = report_df.filter(
        "section = 'unique' AND value IS NULL"
    ).collect()
    assert len(cardinality_rows) == 2 * len(raw_columns)
    for row in cardinality_rows:
        distinct_count = len(
            set(values[row.subject]) - ({None} if row_count > 10_000 else set())
        )
        exact_value = (
            distinct_count
            if row.metric == "unique_values"
            else round(distinct_count / row_count, 4)
        )
        assert row.estimate == pytest.approx(
            exact_value, rel=0.15 if row_count > 10_000 else 1e-12
        )


def test_table_info(spark, data_dir, duck):
    def count_bytes(column):
        if pa.types.is_list(column.type):
            return count_bytes(column.flatten())
        if pa.types.is_struct(column.type):
            return sum(map(count_bytes, column.flatten()))
        if pa.types.is_string(column.type):
            return pc.sum(pc.binary_length(column), min_count=0).as_py()
        return (len(column) - column.null_count) * min(
            max(column.type.bit_width // 8, 1), 8
        )

    expected = []
    for name in profiling.LOADED_DATASETS:
        columns = [
            column.combine_chunks()
            for column in pa.table(duck.sql(f"FROM {name}")).columns
        ]
        shape = len(columns[0]), len(columns), len(columns[0]) * len(columns)
        type_counts = Counter(_classify_arrow_type(column.type) for column in columns)
        has_nulls = any(column.null_count for column in columns)
        size_bytes = sum(map(count_bytes, columns))
        column_counts = type_counts["numeric"], type_counts["string"]
        expected.append(
            (name, *shape, *column_counts, has_nulls, size_bytes, size_bytes / 2**20)
        )
    assert_rows(profiling.table_info(spark, data_dir), expected)


def test_multi_table_profile(spark, data_dir, duck):
    expected = []
    for table in profiling.WAREHOUSE_TABLES:
        for position, field in enumerate(
            pa.table(duck.sql(f"FROM {table} LIMIT 0")).schema, 1
        ):
            name = field.name
            type_category = _classify_arrow_type(field.type)
            numeric_expr = name if type_category == "numeric" else "NULL"
            stats = duck.sql(
                f"""SELECT count(*), count(*) - count({name}), count(DISTINCT {name}),
                           min(x), max(x), avg(x), stddev_samp(x)
                    FROM (SELECT *, if(isfinite({numeric_expr}::DOUBLE), {numeric_expr}::DOUBLE, NULL) AS x
                          FROM {table})"""
            ).fetchall()[0]
            expected.append((table, name, position, type_category, *stats))
    assert_rows(profiling.multi_table_profile(spark, data_dir), expected)


def test_sampled_null_percentages_approximate_full_table(spark, data_dir, duck):
    sampled = collect_by_key(
        profiling.missing_values_sampled(spark, data_dir), "column_name"
    )
    assert sorted(sampled) == sorted(duck.sql("FROM rides").columns)
    for name, row in sampled.items():
        counts = duck.sql(f"SELECT count(*), count(*) - count({name}) FROM rides")
        row_count, null_count = counts.fetchall()[0]
        assert row.sample_rows == min(row_count, 1_000)
        assert row.null_percentage == pytest.approx(
            100 * null_count / row_count, abs=8 if null_count else 0
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, duck):
    estimates = collect_by_key(
        profiling.unique_values_approx(spark, data_dir), "column_name"
    )
    assert set(duck.sql("FROM rides").columns) - set(estimates) == {"extras", "device"}
    for name, row in estimates.items():
        row_count, distinct_count = duck.sql(
            f"SELECT count(*), count(DISTINCT {name}) FROM rides"
        ).fetchall()[0]
        assert row.num_rows == row_count
        assert row.unique_values == pytest.approx(distinct_count, rel=0.06)
        assert row.uniqueness_ratio == round(row.unique_values / row_count, 4)


def test_approx_top_values_are_within_error_bound(spark, data_dir, duck):
    rows = sorted(profiling.top_values_approx(spark, data_dir).collect())
    for name in ("promo_code", "pickup_zone"):
        values = duck.sql(
            f"SELECT {name} FROM rides WHERE {name} IS NOT NULL"
        ).fetchall()
        exact_counts = Counter(value for (value,) in values)
        top_rows, error_bound = [
            row for row in rows if row.column_name == name
        ], exact_counts.total() / 1_000
        assert [row.rank for row in top_rows] == list(range(1, 11))
        assert top_rows == sorted(top_rows, key=lambda row: (-row.estimate, row.value))
        max_omitted_count = max(
            n
            for value, n in exact_counts.items()
            if value not in {row.value for row in top_rows}
        )
        for row in top_rows:
            assert row.non_null_rows == exact_counts.total()
            assert abs(row.estimate - exact_counts[row.value]) <= error_bound
            assert max_omitted_count <= exact_counts[row.value] + 2 * error_bound


def test_approx_distinct_counts_per_period(spark, data_dir, duck):
    expected = duck.sql(
        """SELECT if(grouping(m) = 1, 'yearly', 'monthly'), y, m, count(*), count(DISTINCT ride_id),
                  count(DISTINCT fleet_id), count(DISTINCT promo_code)
           FROM (SELECT *, year(started_at) AS y, month(started_at) AS m FROM rides)
           GROUP BY GROUPING SETS ((y, m), (y))"""
    ).fetchall()
    actual = {
        row[:3]: row[3:]
        for row in series.series_distinct_approx(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for row in expected:
        assert actual[row[:3]][0] == row[3]
        assert actual[row[:3]][1:] == pytest.approx(row[4:], rel=0.06)


def _classify_arrow_type(arrow_type):
    numeric_checks = (pa.types.is_integer, pa.types.is_floating, pa.types.is_decimal)
    if any(check(arrow_type) for check in numeric_checks):
        return "numeric"
    return "string" if pa.types.is_string(arrow_type) else "other"
