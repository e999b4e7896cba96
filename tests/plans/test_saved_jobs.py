"""Tests that jobs return a result DataFrame and save their output for downstream consumers."""

import json
from pathlib import Path

import pytest

from tabulant.operators.validation import InvalidDataset
from tabulant.plans.baskets import run_association_rules
from tabulant.plans.models import run_kmeans, run_linear_regression, run_random_forest
from tabulant.plans.scaling import summarize_scaling, report_scaling
from tabulant.plans.series import run_time_series
from tabulant.plans.statistics import report_statistics
from tests.samples import RUN_LOG_SCHEMA, RUNS
from tests.support import collect_by_key


@pytest.fixture
def sales(spark):
    return spark.range(60, numPartitions=2).selectExpr(
        "id % 7 AS `size.m2`",
        "id % 2 AS parity",
        "3 * (id % 7) + 1 AS price",
        "id",
        "concat('2024-', id % 3 + 1) AS sold_on",
        "if(id % 2 = 0, 'tea; milk', 'bread') AS goods",
    )


def read_saved_rows(store, result_name, table_name):
    files = sorted(Path(store.path, result_name, table_name).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize(("exact_rows", "null_counts_as"), [(12, 1), (11, 0)])
def test_statistics_report_handles_edge_case_columns(
    spark, store, exact_rows, null_counts_as
):
    edge_cases = (
        *(
            "double('nan')",
            "double(NULL)",
            "NULL",
            "map(1, 2)",
            "binary('a')",
            "parse_json('[1]')",
        ),
        *(
            "array(map('a', parse_json('1')))",
            "INTERVAL 1 DAY",
            "make_interval(1)",
            "1e308",
        ),
    )
    df = spark.range(12, numPartitions=2).selectExpr(
        "id",
        "nullif(id, 11) AS `a.b`",
        *(f"{sql} AS c{i}" for i, sql in enumerate(edge_cases)),
    )
    result = report_statistics(df, store, "odd", exact_rows)
    saved = store.load(result.name)
    assert result.name.endswith("_odd_statistics_results.json")
    assert {"timestamp", "elapsed_seconds"} < set(saved)
    assert set(saved["missing"]) == set(saved["unique"]) == set(df.columns)
    assert saved["missing"]["a.b"] == {"null_count": 1, "null_percentage": 8.33}
    assert saved["numeric"]["a.b"] == pytest.approx(
        dict(min=0, max=10, mean=5, std=11**0.5)
    )
    assert saved["unique"]["a.b"]["unique_values"] == 11 + null_counts_as
    assert saved["correlation"]["id_vs_a.b"] == {"pearson": 0.5984}
    assert saved["correlation"]["id_vs_c1"] == {"pearson": None}


def test_regression_results_are_saved_with_their_features(sales, store):
    linear = run_linear_regression(sales, store, "price")
    saved = store.load(linear.name)
    assert (saved["features"], saved["label"]) == (["size.m2", "parity", "id"], "price")
    assert list(saved["coefficients"].values()) == pytest.approx([3, 0, 0], abs=0.01)
    assert saved["training_samples"] + saved["test_samples"] == 60
    assert collect_by_key(linear.table, "rank")[1].rmse == saved["metrics"]["rmse"]
    forest = store.load(
        run_random_forest(sales, store, "price", ["size.m2", "goods"], "id").name
    )
    assert forest["importances"]["size.m2"] > forest["importances"]["goods"]


def test_kmeans_results_are_saved_with_cluster_centers(sales, store):
    saved = store.load(run_kmeans(sales, store, ["parity"], k=2).name)
    assert (saved["sizes"], saved["silhouette"]) == ({"0": 30, "1": 30}, 1.0)
    unscaled = sorted(
        center * saved["deviations"][0] for (center,) in saved["centers"].values()
    )
    assert unscaled == pytest.approx([0, 1])


def test_association_rules_are_saved_with_counts_and_top_results(sales, store):
    saved = store.load(run_association_rules(sales, store, "goods", separator=";").name)
    assert (saved["num_transactions"], saved["num_itemsets"], saved["num_rules"]) == (
        60,
        4,
        2,
    )
    assert saved["top_itemsets"][0] == {"items": ["bread"], "freq": 30}
    assert list(saved["top_rules"][0].values()) == [["milk"], "tea", 30, 0.5, 1.0, 2.0]


def test_time_series_is_saved_in_chronological_order(sales, store):
    name = run_time_series(sales, store, "sold_on", "parity").name
    summary = store.load(f"{name}/summary.json")
    assert (summary["period"], summary["num_periods"]) == ("monthly", 3)
    totals = [
        (row["month"], row["total"]) for row in read_saved_rows(store, name, "series")
    ]
    assert totals == [(1, 10), (2, 10), (3, 10)]


def test_scaling_reports_are_saved_with_their_runs(table, store):
    report_name = report_scaling(table(RUN_LOG_SCHEMA, RUNS), store).name
    assert len(read_saved_rows(store, report_name, "tests")) == 6
    runs = {run["run_id"]: run for run in read_saved_rows(store, report_name, "runs")}
    assert (len(runs), runs[0]["speedup"], runs[1]["error"]) == (
        len(RUNS),
        2,
        "out of memory",
    )
    summary_name = summarize_scaling(table(RUN_LOG_SCHEMA, RUNS), store).name
    assert len(read_saved_rows(store, summary_name, "runs")) == 13


def test_jobs_write_no_output_on_validation_failure(sales, store):
    with pytest.raises(InvalidDataset):
        report_statistics(sales.limit(9), store, "few")
    for job, options in (
        (run_kmeans, {"k": 11}),
        (run_kmeans, {"features": []}),
        (run_linear_regression, {"label": "goods"}),
        (run_linear_regression, {"label": "price", "features": ["price"]}),
        (run_linear_regression, {"label": "price", "key": "absent"}),
        (run_association_rules, {"source": "price"}),
        (run_association_rules, {"source": "goods", "min_support": 0}),
    ):
        with pytest.raises(ValueError):
            job(sales, store, **options)
    assert not Path(store.path).exists()
