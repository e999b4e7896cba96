"""Check physical plan properties that matter at scale: shuffle count, column pruning and codegen."""

import re

import pytest

from tabulant.operators.scaling import compute_run_metrics
from tabulant.plans.statistics import compute_column_stats
from tabulant.queries import features, loading, profiling, regression, series, storage
from tabulant.sources.tables import read_table
from tests.support import (
    count_shuffles,
    max_codegen_method_size,
    physical_plan,
    session_settings,
)

# Expected (shuffle count, number of columns scanned) for each query.
BUDGETS = {
    loading.upload_preview: (3, 4),
    loading.upload_column_profile: (4, 4),
    profiling.numeric_stats: (1, 15),
    profiling.correlation_pairs: (1, 13),
    profiling.profile_by_fleet: (1, 7),
    profiling.value_distribution: (2, 6),
    features.standardize_features: (0, 5),
    features.keyed_split_balance: (1, 14),
    regression.regression_metrics: (1, 3),
    regression.regression_per_fleet: (1, 4),
    series.series_by_fleet: (2, 3),
    storage.storage_usage: (1, 4),
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("query", BUDGETS, ids=lambda query: query.__name__)
def test_query_meets_scan_shuffle_and_codegen_budgets(spark, data_dir, query):
    result = query(spark, data_dir)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(result))
    assert (count_shuffles(result), read_schema.count(":")) == BUDGETS[query]
    assert max_codegen_method_size(result) < 8_000


def test_predicates_are_pushed_down(spark, data_dir):
    usage_plan = physical_plan(storage.storage_usage(spark, data_dir))
    assert "StringStartsWith(file_path,data/uploads/)" in usage_plan
    assert "IsNotNull(fare)" in physical_plan(
        regression.regression_per_fleet(spark, data_dir)
    )


def test_column_stats_use_two_scans_and_no_cache(spark, data_dir):
    plan = physical_plan(compute_column_stats(read_table(spark, data_dir, "rides")))
    assert plan.count("FileScan") == 2 and "InMemoryRelation" not in plan


def test_run_metrics_avoid_file_rescan_and_sort_aggregate(spark, data_dir):
    plan = physical_plan(compute_run_metrics(read_table(spark, data_dir, "run_log")))
    assert "FileScan" not in plan and "SortAggregate" not in plan
