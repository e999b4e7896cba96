"""Verify that each query with a SQL equivalent matches its reference SQL on the sample tables."""

import pytest

from tabulant.queries import (
    baskets,
    baskets_sql,
    clustering,
    clustering_sql,
    features,
    features_sql,
    profiling,
    profiling_sql,
    regression,
    regression_sql,
    scaling,
    scaling_sql,
    series,
    series_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, physical_plan

CASES = {
    storage.upload_inventory: storage_sql.UPLOAD_INVENTORY,
    storage.result_inventory: storage_sql.RESULT_INVENTORY,
    storage.uploads_latest_report: storage_sql.UPLOADS_LATEST_REPORT,
    storage.storage_usage: storage_sql.STORAGE_USAGE,
    storage.retention_cleanup: storage_sql.RETENTION_CLEANUP,
    storage.result_history: storage_sql.RESULT_HISTORY,
    profiling.missing_values: profiling_sql.MISSING_VALUES,
    profiling.missing_ranking: profiling_sql.MISSING_RANKING,
    profiling.numeric_stats: profiling_sql.NUMERIC_STATS,
    profiling.unique_values_exact: profiling_sql.UNIQUE_VALUES_EXACT,
    profiling.value_distribution: profiling_sql.VALUE_DISTRIBUTION,
    profiling.top_values_by_fleet: profiling_sql.TOP_VALUES_BY_FLEET,
    profiling.correlation_pairs: profiling_sql.CORRELATION_PAIRS,
    profiling.wide_table_profile: profiling_sql.WIDE_TABLE_PROFILE,
    profiling.wide_correlation_matrix: profiling_sql.WIDE_CORRELATION_MATRIX,
    profiling.profile_by_fleet: profiling_sql.PROFILE_BY_FLEET,
    profiling.monthly_column_profile: profiling_sql.MONTHLY_COLUMN_PROFILE,
    features.string_index: features_sql.STRING_INDEX,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.standardize_features: features_sql.STANDARDIZE_FEATURES,
    features.keyed_split_balance: features_sql.KEYED_SPLIT_BALANCE,
    regression.regression_metrics: regression_sql.REGRESSION_METRICS,
    regression.regression_per_fleet: regression_sql.REGRESSION_PER_FLEET,
    clustering.silhouette_of_groups: clustering_sql.SILHOUETTE_OF_GROUPS,
    baskets.association_rules_job: baskets_sql.ASSOCIATION_RULES,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.itemset_support_sweep: baskets_sql.ITEMSET_SUPPORT_SWEEP,
    baskets.rules_from_arrays: baskets_sql.RULES_FROM_ARRAYS,
    baskets.rules_from_order_lines: baskets_sql.RULES_FROM_ORDER_LINES,
    baskets.rule_suggestions: baskets_sql.RULE_SUGGESTIONS,
    baskets.rule_strength_by_year: baskets_sql.RULE_STRENGTH_BY_YEAR,
    series.time_series_job: series_sql.SERIES_MONTHLY,
    series.series_daily: series_sql.SERIES_DAILY,
    series.series_yearly: series_sql.SERIES_YEARLY,
    series.series_by_fleet: series_sql.SERIES_BY_FLEET,
    scaling.scaling_metrics: scaling_sql.SCALING_METRICS,
    scaling.scaling_report: scaling_sql.SCALING_REPORT,
    scaling.scaling_overview: scaling_sql.SCALING_OVERVIEW,
    scaling.scaling_history: scaling_sql.SCALING_HISTORY,
    streams.stream_upload_gate: streams_sql.UPLOAD_GATE_COUNTS,
    streams.stream_daily_series: streams_sql.DAILY_FARES,
    streams.stream_column_profile: streams_sql.BENCH_PROFILE,
    streams.stream_top_items: streams_sql.TOP_ITEMS_BY_SHOP,
    streams.stream_scaling_summary: streams_sql.SCALING_SUMMARY,
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    result = query(spark, data_dir)
    plan = physical_plan(result)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert_matches_sql(result, duck, CASES[query])
