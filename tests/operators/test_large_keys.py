"""Tests that row numbering and lookup joins stay correct and balanced under data skew.

A single hot key accounts for a third of the rows.
"""

import pytest
from pyspark.sql.functions import asc, col, count, count_if, desc, spark_partition_id

from tabulant.operators import joins, scaling
from tabulant.operators.ranking import number_rows
from tests.support import assert_rows, physical_plan, session_settings

SIZE = 60_000


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id END AS key"
    return spark.range(SIZE).selectExpr("id", key_expr)


def test_row_numbers_are_global_across_range_partitions(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(skewed, [desc("id")], "place")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert numbered_df.filter(col("place") == SIZE - col("id")).count() == SIZE
    assert_rows(number_rows(skewed.filter("id < 0"), [asc("id")], "place"), [])


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(SIZE).selectExpr("id AS key", "-id AS value").hint("merge")
    joined_df = joins.salted_join(skewed, lookup_df, "key", spread_by=col("id"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        num_correct = count_if(col("value").eqNullSafe(-col("key")))
        counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), num_correct)
            .collect()
        )
    assert sum(row[1] for row in counts) == sum(row[2] for row in counts) == SIZE
    assert max(row[1] for row in counts) < SIZE / 4


def test_scaling_report_is_exact_for_large_groups(spark):
    runs_df = spark.range(SIZE).selectExpr(
        "id AS run_id",
        "id % 3 AS test_id",
        "int(id / 15000) + 1 AS num_cores",
        "string(num_cores) AS configuration",
        "double(NULL) AS load_time",
        "12 / num_cores + if(id = 50000, 1, 0) AS run_time",
        "string(NULL) AS error",
    )
    report_df = scaling.report_tests(scaling.compute_run_metrics(runs_df))
    assert "_salt" in physical_plan(report_df)
    metrics = (SIZE // 3, SIZE // 3, 12.0, 4.0, "4", 100.0, "1", 2.5)
    ratings = enumerate(["excellent", "excellent", "poor"])
    assert_rows(report_df, [(test_id, *metrics, rating) for test_id, rating in ratings])


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_join_broadcasts_only_within_size_limits(
    spark, skewed, monkeypatch, limit
):
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in physical_plan(joins.lookup_join(skewed, lookup_df, "key"))
        monkeypatch.setattr(joins, limit, 99)
        assert "Broadcast" not in physical_plan(
            joins.lookup_join(skewed, lookup_df, "key")
        )
