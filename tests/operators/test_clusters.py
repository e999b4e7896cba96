"""Tests for k-means clustering and silhouette scores."""

import numpy as np
import pytest

from tabulant.operators import kmeans, lloyd
from tabulant.operators import silhouette as silhouettes
from tests import brute_force
from tests.support import INF, NAN, assert_rows, collect_by_key, max_codegen_method_size

SCHEMA = "x double, y double, kind string"
CORNERS = [(0.0, 0.0), (10.0, 0.0), (0.0, 1_000.0)]
INVALID_ROWS = [(NAN, 1.0, "a"), (1.0, None, "a"), (-INF, 1.0, "a")]


@pytest.fixture
def blobs(table):
    """Return three compact clusters of 20 points each; `kind` is all null in the last."""
    noise = np.random.default_rng(5).normal(size=(20, 2)) * [0.1, 10]
    rows = [
        (x + dx, y + dy, labels[n % 2])
        for (x, y), labels in zip(CORNERS, [("b", "B"), ("c", None), (None, None)])
        for n, (dx, dy) in enumerate(noise - noise.mean(axis=0))
    ]
    return kmeans.prepare_points(table(SCHEMA, rows + INVALID_ROWS).coalesce(2))


def test_clusters_are_described_in_original_units(blobs):
    clusters_df = kmeans.describe_clusters(
        blobs, kmeans.fit_centers(blobs, 3), ["x", "y"], "kind"
    )
    expected = [
        (20, 60, *center, label) for center, label in zip(CORNERS, ["B", "c", None])
    ]
    assert_rows(clusters_df.drop("cluster", "center"), expected)


@pytest.mark.parametrize("width", [3, 6, 10, 30])
def test_cluster_filter_codegen_stays_below_jit_limit(spark, width):
    df = spark.range(10).selectExpr(*(f"id AS x{i}" for i in range(width)))
    points = kmeans.prepare_points(df, df.columns)
    centers = [
        points.spread.scale([9 - cluster_id] * width) for cluster_id in range(10)
    ]
    filtered_df = kmeans.assign_clusters(points, centers).filter("cluster = 1")
    assert max_codegen_method_size(filtered_df) < 8_000
    assert_rows(filtered_df.select("x0", "squared_distance"), [(8, 0.0)])


def test_sweep_selects_true_number_of_clusters(blobs):
    results_by_k = collect_by_key(lloyd.sweep_k(blobs, [2, 3, 4]), "k")
    points = np.array([row.point for row in blobs.rows.collect()])
    assert [k for k, row in results_by_k.items() if row.is_best] == [3]
    for row in results_by_k.values():
        assignments, distances = brute_force.find_nearest_centers(points, row.centers)
        score = brute_force.silhouette_scores(points, assignments).mean()
        assert (row.cost, row.silhouette) == pytest.approx((distances.sum(), score))


def test_refine_centers_preserves_cluster_ids_and_empty_cluster_centers(blobs):
    refined_df = lloyd.refine_centers(blobs, [(9, 1), (500, 500), (1, 900), (1, 1)])
    clusters = [(CORNERS[1], 20), ((500, 500), 0), (CORNERS[2], 20), (CORNERS[0], 20)]
    expected = [
        (i, blobs.spread.scale(center), n, 2) for i, (center, n) in enumerate(clusters)
    ]
    assert_rows(refined_df, expected)


def test_extreme_outliers_do_not_reduce_cluster_count(table):
    rows = [(x,) for x in [*[0.0] * 100, 1.0, 1e2, 1e4, 1e6]]
    assert (
        len(
            kmeans.fit_centers(
                kmeans.prepare_points(table("x double", rows).coalesce(2))
            )
        )
        == 5
    )


def test_identical_points_form_one_cluster_with_null_silhouette(table):
    points = kmeans.prepare_points(table(SCHEMA, [(1.0, 2.0, "a")] * 20).coalesce(1))
    summary_df = kmeans.summarize_clusters(points, kmeans.fit_centers(points, 3))
    assert_rows(summary_df, [(0, [0.0, 0.0], 20, 20, None)])
    assert_rows(lloyd.sweep_k(points, [2]), [(2, 20, [[0.0, 0.0]], 0.0, None, False)])


def test_all_invalid_rows_produce_no_clusters(table):
    points = kmeans.prepare_points(table(SCHEMA, INVALID_ROWS).repartition(2))
    assert_rows(kmeans.summarize_clusters(points, kmeans.fit_centers(points)), [])
    assert_rows(lloyd.sweep_k(points, [2]), [(2, 0, [], 0.0, None, False)])
    assert_rows(lloyd.refine_centers(points, [(1, 1)]), [(0, [0.0, 0.0], 0, 1)])


@pytest.mark.parametrize("inline_groups", [32, 2])
def test_silhouette_scores_match_brute_force(table, monkeypatch, inline_groups):
    monkeypatch.setattr(silhouettes, "MAX_INLINE_GROUPS", inline_groups)
    monkeypatch.setattr(silhouettes, "PAGE_GROUPS", 3)
    points = np.r_[np.random.default_rng(2).normal(size=(31, 2)), np.ones((4, 2))]
    groups = np.array([*"aA " * 10, "lone", *["copies"] * 4])
    rows = [*zip(groups.tolist(), points.tolist()), (None, [9.0, 9.0])]
    scores = brute_force.silhouette_scores(points, groups)
    expected = [
        (
            group,
            int((groups == group).sum()),
            scores[groups == group].mean(),
            scores.mean(),
        )
        for group in set(groups.tolist())
    ]
    df = table("kind string, point array<double>", rows).coalesce(2)
    assert_rows(silhouettes.silhouette(df, "kind", 2), expected)


def test_sweep_finds_small_outlier_cluster_in_large_dataset(spark):
    df = spark.range(1_000_000, numPartitions=4).selectExpr(
        *(f"if(id % 100000 = 7, 1e4, randn({seed})) AS x{seed}" for seed in (1, 9))
    )
    row = collect_by_key(
        lloyd.sweep_k(kmeans.prepare_points(df), [2, 3], max_iterations=2), "k"
    )[2]
    assert row.is_best and row.silhouette > 0.999
