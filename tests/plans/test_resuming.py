"""Tests for resuming interrupted jobs and for idempotent batch processing."""

import pytest

from tabulant.operators.series import roll_up
from tabulant.plans import guided
from tabulant.plans.guided import AnalysisOptions, analyze
from tabulant.plans.incremental import IncrementalProfile, IncrementalSeries
from tests import brute_force
from tests.support import NAN, assert_rows, collect_rows


@pytest.fixture
def start(spark, tmp_path_factory):
    """Return a function that runs an analysis with a custom loader and fixed source files."""
    source = tmp_path_factory.mktemp("source")
    (source / "rows").write_text("stands in for the data")
    return lambda load, *args, **kwargs: analyze(
        spark, str(source), *args, load=load, **kwargs
    )


def collect_stage_progress(stages_df):
    return [
        (row.status, row.rows_used, row.executions)
        for row in sorted(stages_df.collect())
    ]


def must_not_run(*_):
    raise InterruptedError


def test_analysis_resumes_after_stop_and_crash(spark, start, tmp_path, monkeypatch):
    df = spark.range(50, numPartitions=2).selectExpr(
        "id", "if(id = 3, 'G', string(id % 9)) AS x", "nullif(2 * (id % 9), 16) AS y"
    )
    options = AnalysisOptions("y", ["x"], k=2, key="id")
    output_dir = str(tmp_path)
    stopped_df = start(lambda: df, options, output_dir, stop_after="preview")
    assert (
        collect_stage_progress(stopped_df)
        == [("done", 50, 1)] * 2 + [("pending", 0, 0)] * 3
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(guided, "run_linear_regression", must_not_run)
        start(must_not_run, options, output_dir)
    previous_results = {
        path: path.read_text() for path in tmp_path.glob("*_results.json")
    }
    finished_df = start(must_not_run, options, output_dir)
    assert collect_stage_progress(finished_df) == [
        ("done", n, 1) for n in (50, 50, 50, 44, 49)
    ]
    assert sorted(finished_df.collect())[3].score == pytest.approx(1, abs=1e-3)
    assert all(path.read_text() == text for path, text in previous_results.items())


def test_changed_options_refit_only_affected_models(spark, start, tmp_path):
    df = spark.range(30, numPartitions=1).selectExpr("id", "id % 7 AS y")
    with pytest.raises(ValueError, match="Unknown columns"):
        start(lambda: df, AnalysisOptions("y", ["typo"]), str(tmp_path))
    for k in (2, 3, 2):
        stages_df = start(must_not_run, AnalysisOptions("y", k=k), str(tmp_path))
        assert collect_stage_progress(stages_df) == [("done", 30, 1)] * 5
    assert len(list(tmp_path.glob("*_results.json"))) == 6


def test_rejects_output_directory_with_unrelated_results(start, store):
    store.save("kmeans_clustering", {})
    with pytest.raises(ValueError, match="other results"):
        start(must_not_run, AnalysisOptions("id"), store.path)


def test_indexes_categorical_feature_and_rejects_changed_source(spark, tmp_path):
    source = f"{tmp_path}/homes.parquet"
    output_dir = f"{tmp_path}/results"
    df = spark.range(60, numPartitions=1).selectExpr(
        "'d' || id % 2 AS district", "id % 2 AS y"
    )
    df.write.parquet(source)
    options = AnalysisOptions("y", ["district"], k=2)
    assert (
        collect_stage_progress(analyze(spark, source, options, output_dir))
        == [("done", 60, 1)] * 5
    )
    df.write.mode("append").parquet(source)
    with pytest.raises(ValueError, match="other files"):
        analyze(spark, source, options, output_dir)


def test_validation_failure_skips_remaining_stages(spark, start, tmp_path):
    stages_df = start(lambda: spark.range(20), AnalysisOptions("id"), str(tmp_path))
    assert (
        collect_stage_progress(stages_df)
        == [("failed", 20, 1)] + [("skipped", 0, 0)] * 4
    )


def test_incremental_profile_matches_full_recompute(spark, table, tmp_path):
    values = [1e9 + 0.5, 1e9, 1e9 + 2, 1e9 + 2]
    batches = {1: values[:1], 2: [], 3: [NAN, None], 4: values[1:]}
    for batch_id, batch in [*batches.items(), (1, [0.0])]:
        batch_df = table(
            "x double, same double, none int", [(x, 0.1, None) for x in batch]
        )
        IncrementalProfile(spark, tmp_path).add(batch_id, batch_df)
    expected = [
        ("x", 6, 2, *brute_force.moments(values), 3),
        ("same", 6, 0, 0.1, 0.1, 0.1, 0.0, 1),
        ("none", 6, 6, None, None, None, None, 0),
    ]
    assert_rows(IncrementalProfile(spark, tmp_path).read(), expected)


def test_incremental_series_merges_late_arriving_rows(spark, table, tmp_path):
    schema = "meter int, day string, kwh double"
    early = [(1, "2022-1", 1.0), (1, "2023-1", NAN), (None, "", 1.0)]
    late = [(1, "2023-1-9", 2.0), (None, None, 4.0), (2, "2024", 8.0)]
    series = IncrementalSeries(spark, tmp_path, "day", "kwh", by=["meter"])
    added = [
        series.add(n, table(schema, rows))
        for n, rows in ((1, early), (2, late), (2, late))
    ]
    assert added == [True, True, False]
    expected_df = roll_up(table(schema, early + late), "day", "kwh", by=["meter"])
    assert_rows(series.read(), collect_rows(expected_df))
