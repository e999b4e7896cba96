"""Tests for streaming jobs, with a restart and a micro-batch replay between input files."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tabulant.operators.baskets import baskets_from_column
from tabulant.operators.linear import ElasticNet
from tabulant.sources.tables import stream_table
from tabulant.streaming.ingest import ingest_delimited_files, route_uploads
from tabulant.streaming.rollups import maintain_profile, maintain_series
from tabulant.streaming.scaling import keep_scaling_summary
from tabulant.streaming.scoring import score_and_track_errors
from tabulant.streaming.top_items import maintain_top_items
from tests.samples import RUN_LOG_SCHEMA, RUNS, UPLOADS_SCHEMA
from tests.support import INF, NAN, assert_rows


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "job"


@pytest.fixture
def run(spark, table, tmp_path, folder):
    """Provide a function that runs ``job(stream, folder)`` per batch and returns the last result."""

    def delete_latest_commits():
        # Simulate a crash after a batch is written but before it is committed to the checkpoint.
        for commits_dir in folder.glob("checkpoints/*/commits"):
            latest_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in [
                commits_dir / str(latest_id),
                *commits_dir.glob(f".{latest_id}.crc"),
            ]:
                path.unlink()

    def run_batches(job, schema, *batches):
        source_dir = tmp_path / "rows.parquet"
        source_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            delete_latest_commits()
            pq.write_table(
                table(schema, rows).toArrow(), source_dir / f"{batch_id}.parquet"
            )
            result_df = job(stream_table(spark, str(tmp_path), "rows"), str(folder))
        return result_df

    return run_batches


def test_series_includes_very_late_data(run):
    day, late_day = date(2024, 5, 1), date(1970, 1, 1)
    series_df = run(
        lambda stream_df, folder: maintain_series(stream_df, folder, "day", "x"),
        "day date, x double",
        [(day, 1.0), (day, 1.0), (None, 2.0), (date(2023, 1, 1), NAN)],
        [(late_day, 5.0), (day, 4.0), (None, 4.0)],
    )
    expected = [
        (2024, 5, 1, 6.0, 2.0, 3),
        (2023, 1, 1, 0.0, 0.0, 0),
        (1970, 1, 1, 5.0, 5.0, 1),
        (None, None, None, 6.0, 3.0, 2),
    ]
    assert_rows(series_df, expected)


def test_profile_preserves_groups_absent_from_batch(run):
    profile_df = run(
        lambda stream_df, folder: maintain_profile(stream_df, folder, by=["bench"]),
        "bench string, x double",
        [(None, 1.0), ("a", 0.1), ("b", INF)],
        [(None, 2.0), (None, 3.0), ("a", 0.1)],
    )
    expected = [
        (None, "x", 3, 0, 1.0, 3.0, 2.0, 1.0),
        ("a", "x", 2, 0, 0.1, 0.1, 0.1, 0.0),
        ("b", "x", 1, 1, None, None, None, None),
    ]
    assert_rows(profile_df, expected)


def test_item_can_enter_top_k_in_later_batch(run):
    def top_items_job(stream_df, folder):
        return maintain_top_items(
            baskets_from_column(stream_df, "text"), folder, "shop", top=1
        )

    top_items_df = run(
        top_items_job,
        "shop int, text string",
        [(1, "a,z"), (1, "a,a"), (None, "c, b"), (2, ""), (1, None)],
        [(1, "z"), (1, "z")],
    )
    assert_rows(top_items_df, [(1, 1, "z", 3, 0.75), (None, 1, "b", 1, 1.0)])


def test_single_basket_batch_writes_only_incremental_counts(spark, run, folder):
    def top_items_job(stream_df, folder):
        return maintain_top_items(
            baskets_from_column(stream_df, "text"), folder, "shop"
        )

    run(
        top_items_job,
        "shop int, text string",
        [(shop, "a,b") for shop in range(100)],
        [(1, "a")],
    )
    row_counts = (
        spark.read.parquet(str(path)).count()
        for path in folder.glob("item_counts/data/*")
    )
    assert sorted(row_counts) == [2, 300]


def test_scaling_summary_deduplicates_runs_and_uses_late_baseline(run, folder):
    early_runs = RUNS[:3]
    late_runs = RUNS[2:4]
    invalid_runs = RUNS[10:13]
    summary_df = run(
        keep_scaling_summary, RUN_LOG_SCHEMA, early_runs * 2 + invalid_runs, late_runs
    )
    assert_rows(
        summary_df, [(1, 4, 3, 10.0, 5.0, "b", 2.0), (4, 3, 0, None, None, None, None)]
    )
    assert "RocksDB" in (folder / "checkpoints/tests/offsets/1").read_text()


def test_uploads_are_routed_exactly_once(spark, run, folder):
    uploaded_at = datetime(2024, 1, 1, 23, 30)
    counts_df = run(
        route_uploads,
        UPLOADS_SCHEMA,
        [(1, "a.CSV", 1, uploaded_at, ""), (2, "csv", 2, uploaded_at, None)],
        [(3, "a.CSV", 4, uploaded_at, ""), (4, "a.pdf", 2**40, uploaded_at, None)],
    )
    expected = [("passed", 2, 5), ("bad_extension", 1, 2), ("too_large", 1, 2**40)]
    assert_rows(counts_df, [(uploaded_at.date(), *row) for row in expected])
    assert_rows(
        spark.read.parquet(f"{folder}/passed").select("upload_id"), [(1,), (3,)]
    )
    assert_rows(
        spark.read.parquet(f"{folder}/rejected").select("upload_id"), [(2,), (4,)]
    )


def test_files_are_ingested_exactly_once(spark, run, folder):
    def ingest_job(files_df, folder):
        return ingest_delimited_files(
            files_df, "day date, x double", folder, "day", "x"
        )

    # Synthetic files; the second intentionally contains an unterminated quote.
    first_batch = [
        (1, "day,x\n2024-01-01,0.1\n,oops"),
        (2, 'day,x\n2024-01-01,"9'),
        (3, None),
    ]
    totals_df = run(
        ingest_job,
        "file_id int, body string",
        first_batch,
        [(4, "x\tday\n0.2\t2024-01-31")],
    )
    assert_rows(totals_df, [(2024, 1, 2, 2, 0.3), (None, None, 1, 0, 0.0)], tolerance=0)
    assert spark.read.parquet(f"{folder}/records").count() == 3


def test_restart_reuses_original_model_when_training_data_changes(
    spark, table, run, folder
):
    schema = "day date, x double, y double"
    slopes = iter([2.0, -50.0])
    day = date(2024, 1, 1)

    def scoring_job(stream_df, folder):
        train_df = table(schema, [(day, 0.0, 0.0), (day, 1.0, next(slopes))])
        return score_and_track_errors(
            stream_df, train_df, folder, ["x"], "y", "day", ElasticNet(0.0)
        )

    metrics_df = run(
        scoring_job, schema, [(day, 1.0, 5.0), (day, NAN, 1.0)], [(day, 2.0, 0.0)]
    )
    assert_rows(metrics_df.drop("r2"), [(2024, 1, 2, 3.0, 12.5**0.5, 3.5)])
    assert_rows(
        spark.read.parquet(f"{folder}/scored").select("prediction"), [(2.0,), (4.0,)]
    )
