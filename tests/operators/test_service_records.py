"""Tests for reports built from the benchmark run log and the storage listing."""

from datetime import date, datetime, timedelta

import pytest

from tabulant.operators import scaling, storage
from tests.samples import RUN_LOG_SCHEMA, RUNS
from tests.support import assert_rows

AS_OF = datetime(2024, 3, 15)
CUTOFF = AS_OF - timedelta(days=7)
ONE_MICROSECOND = timedelta(microseconds=1)
REPORT = "data/results/20240101_000000_{}_statistics_results.json"
ENTRIES = [
    (1, "data/uploads/a.b.csv", True, 1152, CUTOFF),
    (2, "data/uploads/a.b.txt", True, 500 * 2**20 + 1, AS_OF),
    (3, "data/uploads/a%", True, 0, CUTOFF - ONE_MICROSECOND),
    (4, REPORT.format("a.b"), True, 1, CUTOFF),
    (5, REPORT.format("a.b"), True, 2, CUTOFF),
    (6, "data/results/notes.json", True, 4, CUTOFF - timedelta(days=1)),
    (7, "data/results/.json", True, 8, AS_OF),
    (8, "data/results/a.JSON", True, 8, AS_OF),
    (9, "data/results/folder.json", False, 0, CUTOFF - ONE_MICROSECOND),
    (10, "data/uploads/inner/a.csv", True, 1, CUTOFF - ONE_MICROSECOND),
    (11, "data/uploads_old/a.csv", True, 1, CUTOFF - ONE_MICROSECOND),
    (12, "data/uploads/", True, 1, CUTOFF - ONE_MICROSECOND),
]


@pytest.fixture
def listing(table):
    schema = """entry_id bigint, file_path string, is_file boolean, size_bytes bigint,
                modified_at timestamp_ntz"""
    return table(schema, ENTRIES)


def test_scaling_report_covers_all_ratings(table):
    report_df = scaling.report_tests(
        scaling.compute_run_metrics(table(RUN_LOG_SCHEMA, RUNS * 2))
    )
    expected = [
        (1, 4, 3, 10.0, 2.0, "b", 100.0, "a", 1.667, "good"),
        (2, 3, 3, 10.0, 2.5, "b", 125.0, "b", 1.833, "poor"),
        (3, 3, 2, 6.0, 3.0, "c", 75.0, "c", 2.0, "excellent"),
        (4, 3, 0, None, None, None, None, None, None, "insufficient"),
        (5, 2, 2, 3.0, 1.5, "b", 150.0, "b", 1.25, "moderate"),
        (6, 3, 3, 4.0, 2.0, "b", 100.0, "a", 1.333, "poor"),
    ]
    assert_rows(report_df, expected)


def test_scaling_summary_ignores_load_time_and_speedup_drops(table):
    runs_df = scaling.compute_run_metrics(
        table(RUN_LOG_SCHEMA, RUNS).filter("test_id IN (1, 4)"), include_load=False
    )
    assert_rows(
        scaling.summarize_tests(runs_df), [(1, 3, 11 / 3, 200.0, 8.0, "excellent")]
    )


def test_listings_include_only_files_directly_in_target_directory(listing):
    uploads_df = storage.list_uploads(listing).select(
        "position", "file_name", "within_size"
    )
    assert_rows(
        uploads_df, [(1, "a.b.txt", False), (2, "a.b.csv", True), (3, "a%", True)]
    )
    results_df = storage.list_results(listing).select(
        "position", "entry_id", "base_name"
    )
    assert_rows(
        results_df, [(1, 4, "a.b_statistics"), (2, 5, "a.b_statistics"), (3, 6, None)]
    )


def test_uploads_with_same_file_stem_match_same_reports(listing):
    expected = [
        (1, "a.b.csv", 2, 5, CUTOFF, False),
        (2, "a.b.txt", 2, 5, CUTOFF, True),
        (3, "a%", 0, None, None, True),
    ]
    assert_rows(storage.match_reports(listing), expected)


def test_files_exactly_at_the_cutoff_are_retained(listing):
    expired_df = storage.expired_files(listing, AS_OF).select(
        "entry_id", "folder", "age_days"
    )
    assert_rows(expired_df, [(3, "uploads", 7), (6, "results", 8)])
    usage_df = (
        storage.usage_by_day(listing, AS_OF).filter("folder = 'results'").drop("folder")
    )
    expected = [
        (date(2024, 3, 7), 1, 4, "4.00 B", 4, 4),
        (date(2024, 3, 8), 2, 3, "3.00 B", 2, 0),
        (date(2024, 3, 15), 2, 16, "16.00 B", 8, 0),
    ]
    assert_rows(usage_df, expected)
