"""End-to-end tests for model jobs on synthetic input files."""

import pytest

from tabulant.plans.file_jobs import run_on_files
from tests.support import assert_rows, collect_by_key

JOBS = {
    "regression": {"label": "price", "features": ["size", "district"]},
    "series": {"date_column": "day", "value_column": "price"},
}


def test_indexes_string_feature_and_drops_malformed_row(spark, store, tmp_path):
    records = [
        f"{n},{'ab'[n % 2]},{n + 100 * (n % 2)},2024-0{n % 3 + 1}-01" for n in range(60)
    ]
    lines = ["size,district,price,day", *records, "n/a,a,1,2024-02-30"]
    (tmp_path / "homes.csv").write_text("\n".join(lines))
    report = collect_by_key(
        run_on_files(spark, f"{tmp_path}/homes.csv", JOBS, store), "job"
    )
    assert report["regression"][1:] == ("done", None, 60, 2, pytest.approx(1, abs=1e-3))
    assert report["series"][1:] == ("done", None, 60, 3, None)
    assert store.names("linear_regression_price") and store.names("time_series_price")


@pytest.mark.parametrize(
    ("body", "verdict"),
    [
        ("[{}", "unreadable"),
        ("[]", "empty"),
        ('{"a": 1, "b": 2}\n' * 9, "too_few_rows"),
        ('{"a": 1}\n' * 10, "too_few_columns"),
    ],
)
def test_rejects_invalid_dataset_before_running_jobs(
    spark, store, tmp_path, body, verdict
):
    (tmp_path / "a.json").write_text(body)
    report_df = run_on_files(spark, f"{tmp_path}/a.json", JOBS, store)
    assert_rows(
        report_df.drop("reason"), [(job, verdict, None, None, None) for job in JOBS]
    )
    assert store.is_empty()
