"""End-to-end CLI tests using a small CSV dataset."""

import json
from itertools import count

import pytest

from tabulant.cli import main
from tests.samples import RUN_LOG_SCHEMA, RUNS
from tests.support import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI job with its options and returns the output table."""
    records = (f"{n},{n % 5},{2 * (n % 5)},2024-0{n % 2 + 1}-01,a b" for n in range(40))
    (tmp_path / "sales.csv").write_text(
        "\n".join(["id,size,price,day,goods", *records])
    )
    run_ids = count()

    def run_job(command, dataset="sales.csv"):
        job_name, *options = command.split()
        output_path = f"{tmp_path}/output-{next(run_ids)}"
        path_args = ["--results", f"{tmp_path}/results", "--output", output_path]
        main([job_name, f"{tmp_path}/{dataset}", *options, *path_args])
        return spark.read.parquet(output_path)

    return run_job


def test_previews_file_and_names_report_after_dataset(run, tmp_path):
    preview_df = run("preview").filter("column_name = 'day'")
    sample_dates = ["2024-01-01", "2024-02-01"] * 5
    size_mb = 40 * (4 * 4 + 3) / 2**20
    assert_rows(preview_df, [("day", 4, "date", 40, False, sample_dates, size_mb)])
    run("statistics")
    (report_path,) = tmp_path.glob("results/*_sales_statistics_results.json")
    assert json.loads(report_path.read_text())["size"]["table"]["total_cells"] == 200


def test_options_are_passed_to_jobs(run):
    assert_rows(run("top-values"), [("goods", 1, "a b", 40)])
    series_df = run("series --date-column day --value-column price --period yearly")
    assert_rows(series_df, [(1, 2024, 160.0, 4.0, 40, 1)])
    (fit,) = run("regression --label price --features size --key id").collect()
    assert fit.coefficient == pytest.approx(2, abs=0.01)


def test_scaling_report_reads_timed_run_log(run, tmp_path):
    options = f"--test-id 7 --log {tmp_path}/runs.parquet"
    run(f"timed-run --predict price {options}")
    run(f"timed-run {options}", "absent.csv")
    report_df = run("scaling-report", "runs.parquet")
    assert_rows(report_df.select("configurations_tested", "valid_results"), [(2, 1)])


def test_runs_registered_query_by_name(run, table, tmp_path):
    table(RUN_LOG_SCHEMA, RUNS).write.parquet(f"{tmp_path}/tables/run_log.parquet")
    assert run("query --name scaling.scaling_metrics", "tables").count() == 13
    with pytest.raises(SystemExit):
        run("query --name scaling.absent", "tables")


def test_validation_error_prints_one_line_and_exits_nonzero(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("clustering --k 1")
    assert exc_info.value.code == 1
    assert capsys.readouterr().err == "tabulant: k must be between 2 and 10, not 1\n"


def test_model_job_rejects_dataset_with_too_few_rows(run, tmp_path, capsys):
    (tmp_path / "few.jsonl").write_text('{"id": 1, "goods": "a"}\n' * 3)
    with pytest.raises(SystemExit):
        run("rules --source goods", "few.jsonl")
    assert (
        capsys.readouterr().err
        == "tabulant: Dataset too small (minimum 10 rows required)\n"
    )


def test_registered_streaming_query_resumes_from_results_folder(run, table, tmp_path):
    for runs in (RUNS[:3], RUNS[2:4]):
        table(RUN_LOG_SCHEMA, runs).write.mode("overwrite").parquet(
            f"{tmp_path}/tables/run_log.parquet"
        )
        summary_df = run("query --name streams.stream_scaling_summary", "tables")
    assert_rows(summary_df, [(1, 4, 3, 10.0, 5.0, "b", 2.0)])
