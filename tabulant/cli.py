"""Command-line interface: ``tabulant JOB DATASET [options]``.

Each job takes the loaded dataset, the results folder and its own options, and returns a DataFrame.
Unset options are omitted from the call, so the library's defaults apply.
"""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabulant.operators.frequency import top_values
from tabulant.operators.series import PERIOD_PARTS
from tabulant.operators.validation import require_valid_dataset
from tabulant.plans.file_jobs import run_model_job
from tabulant.plans.guided import STAGES, AnalysisOptions, analyze
from tabulant.plans.ingest import describe_folder, load_folder, take_in_uploads
from tabulant.plans.outcome import JobResult
from tabulant.plans.preview import preview_table
from tabulant.plans.retention import write_removal_list
from tabulant.plans.scaling import report_scaling
from tabulant.plans.statistics import report_statistics
from tabulant.plans.timing import Job, RunLog
from tabulant.sources.readers import FORMATS, load_dataset
from tabulant.sources.results import ResultStore
from tabulant.sources.tables import write_table

MAX_DISPLAY_ROWS = 100

# Capturing the Python call site of every expression takes longer than running a small job.
_SPARK_CONF = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

_OPTIONS = {
    "label": {"required": True, "help": "the numeric column to predict"},
    "features": {"nargs": "+", "help": "default: the first three numeric columns"},
    "key": {
        "help": "split by this column, the same way on every run; default: at random"
    },
    "k": {"type": int, "help": "the number of clusters, 2 to 10"},
    "columns": {"nargs": "+", "help": "default: all text columns"},
    "source": {"required": True, "help": "the column of delimited items, or of arrays"},
    "separator": {"help": "what stands between items; default: a comma"},
    "min-support": {
        "type": float,
        "help": "the least share of baskets with an itemset",
    },
    "min-confidence": {"type": float, "help": "the least confidence of a rule"},
    "date-column": {"required": True, "help": "a date, a timestamp or date text"},
    "value-column": {"required": True, "help": "the numbers to add up"},
    "period": {"choices": PERIOD_PARTS},
    "stop-after": {"choices": STAGES},
    "predict": {
        "help": "time a linear regression of this column; default: time k-means"
    },
    "test-id": {
        "required": True,
        "type": int,
        "help": "shared by the runs of one scaling test",
    },
    "log": {
        "required": True,
        "help": "the Parquet table that the runs are appended to",
    },
    "folder": {"required": True, "help": "a new folder to write to"},
    "max-bytes": {"type": int, "help": "the largest upload that is kept"},
    "as-of": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "when ages are taken",
    },
    "days": {"type": int, "help": "how long files are retained"},
    "name": {
        "required": True,
        "help": "its module and name, such as profiling.numeric_stats",
    },
}


class _Request(NamedTuple):
    """The dataset and results folder specified on the command line."""

    spark: SparkSession
    dataset: str
    format: str | None
    schema: str | None
    results: str

    @property
    def name(self) -> str:
        return PurePosixPath(self.dataset).stem

    def load(self) -> DataFrame:
        return load_dataset(self.spark, self.dataset, self.format, self.schema)

    def store(self) -> ResultStore:
        return ResultStore(self.spark, self.results)


class _Command(NamedTuple):
    purpose: str
    run: Callable[..., DataFrame]
    options: Sequence[str] = ()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    command = _COMMANDS[options.pop("job")]
    output = options.pop("output")
    spark = (
        SparkSession.builder.appName("tabulant").config(map=_SPARK_CONF).getOrCreate()
    )
    request = _Request(spark, *(options.pop(name) for name in _Request._fields[1:]))
    try:
        result_df = command.run(request, **options)
    except ValueError as error:
        parser.exit(1, f"tabulant: {error}\n")
    (write_table(result_df, output) if output else result_df).show(
        MAX_DISPLAY_ROWS, truncate=60
    )


def _with_saved_results(
    job: Callable[..., JobResult], validate: bool = True
) -> Callable[..., DataFrame]:
    def run(request: _Request, **options) -> DataFrame:
        df = require_valid_dataset(request.load()) if validate else request.load()
        result = job(df, request.store(), **options)
        print(f"Saved {request.results}/{result.name}")
        return result.table

    return run


def _plain(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda request, **options: job(request.load(), **options)


def _with_dataset_path(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda request, **options: job(request.spark, request.dataset, **options)


def _model_handler(job: str) -> Callable[..., DataFrame]:
    return _with_saved_results(partial(run_model_job, job=job))


def _run_statistics(request: _Request) -> DataFrame:
    return _with_saved_results(report_statistics)(request, dataset_name=request.name)


def _analyze(request: _Request, stop_after: str = STAGES[-1], **choices) -> DataFrame:
    spark = request.spark
    source = request.dataset
    options = AnalysisOptions(**choices)
    return analyze(
        spark, source, options, request.results, stop_after, request.name, request.load
    )


def _timed_run(
    request: _Request, log: str, test_id: int, predict: str | None = None, **choices
) -> DataFrame:
    name, label = ("regression", {"label": predict}) if predict else ("clustering", {})
    job = Job(
        name,
        lambda df: run_model_job(df, request.store(), name, **label, **choices).table,
    )
    run_log = RunLog(request.spark, log)
    run_log.time(lambda: require_valid_dataset(request.load()), job, test_id)
    return run_log.read(test_id)


def _query(request: _Request, name: str) -> DataFrame:
    try:
        query = pkgutil.resolve_name(f"tabulant.queries.{name}")
    except AttributeError:
        raise ValueError(f"Unknown query: {name}") from None
    accepts_folder = "folder" in inspect.signature(query).parameters
    folder_kwargs = {"folder": f"{request.results}/{name}"} if accepts_folder else {}
    return query(request.spark, request.dataset, **folder_kwargs)


_COMMANDS = {
    "preview": _Command(
        "size, volume, types, gaps and first values", _plain(preview_table)
    ),
    "columns": _Command(
        "unite the columns of many files",
        _with_dataset_path(describe_folder),
        ["folder"],
    ),
    "load": _Command(
        "make one typed table of many files",
        _with_dataset_path(load_folder),
        ["folder"],
    ),
    "statistics": _Command("save a report on all columns", _run_statistics),
    "top-values": _Command("the most frequent values", _plain(top_values), ["columns"]),
    "regression": _Command(
        "fit and test a linear model",
        _model_handler("regression"),
        ["label", "features", "key"],
    ),
    "forest": _Command(
        "fit and test a random forest",
        _model_handler("forest"),
        ["label", "features", "key"],
    ),
    "clustering": _Command(
        "find and score clusters", _model_handler("clustering"), ["features", "k"]
    ),
    "rules": _Command(
        "mine association rules",
        _model_handler("rules"),
        ["source", "separator", "min-support", "min-confidence"],
    ),
    "series": _Command(
        "roll a column up by day, month or year",
        _model_handler("series"),
        ["date-column", "value-column", "period"],
    ),
    "analyze": _Command(
        "validate, preview, profile and model; resumes after a stop",
        _analyze,
        ["label", "features", "key", "k", "stop-after"],
    ),
    "timed-run": _Command(
        "time a model job on this application's cores, as one run of a scaling test",
        _timed_run,
        ["log", "test-id", "predict", "features"],
    ),
    "scaling-report": _Command(
        "judge the tests in a run log",
        _with_saved_results(report_scaling, validate=False),
    ),
    "intake": _Command(
        "check and keep a table of uploads",
        _plain(take_in_uploads),
        ["folder", "max-bytes"],
    ),
    "retention": _Command(
        "list the expired files of a storage listing",
        _plain(write_removal_list),
        ["folder", "as-of", "days"],
    ),
    "query": _Command(
        "run a standing query on the folder of its tables", _query, ["name"]
    ),
}


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("dataset", help="a file, folder or glob")
    common.add_argument(
        "--format", choices=FORMATS, help="default: by the dataset's suffix"
    )
    common.add_argument(
        "--schema", help="column names and types as DDL; default: inferred"
    )
    common.add_argument(
        "--results", default="results", help="the folder of saved results"
    )
    common.add_argument(
        "--output", help="also write the whole table to this new Parquet folder"
    )
    parser = argparse.ArgumentParser(
        prog="tabulant", description="Profile and model tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(name, parents=[common], help=command.purpose)
        for option in command.options:
            subparser.add_argument(
                f"--{option}", default=argparse.SUPPRESS, **_OPTIONS[option]
            )
    return parser
