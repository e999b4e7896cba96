"""A resumable analysis pipeline that runs from dataset validation through model training."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulant.functions.columns import type_name
from tabulant.operators.features import cast_mostly_numeric_columns, select_features
from tabulant.operators.kmeans import DEFAULT_K, require_k
from tabulant.operators.overview import head
from tabulant.operators.storage import REPORT_SUFFIX
from tabulant.operators.validation import get_shape_error
from tabulant.plans.models import (
    CLUSTERING_BASE_NAME,
    linear_base_name,
    run_kmeans,
    run_linear_regression,
)
from tabulant.plans.statistics import report_statistics
from tabulant.sources.folders import file_signature
from tabulant.sources.readers import load_dataset
from tabulant.sources.results import ResultStore
from tabulant.sources.tables import create_local_df, write_table

STAGES = ("validate", "preview", "statistics", "regression", "clustering")

_SCHEMA = """stage_no int, stage string, status string, rows_used bigint, executions int,
             score double"""


@dataclass(frozen=True)
class AnalysisOptions:
    """User-selected options. Without ``features``, each model uses the first numeric columns.

    String columns with mostly numeric values are cast to numbers. The rest are categorical and
    may be features but not the label. ``key`` makes the regression's train/test split reproducible.
    ``order_by`` names columns that sort the preview and are excluded from the analysis.
    """

    label: str
    features: Sequence[str] | None = None
    k: int = DEFAULT_K
    key: str | None = None
    order_by: Sequence[str] = ()


class _Progress(NamedTuple):
    status: str
    rows_used: int = 0
    executions: int = 0
    score: float | None = None


def analyze(
    spark: SparkSession,
    source: str,
    choices: AnalysisOptions,
    results_folder: str,
    stop_after: str = STAGES[-1],
    dataset_name: str = "dataset",
    load: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Run the ``STAGES`` that have no saved result for ``choices`` yet, up to ``stop_after``.

    The files at ``source`` are loaded once, using ``load`` or else the reader for their extension.
    The first stage writes the typed table to ``results_folder`` for later stages and runs to reuse.
    Using that folder with different or modified files raises ``ValueError``. Each stage saves its
    result before the next begins, so completed stages survive a restart, and changing options only
    refits the affected models.

    Returns one row per stage: ``status`` (``done``, ``failed``, ``skipped`` after a failure or
    ``pending`` after a stop), ``rows_used``, completed ``executions`` across all runs, and a
    model's ``score``: r2 on the test set, or the silhouette.
    """
    if stop_after not in STAGES:
        raise ValueError(f"Unknown stage {stop_after!r}; use {', '.join(STAGES)}")
    require_k(choices.k)
    load = load or partial(load_dataset, spark, source)
    store = ResultStore(spark, results_folder)
    analysis = _Analysis(
        spark, file_signature(spark, source), load, choices, store, dataset_name
    )
    rows, progress_override = [], None
    for stage_no, stage in enumerate(STAGES, start=1):
        progress = progress_override or getattr(analysis, stage)()
        rows.append((stage_no, stage, *progress))
        if progress.status == "failed":
            progress_override = _Progress("skipped")
        elif progress.status == "done" and stage == stop_after:
            progress_override = _Progress("pending")
    return create_local_df(spark, rows, _SCHEMA)


@dataclass
class _Analysis:
    """Pipeline implementation with one method for each of the ``STAGES``."""

    spark: SparkSession
    signature: dict[str, int]
    load: Callable[[], DataFrame]
    choices: AnalysisOptions
    store: ResultStore
    name: str

    def validate(self) -> _Progress:
        result, executions = self._ensure(
            f"{self.name}_validation", self._store_and_validate
        )
        if result.get("source") != self.signature:
            raise ValueError(
                f"{self.store.path} holds results of other files; choose a new folder"
            )
        return _Progress(
            "failed" if result["problem"] else "done", result["num_rows"], executions
        )

    def preview(self) -> _Progress:
        result, executions = self._ensure(f"{self.name}_preview", self._save_preview)
        return _Progress("done", result["num_rows"], executions)

    def statistics(self) -> _Progress:
        result, executions = self._ensure(
            self.name + REPORT_SUFFIX,
            lambda: report_statistics(self._data, self.store, self.name),
        )
        return _Progress("done", result["size"]["table"]["num_rows"], executions)

    def regression(self) -> _Progress:
        label = self.choices.label
        split_key = self.choices.key
        features = select_features(self._numbers, self.choices.features, label)
        result, executions = self._ensure(
            linear_base_name(label),
            lambda: run_linear_regression(
                self._numbers, self.store, label, features, split_key
            ),
            features=features,
            split_key=split_key,
        )
        rows_used = result["training_samples"] + result["test_samples"]
        return _Progress("done", rows_used, executions, result["metrics"]["r2"])

    def clustering(self) -> _Progress:
        features = select_features(self._numbers, self.choices.features)
        k = self.choices.k
        result, executions = self._ensure(
            CLUSTERING_BASE_NAME,
            lambda: run_kmeans(self._numbers, self.store, features, k),
            features=features,
            k=k,
        )
        return _Progress(
            "done", result["total_samples"], executions, result["silhouette"]
        )

    def _ensure(
        self, base: str, run: Callable[[], object], **expected_params
    ) -> tuple[dict, int]:
        """Return the latest ``base`` result matching ``expected_params``, and the match count.

        If nothing matches, first call ``run``, which must save a matching result.
        """

        def load_matching_results() -> list[dict]:
            results = map(self.store.load, self.store.names(base))
            return [
                result
                for result in results
                if expected_params.items() <= result.items()
            ]

        if not load_matching_results():
            run()
        matches = load_matching_results()
        return matches[-1], len(matches)

    def _store_and_validate(self) -> None:
        if not self.store.is_empty():
            raise ValueError(
                f"{self.store.path} holds other results; choose a new folder"
            )
        table_name = f"dataset-{uuid.uuid4().hex}.parquet"
        stored_df = write_table(self.load(), f"{self.store.path}/{table_name}")
        num_rows = stored_df.count()
        num_columns = len(stored_df.columns) - len(self.choices.order_by)
        validation = {
            "problem": get_shape_error(num_rows, num_columns),
            "num_rows": num_rows,
            "num_columns": num_columns,
            "source": self.signature,
            "table": table_name,
            "schema": stored_df.schema.jsonValue(),
            "order_by": self.choices.order_by,
        }
        self.store.save(f"{self.name}_validation", validation)

    def _save_preview(self) -> None:
        order_by = self._validation["order_by"]
        head_df = head(self._stored, order_by=order_by).drop(*order_by)
        preview = {
            "num_rows": self._validation["num_rows"],
            "types": {name: type_name(data_type) for name, data_type in head_df.dtypes},
            "first_records": [row.asDict(recursive=True) for row in head_df.collect()],
        }
        self.store.save(f"{self.name}_preview", preview)

    @cached_property
    def _validation(self) -> dict:
        return self.store.load(self.store.names(f"{self.name}_validation")[-1])

    @cached_property
    def _stored(self) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._validation["schema"]))
        return reader.parquet(f"{self.store.path}/{self._validation['table']}")

    @cached_property
    def _data(self) -> DataFrame:
        return self._stored.drop(*self._validation["order_by"])

    @cached_property
    def _numbers(self) -> DataFrame:
        selected_cols = [self.choices.label, *(self.choices.features or ())]
        return cast_mostly_numeric_columns(self._data, selected_cols)
