"""Stored profiles and time series, updated incrementally without rereading earlier batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulant.operators.series import DEFAULT_PERIOD, merge_series, roll_up
from tabulant.operators.summary import (
    finish_summary,
    merge_summaries,
    mergeable_summary,
)
from tabulant.sources.running_table import IncrementalTable


class IncrementalProfile:
    """The profile of numeric ``columns`` over all batches added so far, stored at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] | None = None
    ):
        self._table = IncrementalTable(spark, path)
        self._columns = columns

    def add(self, batch_id: int, batch_df: DataFrame) -> bool:
        """Merge a batch into the profile idempotently. Return False if it was already added."""
        return self._table.merge(
            batch_id, mergeable_summary(batch_df, self._columns), merge_summaries
        )

    def read(self) -> DataFrame:
        """Return row and null counts, exact moments and approximate distinct counts per column."""
        return finish_summary(self._table.read())


class IncrementalSeries:
    """A time series rollup over all batches added so far, stored at ``path``.

    A batch rewrites only the year partitions it has rows for, including late-arriving rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str,
        value_column: str,
        period: str = DEFAULT_PERIOD,
        by: Sequence[str] = (),
    ):
        self._table = IncrementalTable(spark, path, section=col("year"))
        self._roll_up = (date_column, value_column, period, by)

    def add(self, batch_id: int, batch_df: DataFrame) -> bool:
        """Upsert a batch's period aggregates. Return False if it was already added."""
        return self._table.merge(
            batch_id, roll_up(batch_df, *self._roll_up), merge_series
        )

    def read(self) -> DataFrame:
        """Return ``total``, ``average`` and ``count`` per group and period."""
        return self._table.read()
