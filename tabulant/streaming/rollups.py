"""Streaming time series and profiles. State holds one small row per group, never the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabulant.operators.series import parts_of, roll_up
from tabulant.operators.summary import MOMENTS, summarize
from tabulant.streaming.sinks import upsert_aggregate


def maintain_series(
    stream_df: DataFrame,
    folder: str,
    date_column: str,
    value_column: str,
    period: str = "daily",
    by: Sequence[str] = (),
) -> DataFrame:
    """Update and return the ``series`` table, the ``roll_up`` of all rows received so far."""
    series = roll_up(stream_df, date_column, value_column, period, by)
    return upsert_aggregate(
        series, folder, "series", [*by, *parts_of(period)], section=col("year")
    )


def maintain_profile(
    stream_df: DataFrame,
    folder: str,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Update and return the ``profile`` table: missing counts and moments per group and column."""
    keys = [*by, "column_name"]
    profile = summarize(stream_df, columns, by).select(
        *keys, "num_rows", "missing_count", *MOMENTS
    )
    return upsert_aggregate(profile, folder, "profile", keys)
