"""Streaming file validation and ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.types import StructType

from tabulant.functions.columns import column
from tabulant.functions.numbers import round_half_even
from tabulant.operators.series import with_period
from tabulant.operators.uploads import MAX_UPLOAD_BYTES, PASSED, precheck_uploads
from tabulant.sources.delimited_files import parse_delimited_files
from tabulant.streaming.sinks import (
    append,
    await_queries,
    upsert_aggregate,
    start_append_stream,
)


def route_uploads(
    uploads: DataFrame, folder: str, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Append uploads to ``passed`` or ``rejected``; return file and byte counts by day and outcome.

    Rejected uploads are recorded with their reason but without their body.
    """
    checked_df = precheck_uploads(uploads, max_bytes)
    is_valid = col("outcome") == PASSED
    counts = checked_df.groupBy(
        col("uploaded_at").cast("date").alias("uploaded_on"), "outcome"
    ).agg(count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    queries = [
        start_append_stream(checked_df.filter(is_valid), folder, "passed"),
        start_append_stream(
            checked_df.filter(~is_valid).drop("body"), folder, "rejected"
        ),
    ]
    try:
        return upsert_aggregate(
            counts, folder, "daily_counts", ["uploaded_on", "outcome"]
        )
    finally:
        await_queries(*queries)


def ingest_delimited_files(
    files: DataFrame,
    schema: StructType | str,
    folder: str,
    date_column: str,
    amount_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Append each file's typed rows to ``records``; return monthly totals grouped by ``by``.

    The totals are streamed from ``records``, so each file is parsed once and the totals always
    match the loaded data. ``num_rows`` counts all records and ``count`` counts non-null amounts.
    """
    parsed_df = parse_delimited_files(files, schema).filter(
        col("record_no").isNotNull()
    )
    keys = [*by, "year", "month"]
    amount = column(amount_column)
    totals = (
        with_period(append(parsed_df, folder, "records"), date_column, "monthly")
        .groupBy(*map(column, keys))
        .agg(
            count("*").alias("num_rows"),
            count(amount).alias("count"),
            round_half_even(zeroifnull(F.sum(amount)), 2).alias("total"),
        )
    )
    return upsert_aggregate(totals, folder, "monthly_totals", keys, section=col("year"))
