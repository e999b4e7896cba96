"""Inventory, usage and retention reports from a file listing of the service's storage.

A listing has ``entry_id``, ``file_path``, ``is_file``, ``size_bytes`` and ``modified_at``. Only
files directly inside the uploads or results folder are included.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    extract,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    struct,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from tabulant.functions.dates import TIMESTAMP_PATTERN, timestamp_ntz_literal
from tabulant.functions.files import size_text, file_stem
from tabulant.operators.joins import salted_join
from tabulant.operators.ranking import number_rows
from tabulant.operators.uploads import MAX_UPLOAD_BYTES
from tabulant.sources.results import RESULT_SUFFIX

RETENTION_DAYS = 7
# Suffix appended to the dataset name when saving a statistics report.
REPORT_SUFFIX = "_statistics"


@dataclass(frozen=True)
class StorageLayout:
    """Paths of the uploads and results folders, as they appear in the listing."""

    uploads: str = "data/uploads"
    results: str = "data/results"


def list_uploads(
    listing: DataFrame,
    layout: StorageLayout = StorageLayout(),
    max_bytes: int = MAX_UPLOAD_BYTES,
) -> DataFrame:
    """List uploads with their ``position`` (newest first), formatted size and size limit flag."""
    return _rank_by_recency(_files_in(listing, layout.uploads)).select(
        "entry_id",
        "position",
        _file_name().alias("file_name"),
        "file_path",
        "size_bytes",
        size_text(col("size_bytes")).alias("size_text"),
        (col("size_bytes") <= max_bytes).alias("within_size"),
        "modified_at",
    )


def list_results(
    listing: DataFrame, layout: StorageLayout = StorageLayout()
) -> DataFrame:
    """List JSON results, ranked newest first, with the ``base_name`` each was saved under."""
    is_json = col("file_path").endswith(".json") & ~col("file_path").endswith("/.json")
    return _rank_by_recency(_files_in(listing, layout.results).filter(is_json)).select(
        "entry_id",
        "position",
        _file_name().alias("file_name"),
        _base_name().alias("base_name"),
        "size_bytes",
        "modified_at",
    )


def match_reports(
    listing: DataFrame, layout: StorageLayout = StorageLayout()
) -> DataFrame:
    """Join uploads to their latest statistics report; set ``needs_report`` if missing or stale."""
    uploads = _files_in(listing, layout.uploads).withColumn(
        "stem", file_stem(_file_name())
    )
    base_name = col("base")
    reports = (
        _files_in(listing, layout.results)
        .filter(col("file_path").endswith(REPORT_SUFFIX + RESULT_SUFFIX))
        .withColumn("base", _base_name())
        .filter(base_name.endswith(REPORT_SUFFIX))
        .groupBy(left(base_name, length(base_name) - len(REPORT_SUFFIX)).alias("stem"))
        .agg(
            count("*").alias("report_count"),
            F.max(struct("modified_at", "entry_id")).alias("latest"),
        )
    )
    is_stale = col("latest.modified_at") < col("modified_at")
    return salted_join(uploads, reports, "stem", spread_by=col("entry_id")).select(
        "entry_id",
        _file_name().alias("file_name"),
        zeroifnull("report_count").alias("report_count"),
        col("latest.entry_id").alias("latest_report_id"),
        col("latest.modified_at").alias("latest_report_at"),
        coalesce(is_stale, lit(True)).alias("needs_report"),
    )


def expired_files(
    listing: DataFrame,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
    layout: StorageLayout = StorageLayout(),
) -> DataFrame:
    """List uploads and results modified more than ``retention_days`` before ``as_of``.

    Each row includes the file's age in days.
    """
    age = extract(lit("day"), timestamp_ntz_literal(as_of) - col("modified_at"))
    return (
        _managed_files(listing, layout)
        .filter(_is_expired(as_of, retention_days))
        .select("entry_id", "folder", "file_path", "size_bytes", age.alias("age_days"))
    )


def usage_by_day(
    listing: DataFrame,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
    layout: StorageLayout = StorageLayout(),
) -> DataFrame:
    """Aggregate file counts, sizes and reclaimable ``expired_bytes`` by folder and day."""
    size = col("size_bytes")
    return (
        _managed_files(listing, layout)
        .groupBy("folder", col("modified_at").cast("date").alias("modified_on"))
        .agg(
            count("*").alias("file_count"),
            F.sum(size).alias("total_bytes"),
            size_text(F.sum(size)).alias("total_text"),
            F.max(size).alias("largest_bytes"),
            F.sum(when(_is_expired(as_of, retention_days), size).otherwise(0)).alias(
                "expired_bytes"
            ),
        )
    )


def _is_in_folder(folder: str) -> Column:
    """Match files directly in ``folder``. The prefix filter is pushed down to the Parquet scan."""
    path = col("file_path")
    prefix = folder.rstrip("/") + "/"
    is_direct_child = ~substr(path, lit(len(prefix) + 1)).contains("/")
    return col("is_file") & path.startswith(prefix) & (path != prefix) & is_direct_child


def _files_in(listing: DataFrame, folder: str) -> DataFrame:
    files = listing.filter(_is_in_folder(folder))
    return files.select("entry_id", "file_path", "size_bytes", "modified_at")


def _managed_files(listing: DataFrame, layout: StorageLayout) -> DataFrame:
    is_upload = _is_in_folder(layout.uploads)
    return listing.filter(is_upload | _is_in_folder(layout.results)).withColumn(
        "folder", when(is_upload, "uploads").otherwise("results")
    )


def _file_name() -> Column:
    return substring_index("file_path", "/", -1)


def _base_name() -> Column:
    pattern = rf"(?s)\A{TIMESTAMP_PATTERN}_(.+){re.escape(RESULT_SUFFIX)}\z"
    return nullif(regexp_extract(_file_name(), pattern, 1), lit(""))


def _rank_by_recency(files: DataFrame) -> DataFrame:
    return number_rows(files, [desc("modified_at"), asc("entry_id")], "position")


def _is_expired(as_of: datetime, retention_days: int) -> Column:
    if retention_days < 0:
        raise ValueError("Retention can't be a negative number of days")
    return col("modified_at") < timestamp_ntz_literal(
        as_of - timedelta(days=retention_days)
    )
