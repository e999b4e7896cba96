"""The retention job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tabulant.operators.storage import RETENTION_DAYS, StorageLayout, expired_files
from tabulant.sources.tables import write_table


def write_removal_list(
    listing: DataFrame,
    folder: str,
    as_of: datetime,
    days: int = RETENTION_DAYS,
    layout: StorageLayout = StorageLayout(),
) -> DataFrame:
    """Write a table of expired files, older than ``days``. Deletion is left to their owner."""
    return write_table(expired_files(listing, as_of, days, layout), folder)
