"""Date extraction from temporal or string columns, and timestamp prefixes for file names."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, substring, translate, trim, when
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tabulant.functions.columns import column

# Names of stored uploads and results are prefixed with their save time, such as 20240131_235959.
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
TIMESTAMP_PATTERN = "[0-9]{8}_[0-9]{6}"

_DATE_PATTERN = r"\A(?!0000)\d{4}(?:\z|-\d\d?(?:\z|-\d\d?(?:\z|[ T])))"


def extract_date(df: DataFrame, col_name: str) -> Column:
    """Convert column ``col_name`` to a date, returning null for invalid values.

    Strings must match ``yyyy-M-d``; any trailing time and time zone are ignored. A year or
    year-month alone resolves to the first day of that period.
    """
    if isinstance(
        df.schema[col_name].dataType, (DateType, TimestampType, TimestampNTZType)
    ):
        return column(col_name).cast("date")
    text = trim(column(col_name).cast("string"))
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a file name prefix. No time zone is applied, which avoids DST gaps."""
    return translate(substring(timestamp.cast("string"), 1, 19), " -:", "_")
