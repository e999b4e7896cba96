"""Column expressions for file names and sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    rint,
    substring_index,
    url_decode,
    when,
)

# Units for human-readable sizes, in increasing powers of 1024.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")


def file_extension(file_name: Column) -> Column:
    """Return the lowercase extension after the last dot, or null if there is no dot."""
    return when(file_name.contains("."), lower(substring_index(file_name, ".", -1)))


def decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI, preserving plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def file_name_from_uri(uri: Column) -> Column:
    """Extract the decoded file name from a URI."""
    return decode_uri(substring_index(uri, "/", -1))


def file_stem(file_name: Column) -> Column:
    """Strip the last extension, if any, from a file name."""
    return regexp_replace(file_name, r"\.[^.]*+\z", "")


def size_text(size_bytes: Column) -> Column:
    """Format a byte count, e.g. ``1.12 KB``. The unit is chosen before rounding half to even."""

    def format_in_unit(power: int) -> Column:
        hundredths = rint(size_bytes / 1024**power * 100).cast("bigint")
        int_part = (hundredths / 100).cast("bigint")
        fraction = (hundredths % 100).cast("string")
        return concat(
            int_part.cast("string"),
            lit("."),
            lpad(fraction, 2, "0"),
            lit(f" {SIZE_UNITS[power]}"),
        )

    formatted = when(size_bytes < 1024, format_in_unit(0))
    for power in range(1, len(SIZE_UNITS) - 1):
        formatted = formatted.when(
            size_bytes < 1024 ** (power + 1), format_in_unit(power)
        )
    return formatted.otherwise(format_in_unit(len(SIZE_UNITS) - 1))
