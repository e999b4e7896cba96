"""Strict parsing of string fields into typed values.

Spark's casts trim spaces and accept forms such as ``1d``, ``yes`` or ``2024``, which would let
malformed fields pass. Strings must match the target type's pattern before they are cast, which
also mostly avoids the slow failure path of ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_and, when, zeroifnull

from tabulant.functions.columns import nested_literal, type_name

_INTEGER_PATTERN = r"[+-]?\d++"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Regex for each type, ordered from the narrowest type to the widest.
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d",
    "boolean": "(?i:true|false)",
}
PLAIN_DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"

# Stricter patterns that guarantee the cast succeeds. They exclude leap days and the longest integers.
_SAFE_DATE_PATTERN = (
    r"[1-9]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
SAFE_CAST_PATTERNS = TYPE_PATTERNS | {
    "int": r"[+-]?\d{1,9}+",
    "bigint": r"[+-]?\d{1,18}+",
    "date": _SAFE_DATE_PATTERN,
    "timestamp_ntz": _SAFE_DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}

TYPE_BITS = {name: 1 << index for index, name in enumerate(TYPE_PATTERNS)}


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse(text: Column, data_type: str, pattern: str | None = None) -> Column:
    """Parse ``text`` as ``data_type``, or return null. ``pattern`` restricts the accepted format."""
    if data_type == "string":
        return text
    if data_type not in TYPE_PATTERNS:
        raise ValueError(
            f"Cannot parse text as {data_type}; use string or {', '.join(TYPE_PATTERNS)}"
        )
    return when(
        matches_pattern(text, pattern or TYPE_PATTERNS[data_type]),
        text.try_cast(data_type),
    )


def compatible_types(text: Column) -> Column:
    """Return a bitmask of the types ``text`` can be parsed as; use ``bit_and`` to combine rows."""
    bits = TYPE_BITS
    as_bigint = text.try_cast("bigint")
    integer_types = (
        when(
            as_bigint.between(-(2**31), 2**31 - 1),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .when(as_bigint.isNotNull(), bits["bigint"] | bits["double"])
        .otherwise(bits["double"])
    )
    return (
        when(matches_pattern(text, _INTEGER_PATTERN), integer_types)
        .when(matches_pattern(text, TYPE_PATTERNS["double"]), bits["double"])
        .when(parse(text, "date").isNotNull(), bits["date"])
        .when(parse(text, "timestamp_ntz").isNotNull(), bits["timestamp_ntz"])
        .when(matches_pattern(text, TYPE_PATTERNS["boolean"]), bits["boolean"])
        .otherwise(0)
    )


def narrowest_type(type_mask: int) -> str:
    """Return the narrowest type in a ``compatible_types`` bitmask, falling back to string."""
    return next((name for name, bit in TYPE_BITS.items() if bit & type_mask), "string")


def common_type(text: Column) -> Column:
    """Aggregate to the name of the narrowest type compatible with all non-null values."""
    names = [
        type_name(narrowest_type(type_mask)) for type_mask in range(1 << len(TYPE_BITS))
    ]
    common_mask = bit_and(when(text.isNotNull(), compatible_types(text)))
    return nested_literal(names, "array<string>")[zeroifnull(common_mask)]
