"""Parse JSON with an unknown schema one nesting level at a time, using Spark's built-in parser.

When the target type is string, the parser returns strings unquoted and other values as JSON, so
``"12"`` and ``12`` would be indistinguishable. Every string is therefore first prefixed with a
marker. In this module, a *value* is text in that encoding: a string if it starts with the marker,
otherwise compact JSON whose nested strings are still marked.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    forall,
    from_json,
    lit,
    map_entries,
    map_keys,
    overlay,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)

from tabulant.functions.columns import bind
from tabulant.functions.delimited import BYTE_ORDER_MARK
from tabulant.functions.parsing import parse

KIND_BITS = {
    "bigint": 1,
    "double": 2,
    "boolean": 4,
    "array": 8,
    "struct": 16,
    "string": 32,
}

_MAX_SPLIT_DEPTH = 16
_STRING_MARKER = "'"
_STRING_TAIL_PATTERN = r'((?s)[^"\\]*+(?:\\.[^"\\]*+)*+"?+)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    "maxStringLen": str(2**31 - 1),
}
# Spark's parser stops after the first value. Appending this sentinel key forces it to read the
# entire input. The key is random so that no input can forge it.
_SENTINEL = uuid.uuid4().hex


def mark_strings(document: Column) -> Column:
    """Prefix every string in a JSON document with the marker, without affecting validity."""
    return regexp_replace(document, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1')


def parse_strict(document: Column, data_type: str) -> Column:
    """Parse JSON as ``data_type``; return null unless it is exactly one valid value of that type."""
    envelope = concat(
        lit('{"sealed": {"": '), document, lit(f', "{_SENTINEL}": null}}}}')
    )
    parsed = from_json(
        envelope,
        f"sealed map<string, {data_type}>, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    return bind(
        parsed,
        lambda result: when(
            result.damaged.isNull() & (map_keys(result.sealed) == lit(["", _SENTINEL])),
            result.sealed[""],
        ),
    )


def parse_object_array(document: Column) -> Column:
    """Parse exactly one JSON array of objects into values; return null for any other input."""
    return objects_or_null(parse_strict(mark_strings(document), "array<string>"))


def split_array_chunks(document: Column, num_objects: int) -> Column:
    """Split a JSON array string into chunks of ``num_objects`` objects without parsing it.

    Any remainder that is malformed or too deeply nested to split stays in the last chunk. The array
    is valid if and only if every ``chunk_to_array`` result is. A leading BOM is dropped.
    """
    token = r'[^"{}\[\]]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    content = f"(?:{token})*+"
    for _ in range(_MAX_SPLIT_DEPTH):
        content = rf"(?:{token}|[{{\[]{content}[}}\]])*+"
    chunk = rf"(?:\s*+[\[,]\s*+\{{{content}\}}){{{num_objects}}}+\s*+(?=,\s*+\{{)"
    return regexp_extract_all(
        document, lit(rf"(?s)\G(?:\A{BYTE_ORDER_MARK})?+({chunk}|.++)")
    )


def chunk_to_array(chunk: Column, is_first: Column, is_last: Column) -> Column:
    """Convert a chunk from ``split_array_chunks`` into a standalone JSON array string."""
    prefixed = when(is_first, chunk).otherwise(overlay(chunk, lit("["), 1))
    return concat(prefixed, when(is_last, "").otherwise("]"))


def objects_or_null(values: Column) -> Column:
    """Return ``values`` if every element is a JSON object, otherwise null."""
    return bind(
        values, lambda items: when(forall(items, lambda v: v.startswith("{")), items)
    )


def members(value: Column) -> Column:
    """Return an object's (key, value) pairs in order, or null for non-objects.

    Duplicate keys keep only their last occurrence.
    """

    def deduplicate(entries: Column, keys: Column) -> Column:
        deduped = F.filter(
            entries,
            lambda e, i: ~array_contains(F.slice(keys, i + 2, size(keys)), e.key),
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduped
        )

    return bind(
        members_with_duplicates(value),
        lambda entries: deduplicate(entries, entries.key),
    )


def members_with_duplicates(value: Column) -> Column:
    """Return an object's (key, value) pairs like ``members``, but keep duplicate keys."""
    return transform(
        map_entries(_as_map(value)),
        lambda entry: F.struct(
            string_value(entry.key).alias("key"), entry.value.alias("value")
        ),
    )


def extract_values(value: Column, keys: list[str]) -> Column:
    """Extract an object's values for ``keys`` as an array; non-objects yield nulls."""
    schema = ", ".join(
        "`{}` string".format(_STRING_MARKER + key.replace("`", "``")) for key in keys
    )
    parsed = from_json(when(value.startswith("{"), value), schema, _STRICT_JSON_OPTIONS)
    positional_fields = ", ".join(f"f{i}: string" for i in range(len(keys)))
    return bind(
        parsed.cast(f"struct<{positional_fields}>"),
        lambda struct: array(*(struct[f"f{i}"] for i in range(len(keys)))),
    )


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for non-arrays."""
    return from_json(
        when(value.startswith("["), value), "array<string>", _STRICT_JSON_OPTIONS
    )


def kind(value: Column) -> Column:
    """Return the ``KIND_BITS`` flag, or 0 for null. Only 64-bit integer literals are bigint."""
    return (
        when(value.isNull(), 0)
        .when(value.startswith(_STRING_MARKER), KIND_BITS["string"])
        .when(value.startswith("{"), KIND_BITS["struct"])
        .when(value.startswith("["), KIND_BITS["array"])
        .when(value.isin("true", "false"), KIND_BITS["boolean"])
        .when(parse(value, "bigint").isNotNull(), KIND_BITS["bigint"])
        .otherwise(KIND_BITS["double"])
    )


def resolve_type(kind_mask: Column) -> Column:
    """Resolve a kind bitmask to a type: double for mixed numbers, string for other mixes or 0."""
    resolved = when(kind_mask == KIND_BITS["bigint"] | KIND_BITS["double"], "double")
    for kind_name, bit in KIND_BITS.items():
        resolved = resolved.when(kind_mask == bit, kind_name)
    return resolved.otherwise("string")


def string_value(value: Column) -> Column:
    """Return a string without its marker, or null for non-strings."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def number(value: Column) -> Column:
    """Return a double, or null for non-numbers. The parser quotes numbers that overflow a double."""
    return when(value.rlike(r'\A[-\d"]'), btrim(value, lit('"')).try_cast("double"))


def to_display_string(value: Column) -> Column:
    """Return a string's content, or any other value as compact JSON, with markers removed."""
    unmarked = regexp_replace(value, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1')
    return coalesce(string_value(value), unmarked)


def _as_map(value: Column) -> Column:
    return from_json(
        when(value.startswith("{"), value), "map<string, string>", _STRICT_JSON_OPTIONS
    )
