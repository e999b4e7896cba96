"""Helpers for selecting and quoting columns whose names may contain any character."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, lit, transform
from pyspark.sql.types import DataType, NumericType, StringType, StructType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column named exactly ``name``."""
    return col(quoted(name))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal in a single call, regardless of the number of elements."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` as a new column that downstream filters won't re-evaluate.

    Spark inlines a projected expression into every filter that uses it, but not a generator.
    """
    return explode(array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` uses it inside a lambda."""
    return transform(array(expr), lambda bound: func(bound))[0]


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all integer, floating-point and decimal columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def require_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return ``names`` as a list, or raise ``ValueError`` if any are missing from ``df``."""
    names, available = list(names), set(df.columns)
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"Unknown columns: {', '.join(missing)}")
    return names


def type_name(data_type: str) -> str:
    """Return the type name used in reports, where ``timestamp_ntz`` appears as ``timestamp``."""
    return data_type.removesuffix("_ntz")


def type_kind(data_type: DataType) -> str:
    """Classify a data type as ``numeric``, ``string`` or ``other``."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "string" if isinstance(data_type, StringType) else "other"
