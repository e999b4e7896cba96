"""Table overview: schema, dimensions, data size and a row preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

from tabulant.functions.columns import (
    column,
    nested_literal,
    numeric_columns,
    quoted,
    text_columns,
    type_kind,
    type_name,
)
from tabulant.sources.tables import create_local_df

PREVIEW_ROWS = 10

# Assumed size in bytes of each fixed-width type.
_TYPE_BYTE_WIDTHS = {
    "boolean": 1,
    "byte": 1,
    "short": 2,
    "integer": 4,
    "float": 4,
    "date": 4,
    "long": 8,
    "double": 8,
    "decimal": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
}


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's 1-based ``position``, ``data_type`` and type category (``kind``)."""
    rows = [
        (
            field.name,
            position,
            type_name(field.dataType.simpleString()),
            type_kind(field.dataType),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "column_name string, position int, data_type string, kind string"
    return create_local_df(df.sparkSession, rows, schema)


def head(
    df: DataFrame, n: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, or in storage order if it is omitted."""
    return (df.orderBy(*map(column, order_by)) if order_by else df).limit(n)


def table_info(df: DataFrame) -> DataFrame:
    """Return a one-row summary of dimensions, column type counts, null presence and data size.

    Uses a single scan. ``data_bytes`` is the logical size of the non-null values, not their size
    on disk or in a cache.
    """
    num_columns = len(df.columns)
    return measure_table(df).select(
        "num_rows",
        lit(num_columns).alias("num_columns"),
        (col("num_rows") * num_columns).alias("total_cells"),
        lit(len(numeric_columns(df))).alias("numeric_columns"),
        lit(len(text_columns(df))).alias("string_columns"),
        exists("filled", lambda count: count < col("num_rows")).alias("has_nulls"),
        "data_bytes",
        "memory_mb",
    )


def measure_table(df: DataFrame) -> DataFrame:
    """Return one row with ``num_rows``, per-column non-null counts (``filled``) and data size."""
    widths = [
        _TYPE_BYTE_WIDTHS.get(field.dataType.typeName(), 0) for field in df.schema
    ]
    variable_bytes = [
        F.sum(_value_bytes(column(field.name), field.dataType))
        for field, width in zip(df.schema, widths)
        if not width
    ]
    counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    totals_df = df.agg(
        F.count("*").alias("num_rows"),
        expr(f"array({counts_sql})").cast("array<bigint>").alias("filled"),
        array(*variable_bytes).cast("array<bigint>").alias("varying"),
    )
    fixed_bytes = zip_with(
        "filled", nested_literal(widths, "array<bigint>"), lambda count, w: count * w
    )
    data_bytes = _array_sum(concat(fixed_bytes, "varying"))
    return totals_df.withColumns(
        {"data_bytes": data_bytes, "memory_mb": data_bytes / 1024**2}
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Return the size of a value in bytes, including nested data. Nulls yield null or 0."""
    if width := _TYPE_BYTE_WIDTHS.get(data_type.typeName()):
        return when(value.isNotNull(), width)
    # Unlike the general array case, this keeps codegen enabled for the whole aggregation.
    if data_type.simpleString() == "array<string>":
        return octet_length(concat_ws("", value))
    if isinstance(data_type, ArrayType):
        element_bytes = transform(
            value, lambda item: _value_bytes(item, data_type.elementType)
        )
        return _array_sum(element_bytes)
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, StructType):
        field_bytes = (
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(map(zeroifnull, field_bytes), lit(0).cast("bigint"))
    return octet_length(
        value if isinstance(data_type, BinaryType) else value.cast("string")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + zeroifnull(x))
