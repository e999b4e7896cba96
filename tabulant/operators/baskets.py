"""Build market baskets: rows with ``items``, a sorted array of distinct strings."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    collect_set,
    sort_array,
    split,
    transform,
    trim,
)
from pyspark.sql.types import ArrayType, StringType

from tabulant.functions.columns import column, require_columns

ITEMS = "items"


def baskets_from_column(
    df: DataFrame, source_col: str, separator: str = ","
) -> DataFrame:
    """Build one basket per row with a non-null ``source_col``, keeping empty and duplicate baskets.

    Strings are split on ``separator``; items are trimmed of spaces and dropped if empty. For
    arrays, non-null elements are used as is.
    """
    require_columns(df, [source_col])
    data_type = df.schema[source_col].dataType
    if isinstance(data_type, StringType):
        raw_items = split(column(source_col), re.escape(separator))
        items = array_remove(transform(raw_items, lambda item: trim(item)), "")
    elif isinstance(data_type, ArrayType):
        items = array_compact(column(source_col).cast("array<string>"))
    else:
        raise ValueError(
            f"{source_col} must be delimited text or an array, not {data_type.typeName()}"
        )
    baskets = df.filter(column(source_col).isNotNull())
    return baskets.withColumn(ITEMS, sort_array(array_distinct(items)))


def baskets_from_rows(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Group a table with one row per item into one basket per non-null ``basket_col`` key.

    Null items are dropped, so a basket may be empty. If a basket can have a very large number of
    distinct items, apply ``nullify_rare_items`` first to limit its size.
    """
    items = sort_array(collect_set(column(item_col).cast("string")))
    return (
        df.filter(column(basket_col).isNotNull())
        .groupBy(column(basket_col))
        .agg(items.alias(ITEMS))
    )
