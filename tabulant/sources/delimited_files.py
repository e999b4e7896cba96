"""Parse delimited text files stored one per row, each with its own separator and column order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    lit,
    posexplode_outer,
    size,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from tabulant.functions import delimited
from tabulant.functions.columns import to_struct_type, evaluate_once
from tabulant.functions.delimited import apply_with_separator
from tabulant.functions.parsing import PLAIN_DECIMAL_PATTERN, parse


def split_into_records(files: DataFrame) -> DataFrame:
    """Split each ``body`` into a header and records.

    Adds ``is_tab``, ``header`` (the column names), ``records`` (the text of each record after the
    header) and ``open_quote`` (whether the text ends inside a quoted field). A file is
    tab-separated if its header contains a tab.
    """
    has_tab = delimited.header_has_tab(col("_text"))
    is_tab = col("is_tab")
    all_records = col("_all_records")
    return (
        files.withColumn("_text", delimited.strip_byte_order_mark(col("body")))
        .withColumn("is_tab", has_tab)
        .withColumn(
            "_all_records",
            evaluate_once(
                apply_with_separator(is_tab, delimited.records, col("_text"))
            ),
        )
        .withColumns(
            {
                "header": apply_with_separator(
                    is_tab, delimited.fields, get(all_records, 0)
                ),
                "records": F.slice(all_records, 2, size(all_records)),
                "open_quote": apply_with_separator(
                    is_tab,
                    delimited.has_open_quote,
                    try_element_at(all_records, lit(-1)),
                ),
            }
        )
        .drop("_text", "_all_records")
    )


def parse_delimited_files(
    files: DataFrame, schema: StructType | str, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return one typed row per record, with ``keep``, ``record_no`` and the file's ``separator``.

    Fields are resolved by header name. Empty, missing or unparseable fields are null; doubles must
    be plain decimals. A file with an unclosed quote yields no records, since record boundaries are
    ambiguous. A file without records produces one row with a null ``record_no``, so it can still
    be tracked. No shuffle is required, and ``files`` may be a streaming DataFrame.
    """
    struct = to_struct_type(schema)
    header_positions = array(
        *(array_position("header", name).cast("int") - 1 for name in struct.names)
    )
    parseable_records = when(~col("open_quote"), col("records"))
    records = (
        split_into_records(files)
        .withColumn("_places", header_positions)
        .select(
            *keep,
            "is_tab",
            "_places",
            posexplode_outer(parseable_records).alias("_index", "_record"),
        )
        .withColumn(
            "_fields",
            apply_with_separator(col("is_tab"), delimited.fields, col("_record")),
        )
    )

    def parse_field(position: int) -> Column:
        data_type = struct[position].dataType.simpleString()
        text = expr(f"nullif(get(_fields, _places[{position}]), '')")
        return parse(
            text, data_type, PLAIN_DECIMAL_PATTERN if data_type == "double" else None
        )

    return records.select(
        *keep,
        (col("_index") + 1).alias("record_no"),
        when(col("is_tab"), "tab").otherwise("comma").alias("separator"),
        *(
            parse_field(position).alias(name)
            for position, name in enumerate(struct.names)
        ),
    )
