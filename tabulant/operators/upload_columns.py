"""Column previews and profiles of all accepted uploads in one job, with a schema per file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    bool_and,
    col,
    collect_list,
    count_distinct,
    least,
    lit,
    map_from_entries,
    posexplode_outer,
    row_number,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
)

from tabulant.functions import delimited, json_text
from tabulant.functions.parsing import PLAIN_DECIMAL_PATTERN, common_type, parse
from tabulant.operators.overview import PREVIEW_ROWS
from tabulant.operators.summary import moments
from tabulant.operators.uploads import (
    CHUNK_RECORDS,
    PASSED,
    chunk_uploads,
    parse_chunks,
)
from tabulant.operators.validation import MIN_COLUMNS, MIN_ROWS
from tabulant.workspace import shuffle_partitions

_COLUMN_KEY = ("upload_id", "position", "column_name")


def preview_uploads(
    prechecked_df: DataFrame,
    count: int = PREVIEW_ROWS,
    chunk_records: int = CHUNK_RECORDS,
) -> DataFrame:
    """Return the type, null flag and first values of each column of every accepted upload."""
    preview_entries = collect_list(when(col("row") < count, struct("row", "text")))
    agg_exprs = {
        "data_type": common_type(col("text")),
        "early": map_from_entries(preview_entries),
    }
    row_indices = sequence(lit(0), least("num_rows", lit(count)) - 1)
    return _aggregate_per_column(
        _explode_cells(prechecked_df, chunk_records), agg_exprs
    ).select(
        *_COLUMN_KEY,
        "data_type",
        "num_rows",
        (col("null_count") > 0).alias("has_nulls"),
        transform(row_indices, lambda row_index: col("early")[row_index]).alias(
            "first_values"
        ),
    )


def profile_uploads(
    prechecked_df: DataFrame, chunk_records: int = CHUNK_RECORDS
) -> DataFrame:
    """Return the null count, distinct count and moments of each column of every accepted upload.

    Distinct values are compared as text. A column ``is_numeric`` if it has non-null values and all
    of them are plain decimals. Moments are null for other columns.
    """
    is_numeric = (F.count("text") > 0) & (F.count("number") == F.count("text"))
    agg_exprs = {"unique_values": count_distinct("text"), "is_numeric": is_numeric}
    agg_exprs |= {
        name: when(is_numeric, expr) for name, expr in moments(col("number")).items()
    }
    numeric_value = parse(col("text"), "double", PLAIN_DECIMAL_PATTERN)
    cells_df = _explode_cells(prechecked_df, chunk_records).withColumn(
        "number", numeric_value
    )
    return _aggregate_per_column(cells_df, agg_exprs).select(
        *_COLUMN_KEY, "num_rows", "null_count", *agg_exprs
    )


def _explode_cells(prechecked_df: DataFrame, chunk_records: int) -> DataFrame:
    """Return one row per cell, with its ``text`` and zero-based ``row`` and ``place`` indices.

    ``text`` is null for empty or missing values. Chunks are repartitioned before exploding so that
    a large file is spread across all tasks. A chunk or record without cells yields a placeholder
    with a null column name, so that it is still counted.
    """
    passed_df = prechecked_df.filter(col("outcome") == PASSED)
    chunks_df = chunk_uploads(
        passed_df.select("upload_id", "suffix", "outcome", "body"), chunk_records
    )
    chunk_index = F.expr(f"first_row div {chunk_records}")
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(prechecked_df.sparkSession), "upload_id", chunk_index
    )
    record = col("record")
    fields = delimited.apply_with_separator(col("is_tab"), delimited.fields, record)
    json_cells = transform(
        json_text.members(record),
        lambda member: member.withField(
            "value", json_text.to_display_string(member.value)
        ),
    )
    delimited_cells = arrays_zip(col("names").alias("key"), fields.alias("value"))
    cells = when(col("suffix") == "json", json_cells).otherwise(delimited_cells)
    passthrough_cols = ("upload_id", "suffix", "well_formed")
    return (
        parse_chunks(repartitioned_df)
        .select(
            *passthrough_cols,
            "is_tab",
            "names",
            "first_row",
            posexplode_outer("records"),
        )
        .withColumns({"row": col("first_row") + col("pos"), "record": col("col")})
        .select(
            *passthrough_cols, "row", posexplode_outer(cells).alias("place", "cell")
        )
        .selectExpr(
            *passthrough_cols,
            "row",
            "place",
            "cell.key column_name",
            "nullif(cell.value, '') text",
        )
    )


def _aggregate_per_column(
    cells_df: DataFrame, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute ``agg_exprs`` for each column, keeping only uploads that pass content validation.

    Columns of delimited files are grouped by position. Columns of JSON files are grouped by name
    and ordered by first appearance.
    """
    upload_window = Window.partitionBy("upload_id")
    field_index = when(col("suffix") != "json", col("place"))
    column_stats_df = cells_df.groupBy(
        "upload_id", field_index.alias("slot"), "column_name"
    ).agg(
        F.min(shiftleft("row", 32) + col("place")).alias("first_seen"),
        bool_and("well_formed").alias("well_formed"),
        (F.max("row") + 1).alias("num_rows"),
        F.count("text").alias("filled"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    window_exprs = {
        "position": row_number().over(
            upload_window.orderBy(asc_nulls_last("first_seen"))
        ),
        "num_rows": F.max("num_rows").over(upload_window),
        "num_columns": F.count("column_name").over(upload_window),
        "well_formed": bool_and("well_formed").over(upload_window),
    }
    return (
        column_stats_df.withColumns(window_exprs)
        .filter(col("well_formed") & col("column_name").isNotNull())
        .filter((col("num_rows") >= MIN_ROWS) & (col("num_columns") >= MIN_COLUMNS))
        .withColumn("null_count", col("num_rows") - col("filled"))
    )
