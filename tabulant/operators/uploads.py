"""Precheck, parse and validate uploaded files, each a small dataset with its own schema.

An upload has ``upload_id``, ``file_name``, ``size_bytes``, ``uploaded_at`` and its text ``body``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    json_object_keys,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tabulant.functions import delimited, json_text
from tabulant.functions.columns import bind, column, evaluate_once
from tabulant.functions.dates import format_timestamp
from tabulant.functions.delimited import apply_with_separator
from tabulant.functions.files import file_extension
from tabulant.operators.validation import MIN_COLUMNS, MIN_ROWS
from tabulant.sources.tables import repartition_to_cores

# File extensions allowed for upload, the subset that can be parsed, and the size limit.
ALLOWED_SUFFIXES = ("csv", "json", "txt", "pdf", "xlsx", "xls")
LOADABLE_SUFFIXES = ("csv", "json", "txt")
MAX_UPLOAD_BYTES = 500 * 1024 * 1024

CHUNK_RECORDS = 10_000
PART_CHARS = 256 * 1024

PASSED, ACCEPTED = "passed", "accepted"


def precheck_uploads(
    uploads_df: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Check file extensions and sizes without reading ``body``. Supports streaming DataFrames.

    Adds ``suffix`` and an ``outcome`` of ``bad_extension``, ``too_large`` or ``passed``. Uploads
    that pass also get a timestamped ``stored_name`` to be stored under.
    """
    is_allowed = coalesce(col("suffix").isin(*ALLOWED_SUFFIXES), lit(False))
    outcome = (
        when(~is_allowed, "bad_extension")
        .when(col("size_bytes") > max_bytes, "too_large")
        .otherwise(PASSED)
    )
    stored_name = concat_ws("_", format_timestamp(col("uploaded_at")), "file_name")
    return (
        uploads_df.withColumn("suffix", file_extension(col("file_name")))
        .withColumn("outcome", outcome)
        .withColumn("stored_name", when(col("outcome") == PASSED, stored_name))
    )


def validate_upload_contents(
    prechecked_df: DataFrame, chunk_records: int = CHUNK_RECORDS
) -> DataFrame:
    """Parse the files that passed ``precheck_uploads`` and assign every upload a ``verdict``.

    The verdict is the precheck rejection, or else the first of ``unsupported``, ``unreadable``,
    ``empty``, ``too_few_rows``, ``too_few_columns`` and ``accepted`` that applies. A readable file
    gets ``num_rows`` and ``num_columns``. Files are validated chunk by chunk, and a malformed file
    does not affect the others.
    """
    group_cols = ("upload_id", "suffix", "outcome", "stored_name")
    suffix = col("suffix")
    chunks_df = parse_chunks(
        repartition_to_cores(
            chunk_uploads(prechecked_df.select(*group_cols, "body"), chunk_records)
        )
    )
    has_text = bool_or(col("chunk").rlike(rf"[^\s{delimited.BYTE_ORDER_MARK}]"))
    is_readable = has_text & bool_and("well_formed")
    chunk_keys = when(suffix == "json", flatten(transform("records", json_object_keys)))
    json_keys = array_distinct(flatten(collect_set(array_distinct(chunk_keys))))
    schema_width = when(suffix == "json", size(json_keys)).otherwise(
        F.max(array_size("names"))
    )
    file_stats_df = chunks_df.groupBy(*group_cols).agg(
        when(is_readable, zeroifnull(F.sum(array_size("records")))).alias("num_rows"),
        when(is_readable, schema_width).alias("num_columns"),
    )
    num_rows = col("num_rows")
    num_columns = col("num_columns")
    verdict = (
        when(col("outcome") != PASSED, col("outcome"))
        .when(~suffix.isin(*LOADABLE_SUFFIXES), "unsupported")
        .when(num_rows.isNull(), "unreadable")
        .when((num_rows == 0) | (num_columns == 0), "empty")
        .when(num_rows < MIN_ROWS, "too_few_rows")
        .when(num_columns < MIN_COLUMNS, "too_few_columns")
        .otherwise(ACCEPTED)
    )
    return file_stats_df.select(
        "upload_id",
        suffix,
        verdict.alias("verdict"),
        "stored_name",
        num_rows,
        num_columns,
    )


def split_into_parts(uploads_df: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Split each ``body`` into rows of up to ``part_chars`` characters, numbered by ``part_no``."""
    parts = regexp_extract_all("body", lit(rf"(?s)\A\z|.{{1,{part_chars}}}+"), 0)
    passthrough_cols = [name for name in uploads_df.columns if name != "body"]
    return uploads_df.select(
        *map(column, passthrough_cols), posexplode_outer(parts).alias("part_no", "body")
    )


def chunk_uploads(prechecked_df: DataFrame, chunk_records: int) -> DataFrame:
    """Explode each loadable ``body`` into one row per ``chunk``; other uploads get one null chunk.

    A chunk holds up to ``chunk_records`` records, starting at offset ``first_row``. A delimited
    file's first chunk holds only its ``header``. This is the only step that processes a whole
    file, so it should directly follow the scan.
    """
    suffix = col("suffix")
    body = col("body")
    is_tab = col("is_tab")
    chunk_index = col("pos")
    is_json = suffix == "json"
    split_delimited = partial(delimited.chunks, num_records=chunk_records)
    chunks = (
        when((col("outcome") != PASSED) | ~suffix.isin(*LOADABLE_SUFFIXES), None)
        .when(is_json, json_text.split_array_chunks(body, chunk_records))
        .otherwise(apply_with_separator(is_tab, split_delimited, body))
    )
    passthrough_cols = [
        *(column(name) for name in prechecked_df.columns if name != "body"),
        is_tab,
    ]
    file_metadata = struct(
        when(~is_json, get("pieces", 0)).alias("header"),
        array_size("pieces").alias("count"),
    )
    json_array = json_text.chunk_to_array(
        col("col"), chunk_index == 0, chunk_index == col("count") - 1
    )
    data_chunk_index = when(is_json, chunk_index).otherwise(
        greatest(chunk_index - 1, lit(0))
    )
    return (
        prechecked_df.withColumn(
            "is_tab", (suffix == "txt") & delimited.header_has_tab(body)
        )
        .select(*passthrough_cols, evaluate_once(chunks).alias("pieces"))
        .select(*passthrough_cols, inline(array(file_metadata)), "pieces")
        .select(*passthrough_cols, "header", "count", posexplode_outer("pieces"))
        .select(
            *passthrough_cols,
            "header",
            (~is_json & (chunk_index == 0)).alias("is_header"),
            (data_chunk_index.cast("bigint") * chunk_records).alias("first_row"),
            when(is_json, json_array).otherwise(col("col")).alias("chunk"),
        )
    )


def parse_chunks(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's parsed ``records``, a ``well_formed`` flag and its header's ``names``.

    JSON must be an array of objects. Delimited text must have no unclosed quotes and no record
    with more fields than its header.
    """
    is_json = col("suffix") == "json"
    is_tab = col("is_tab")
    chunk = col("chunk")
    header = get(apply_with_separator(is_tab, delimited.records, col("header")), 0)
    delimited_records = apply_with_separator(is_tab, delimited.records, chunk)
    parse_result = struct(
        when(is_json, json_text.parse_object_array(chunk))
        .otherwise(delimited_records)
        .alias("found"),
        bind(
            header, lambda line: apply_with_separator(is_tab, delimited.fields, line)
        ).alias("names"),
    )
    records = col("found")
    field_counts = transform(
        records, lambda line: apply_with_separator(is_tab, delimited.field_count, line)
    )
    has_open_quote = apply_with_separator(
        is_tab, delimited.has_open_quote, try_element_at(records, lit(-1))
    )
    is_valid_delimited = ~has_open_quote & (array_max(field_counts) <= size("names"))
    validation_result = struct(
        when(~col("is_header"), records).alias("records"),
        when(is_json, records.isNotNull())
        .otherwise(is_valid_delimited)
        .alias("well_formed"),
    )
    parsed_df = chunks_df.select("*", inline(array(parse_result)))
    return parsed_df.select("*", inline(array(validation_result))).drop("found")
