"""Parse JSON files stored one per row in a ``body`` column. Duplicate keys keep their last value."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    bit_or,
    bool_and,
    col,
    explode,
    expr,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tabulant.functions import json_text
from tabulant.functions.columns import to_struct_type, bind, evaluate_once
from tabulant.functions.delimited import strip_byte_order_mark
from tabulant.functions.parsing import parse
from tabulant.operators.joins import broadcast_if_small, lookup_join
from tabulant.sources.tables import repartition_to_cores
from tabulant.workspace import materialize, shuffle_partitions

UNSUPPORTED_LAYOUT_ERROR = (
    "Not an array of objects, an object of columns or one object per line"
)
CHUNK_OBJECTS = 1_000


def parse_json_files(
    files: DataFrame,
    schema: StructType | str,
    passthrough_cols: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Return one typed row per object, with ``passthrough_cols``, ``readable`` and ``record_no``.

    A file is readable if it consists of exactly one array of objects. Nested structs in ``schema``
    are flattened to ``<outer>_<inner>`` columns. A value of the wrong JSON type, such as ``"12"``
    for a number, becomes null without affecting the rest of its record. A file without records
    produces one row with a null ``record_no``, so that it can still be accounted for.
    """
    struct = to_struct_type(schema)
    records = (
        files.withColumn(
            "_objects", evaluate_once(json_text.parse_object_array(_body_without_bom()))
        )
        .withColumn("readable", col("_objects").isNotNull())
        .select(
            *passthrough_cols,
            "readable",
            posexplode_outer("_objects").alias("_index", "_object"),
        )
        .withColumn("_record", evaluate_once(_cast_json_value(col("_object"), struct)))
    )
    flattened_cols = (
        column
        for f in struct
        for column in _flatten_field(col("_record"), f.name, f.name, struct)
    )
    return records.select(
        *passthrough_cols,
        "readable",
        (col("_index") + 1).alias("record_no"),
        *flattened_cols,
    )


def infer_json_fields(files: DataFrame) -> DataFrame:
    """Return the inferred type and null count of each dotted ``field_path`` found in any record.

    Only files that consist of one array of objects are included. Nested objects are traversed to
    any depth, but arrays are not. Each nesting level runs one aggregation, which produces field
    counts and the distinct nested objects for the next level.
    """
    value, row_count = col("value"), col("rows")
    # Dotted keys can produce the same path twice in a record. Only those records need an identifier.
    record_hash = when(value.rlike(r'\.(?:[^"\\.]|\\.)*+":'), md5(value))
    current_level = (
        repartition_to_cores(files.select("body"))
        .select(
            explode(json_text.parse_object_array(_body_without_bom())).alias("value")
        )
        .select(
            array().cast("array<string>").alias("path"),
            record_hash.alias("record"),
            value,
        )
        .withColumn("rows", lit(1))
    )
    # Append a null sentinel member to count the records themselves.
    children = array_append(json_text.members(value), lit(None))
    level_counts = []
    while not level_counts or not current_level.isEmpty():
        members = current_level.select(
            "path", "record", row_count, explode(children).alias("member")
        )
        member_value = col("member.value")
        groups = members.groupBy(
            array_append("path", col("member.key")).alias("path"),
            "record",
            json_text.kind(member_value).alias("kind"),
            when(member_value.startswith("{"), member_value).alias("value"),
        )
        level_counts.append(materialize(groups.agg(F.sum(row_count).alias("rows"))))
        current_level = level_counts[-1].filter(value.isNotNull())
        children = json_text.members(value)

    def count_records(count: Column) -> Column:
        return when(col("record").isNull(), F.sum(count)).otherwise(F.max(count))

    is_field = col("path")[0].isNotNull()
    total_rows = lit(
        level_counts[0].filter(~is_field).agg(F.sum(row_count)).first()[0]
    ).cast("bigint")
    return (
        reduce(DataFrame.union, level_counts)
        .filter(is_field)
        .groupBy(array_join("path", ".").alias("field_path"), "record")
        .agg(
            bit_or("kind").alias("kinds"),
            count_records(row_count).alias("present"),
            count_records(when(col("kind") != 0, row_count).otherwise(0)).alias(
                "filled"
            ),
        )
        .groupBy("field_path")
        .agg(
            json_text.resolve_type(bit_or("kinds")).alias("data_type"),
            F.sum("present").alias("present_count"),
            (total_rows - F.sum("filled")).alias("null_count"),
            total_rows.alias("num_rows"),
        )
    )


def detect_layouts(files: DataFrame, key: str) -> DataFrame:
    """Materialize a table of each file's ``key`` and its ``objects``, ``columns`` or ``problem``.

    The first matching layout is used: an array of objects; a column-oriented object, in which each
    column maps row labels to values; or JSON Lines.
    """
    document = _body_without_bom()
    columns = bind(
        json_text.members(
            json_text.parse_strict(json_text.mark_strings(document), "string")
        ),
        lambda members: when(
            json_text.objects_or_null(members.value).isNotNull(), members
        ),
    )
    lines = F.filter(split(document, "\n"), lambda line: line.rlike(r"[^ \t\r]"))
    parsed_lines = transform(
        lines,
        lambda line: json_text.parse_strict(json_text.mark_strings(line), "string"),
    )
    starts_with_object = document.rlike(r"\A\s*+\{")
    objects = when(~starts_with_object, json_text.parse_object_array(document)).when(
        col("columns").isNull(), json_text.objects_or_null(parsed_lines)
    )
    is_unsupported = col("objects").isNull() & col("columns").isNull()
    return materialize(
        files.select(
            key,
            "body",
            evaluate_once(when(starts_with_object, columns)).alias("columns"),
        )
        .select(key, "columns", evaluate_once(objects).alias("objects"))
        .withColumn("problem", when(is_unsupported, UNSUPPORTED_LAYOUT_ERROR))
    )


def read_json_files(lines: DataFrame, bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (path, names, problem) per file and (path, names, values) per record of readable files.

    ``lines`` (path, block, line) and ``bodies`` (path, body) are scans of the same files. JSON
    Lines files are parsed block by block, and arrays in chunks distributed across all tasks.
    """

    def exclude_files(df: DataFrame, excluded_files: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(excluded_files.select("path")), "path", "anti"
        )

    jsonl_files, jsonl_objects = _parse_json_lines(lines)
    # Only a filter prunes files from a scan, so collect the paths. There are fewer split files than
    # blocks, which bounds the size of the list.
    split_paths = [
        row.path for row in jsonl_files.filter("is_split").select("path").collect()
    ]
    remaining_bodies = exclude_files(
        bodies.filter(~col("path").isin(split_paths)), jsonl_files
    )
    layouts = detect_layouts(_split_into_chunks(remaining_bodies), "path")
    file_metadata = layouts.groupBy("path").agg(
        F.max("columns.key").alias("names"), F.max("problem").alias("problem")
    )
    files = materialize(
        file_metadata.unionByName(
            jsonl_files.drop("is_split"), allowMissingColumns=True
        )
    )
    chunks = layouts.unionByName(jsonl_objects, allowMissingColumns=True)
    valid_chunks = exclude_files(chunks, files.filter(col("problem").isNotNull()))
    return files, extract_json_records(valid_chunks, "path").drop("row_label")


def extract_json_records(layouts: DataFrame, key: str) -> DataFrame:
    """Explode ``detect_layouts`` output into one (``key``, row_label, names, values) row per record.

    Records without a row label use their zero-based position.
    """
    object_records = (
        layouts.select(key, posexplode("objects"))
        .withColumn("members", evaluate_once(json_text.members(col("col"))))
        .selectExpr(
            key, "string(pos) row_label", "members.key names", "members.value values"
        )
    )
    cells_by_row = (
        layouts.select(
            key, col("columns.key").alias("names"), posexplode("columns.value")
        )
        .select(
            key,
            "names",
            col("pos").alias("place"),
            posexplode(json_text.members_with_duplicates(col("col"))),
        )
        .groupBy(key, "names", col("col.key").alias("row_label"))
        .agg(
            expr(
                "sort_array(collect_list(struct(pos, place, col.value)), false) AS cells"
            )
        )
    )
    values_expr = "transform(names, (_, i) -> get(cells, int(array_position(cells.place, i)) - 1).value)"
    return object_records.union(
        cells_by_row.selectExpr(key, "row_label", "names", values_expr)
    )


def extract_json_cells(layouts: DataFrame, key: str) -> DataFrame:
    """Unpivot each file into one row per row label and column, including missing values.

    ``data_type`` is inferred per column within each file. Strings are never inferred as numbers or
    dates.
    """
    records = materialize(extract_json_records(layouts, key))
    column_types = (
        records.select(key, inline(arrays_zip("names", "values")))
        .groupBy(key, col("names").alias("column_name"))
        .agg(
            json_text.resolve_type(bit_or(json_text.kind(col("values")))).alias(
                "data_type"
            )
        )
    )
    value = col("value")
    return (
        lookup_join(records, materialize(column_types), key, "inner")
        .withColumn(
            "value", expr("get(values, int(array_position(names, column_name)) - 1)")
        )
        .select(
            key,
            "row_label",
            "column_name",
            "data_type",
            json_text.string_value(value).alias("string_value"),
            json_text.number(value).alias("number_value"),
            json_text.to_display_string(value).alias("shown"),
        )
    )


def _parse_json_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the JSON Lines files (path, problem, is_split) and their objects (path, objects).

    A file whose first line is a complete object followed by more lines can only be JSON Lines.
    """
    line = col("line")
    is_object = col("value").isNotNull()
    has_outer_braces = line.rlike(r"(?s)\A\s*+\{.*\}\s*+\z")
    value = when(
        has_outer_braces, json_text.parse_strict(json_text.mark_strings(line), "string")
    ).alias("value")
    line_order = monotonically_increasing_id().alias("order")
    parsed_lines = materialize(
        lines.filter(line.rlike(r"[^ \t\r]")).select("path", "block", line_order, value)
    )
    first_line = F.min(F.struct("block", "order", is_object.alias("is_object")))
    files = parsed_lines.groupBy("path").agg(
        (first_line.is_object & (F.count("*") > 1)).alias("per_line"),
        when(~bool_and(is_object), UNSUPPORTED_LAYOUT_ERROR).alias("problem"),
        (F.max("block") > 0).alias("is_split"),
    )
    files = materialize(files.filter("per_line").drop("per_line"))
    jsonl_objects = lookup_join(
        parsed_lines.filter(is_object), files.select("path"), "path", "inner"
    )
    return files, jsonl_objects.select("path", array("value").alias("objects"))


def _split_into_chunks(bodies: DataFrame) -> DataFrame:
    """Split JSON arrays into smaller arrays and repartition the (path, body) rows across tasks."""
    body, chunk_index = col("body"), col("pos")
    is_array = _body_without_bom().rlike(r"\A\s*+\[")
    chunks = when(
        is_array, json_text.split_array_chunks(body, CHUNK_OBJECTS)
    ).otherwise(array(body))
    chunk_body = json_text.chunk_to_array(
        col("col"), chunk_index == 0, chunk_index == col("count") - 1
    )
    return (
        bodies.select("path", evaluate_once(chunks).alias("pieces"))
        .select("path", evaluate_once(size("pieces")).alias("count"), "pieces")
        .select("path", "count", posexplode("pieces"))
        .repartition(shuffle_partitions(bodies.sparkSession), "path", chunk_index)
        .select("path", chunk_body.alias("body"))
    )


def _body_without_bom() -> Column:
    return strip_byte_order_mark(col("body"))


def _flatten_field(
    parent: Column, field: str, output_name: str, struct: StructType
) -> Iterator[Column]:
    field_type = struct[field].dataType
    if not isinstance(field_type, StructType):
        yield parent[field].alias(output_name)
        return
    for child in field_type.names:
        yield from _flatten_field(
            parent[field], child, f"{output_name}_{child}", field_type
        )


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a value to ``data_type`` only if its JSON type matches."""
    if isinstance(data_type, StructType):
        return bind(
            json_text.extract_values(value, data_type.names),
            lambda field_values: F.struct(
                *(
                    _cast_json_value(field_values[i], f.dataType).alias(f.name)
                    for i, f in enumerate(data_type)
                )
            ),
        )
    if isinstance(data_type, ArrayType):

        def cast_array_or_null(items: Column) -> Column:
            typed_items = transform(
                items, lambda item: _cast_json_value(item, data_type.elementType)
            )
            return when(
                size(array_compact(typed_items)) == size(array_compact(items)),
                typed_items,
            )

        return bind(json_text.array_elements(value), cast_array_or_null)
    type_name = data_type.simpleString()
    if type_name == "double":
        return json_text.number(value)
    return parse(
        (
            value
            if type_name in ("int", "bigint", "boolean")
            else json_text.string_value(value)
        ),
        type_name,
    )
