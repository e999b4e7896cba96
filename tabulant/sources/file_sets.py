"""Read a folder of CSV, text and JSON files with differing schemas and layouts as one dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    avg,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    format_string,
    from_json,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tabulant.functions import json_text
from tabulant.functions.columns import nested_literal, type_name
from tabulant.functions.files import file_name_from_uri, file_extension
from tabulant.functions.json_text import KIND_BITS
from tabulant.functions.parsing import (
    TYPE_PATTERNS,
    TYPE_BITS,
    compatible_types,
    narrowest_type,
    parse,
)
from tabulant.sources.delimited_lines import read_delimited_lines
from tabulant.sources.json_files import read_json_files
from tabulant.sources.tables import create_local_df
from tabulant.workspace import materialize

_DELIMITED, _JSON = ("csv", "txt"), ("json",)
TEXT_FORMATS = (*_DELIMITED, *_JSON)

_LIST = "array<string>"
_MAP = "map<string,string>"
_RECORDS_SCHEMA = f"path string, names {_LIST}, values {_LIST}, is_json boolean"
# Bytes per value for fixed-width types. Strings, arrays and maps use their UTF-8 length.
_TYPE_BYTE_WIDTHS = {
    "boolean": 1,
    "int": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp_ntz": 8,
}


@dataclass(frozen=True)
class FileSet:
    """Parsed ``files`` (path, names, problem) and their ``records`` (path, names, values, is_json).

    Columns are merged by exact name. Empty and missing fields are null, extra fields are dropped,
    and whitespace is not trimmed.
    """

    files: DataFrame
    records: DataFrame

    def refused(self) -> DataFrame:
        """Return the ``file_name`` and one-line error message (``problem``) of each rejected file."""
        rejected_files = self.files.filter(col("problem").isNotNull())
        return rejected_files.select(
            file_name_from_uri(col("path")).alias("file_name"), "problem"
        )

    def describe(self) -> DataFrame:
        """Return each column's type, file count, null count and size, plus the dataset totals."""
        column_stats, num_rows = self._measure()
        total_mb = sum(stats.data_bytes for stats in column_stats) / 1024**2
        rows = [
            (
                name,
                type_name(data_type),
                num_files,
                num_rows,
                num_rows - non_null_count,
                data_bytes,
                total_mb,
            )
            for name, data_type, num_files, non_null_count, data_bytes in column_stats
        ]
        schema = """column_name string, data_type string, num_files bigint, num_rows bigint,
                    null_count bigint, data_bytes bigint, memory_mb double"""
        return create_local_df(self.files.sparkSession, rows, schema)

    def infer_types(self) -> dict[str, str]:
        """Infer the narrowest type compatible with all values of each column, in header order.

        A JSON string may be inferred as a date, but never as a number. JSON arrays and objects
        become arrays and maps of strings.
        """
        return {stats.name: stats.data_type for stats in self._measure()[0]}

    def table(
        self, types: Mapping[str, str], file_column: str | None = None
    ) -> DataFrame:
        """Select the columns in ``types`` and cast them. Values that fail to cast become null.

        Spark column names are case-insensitive, so a name that differs from an earlier one only by
        case gets a suffix such as ``.1``. ``file_column`` prepends a source file name column.
        """
        columns = {file_column: file_name_from_uri(col("path"))} if file_column else {}
        for position, (name, data_type) in enumerate(types.items()):
            position_matches = get("names", position) == name
            index = when(position_matches, position).otherwise(
                array_position("names", name) - 1
            )
            value = get("values", index.cast("int"))
            columns[_make_unique_name(name, list(columns), types)] = _cast_text(
                _to_text(value), data_type
            )
        return self.records.select(
            *(value.alias(name) for name, value in columns.items())
        )

    def _measure(self) -> tuple[list, int]:
        """Return per-column stats (name, data_type, files, filled, data_bytes) and the row count."""
        value = col("value")
        text = col("text")
        is_json = col("is_json")
        compatible_mask = compatible_types(text)
        temporal_mask = compatible_mask.bitwiseAND(
            TYPE_BITS["date"] | TYPE_BITS["timestamp_ntz"]
        )
        kind = when(is_json, json_text.kind(value)).otherwise(KIND_BITS["string"])
        type_mask = when(
            is_json & (kind == KIND_BITS["string"]), temporal_mask
        ).otherwise(compatible_mask)
        # Append a null sentinel name to count records. Union the headers to include header-only files.
        records = self.records.withColumn("names", array_append("names", lit(None)))
        per_file_stats = (
            records.unionByName(self.files.drop("problem"), allowMissingColumns=True)
            .select(
                "path", is_json, "values", posexplode("names").alias("position", "name")
            )
            .withColumn("value", get("values", "position"))
            .withColumn("text", _to_text(value))
            .groupBy("name", xxhash64("path"))
            .agg(
                F.min("position").alias("position"),
                count("*").alias("cells"),
                count(text).alias("filled"),
                F.sum(octet_length(text)).alias("length"),
                bit_and(when(text.isNotNull(), type_mask)).alias("types"),
                bit_or(when(text.isNotNull(), kind)).alias("kinds"),
            )
        )
        type_by_mask = [narrowest_type(mask) for mask in range(1 << len(TYPE_BITS))]
        data_type = (
            when(bit_or("kinds") == KIND_BITS["array"], _LIST)
            .when(bit_or("kinds") == KIND_BITS["struct"], _MAP)
            .otherwise(
                nested_literal(type_by_mask, "array<string>")[
                    zeroifnull(bit_and("types"))
                ]
            )
        )
        fixed_width_bytes = (
            F.sum("filled")
            * nested_literal(_TYPE_BYTE_WIDTHS, "map<string, int>")[data_type]
        )
        column_stats = per_file_stats.groupBy("name").agg(
            avg("position").alias("position"),
            F.sum("cells").alias("cells"),
            struct(
                "name",
                data_type.alias("data_type"),
                count("*").alias("files"),
                F.sum("filled").alias("filled"),
                coalesce(fixed_width_bytes, F.sum("length"), lit(0)).alias(
                    "data_bytes"
                ),
            ).alias("column"),
        )
        rows = sorted(
            column_stats.collect(), key=lambda row: (row.position, row.name or "")
        )
        num_rows = sum(row.cells for row in rows if row.name is None)
        return [row.column for row in rows if row.name is not None], num_rows


def open_files(
    spark: SparkSession, path: str, file_format: str | None = None
) -> FileSet:
    """Read the files at ``path`` recursively, using ``file_format`` or else each file's extension.

    ``csv`` is RFC 4180 with a header. ``txt`` is the same, but tab-separated if its header contains
    a tab. Both can be of any size. ``json`` is an array of objects, a column-oriented object or
    JSON Lines. JSON Lines files can also be of any size; the other two layouts must fit in a task's
    memory. Files with an unsupported extension, an unsupported JSON layout or an unclosed quote are
    rejected without affecting the other files.
    """

    def build_reader(formats: Sequence[str] = ()) -> DataFrameReader:
        options = {"recursiveFileLookup": True}
        if formats and not file_format:
            case_insensitive_globs = (
                "".join(f"[{c}{c.upper()}]" for c in extension) for extension in formats
            )
            options["pathGlobFilter"] = f"*.{{{','.join(case_insensitive_globs)}}}"
        return spark.read.options(**options)

    uri = col("_metadata.file_path").alias("path")
    block = col("_metadata.file_block_start").alias("block")
    line = col("value").alias("line")
    resolved_format = (
        lit(file_format) if file_format else file_extension(col("_metadata.file_name"))
    )
    listing = build_reader().load(path, "binaryFile")
    listing = listing.select(uri, coalesce(resolved_format, lit("")).alias("format"))
    is_text = col("format").isin(*TEXT_FORMATS)
    detected_formats = {
        row.format
        for row in listing.filter(is_text).select("format").distinct().collect()
    }

    format_error = format_string("Unsupported file format: .%s", "format").alias(
        "problem"
    )
    null_names = lit(None).cast(_LIST).alias("names")
    file_dfs = [listing.filter(~is_text).select("path", null_names, format_error)]
    record_dfs = [create_local_df(spark, [], _RECORDS_SCHEMA)]
    if detected_formats.intersection(_DELIMITED):
        lines = build_reader(_DELIMITED).text(path, lineSep="\n")
        parsed = read_delimited_lines(
            lines.select(
                uri, (resolved_format == "txt").alias("may_be_tab"), block, line
            )
        )
        file_dfs.append(parsed.files)
        record_dfs.append(parsed.records.withColumn("is_json", lit(False)))
    if detected_formats.intersection(_JSON):
        bodies = (
            build_reader(_JSON)
            .text(path, wholetext=True)
            .select(uri, col("value").alias("body"))
        )
        lines = build_reader(_JSON).text(path, lineSep="\n").select(uri, block, line)
        json_files, json_records = read_json_files(lines, bodies)
        file_dfs.append(json_files)
        record_dfs.append(json_records.withColumn("is_json", lit(True)))
    return FileSet(
        materialize(reduce(DataFrame.union, file_dfs)),
        reduce(DataFrame.union, record_dfs),
    )


def _to_text(value: Column) -> Column:
    return nullif(
        when(col("is_json"), json_text.to_display_string(value)).otherwise(value),
        lit(""),
    )


def _cast_text(text: Column, data_type: str) -> Column:
    if data_type in TYPE_PATTERNS:
        return parse(text, data_type)
    return from_json(text, data_type) if "<" in data_type else text.try_cast(data_type)


def _make_unique_name(
    name: str, used_names: Sequence[str], reserved_names: Sequence[str]
) -> str:
    if name.lower() not in map(str.lower, used_names):
        return name
    unavailable_names = {
        column_name.lower() for column_name in (*used_names, *reserved_names)
    }
    candidates = (f"{name}.{suffix}" for suffix in range(1, len(unavailable_names) + 1))
    return next(
        candidate
        for candidate in candidates
        if candidate.lower() not in unavailable_names
    )
