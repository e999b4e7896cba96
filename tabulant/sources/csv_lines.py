"""Parse CSV datasets stored line by line as rows of ``(file_id, line_no, line_text)``.

Every file has the same header on line 1, and there are no multiline records. Lines can therefore
be parsed independently, with no shuffle by file, regardless of skew in file sizes.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    col,
    expr,
    from_csv,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tabulant.functions.columns import to_struct_type, column, evaluate_once
from tabulant.functions.delimited import FIELD_PATTERN, BYTE_ORDER_MARK
from tabulant.functions.parsing import (
    SAFE_CAST_PATTERNS,
    compatible_types,
    narrowest_type,
    parse,
)
from tabulant.sources.tables import repartition_to_cores

LINE_KEY = ("file_id", "line_no")

# Sample size for initial type inference. Affects performance only, never the inferred schema.
_GUESS_RECORDS = 200

_CORRUPT_RECORD_COLUMN = "_miscounted"
_RFC_4180_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class CsvDataset:
    """Raw CSV lines and an ordered mapping of column names to inferred types."""

    lines: DataFrame
    types: Mapping[str, str]

    def texts(
        self, keep: Sequence[str] = (), columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the ``keep`` passthrough columns followed by the fields as unquoted strings.

        Empty and missing fields are null; extra fields are ignored. If ``columns`` is given, only
        those are returned, and parsing stops at the last one if the line has no quotes up to it.
        """
        positions = {
            n: i for i, n in enumerate(self.types) if columns is None or n in columns
        }
        line_prefix = substring_index(
            "line_text", ",", max(positions.values(), default=0) + 1
        )
        records = _filter_data_lines(self.lines).withColumn(
            "_plain",
            evaluate_once(when(~line_prefix.contains('"'), split(line_prefix, ","))),
        )
        quoted_line = when(col("_plain").isNull(), col("line_text"))
        field_exprs = (
            expr(f"coalesce(field_{i}, nullif(get(_plain, {i}), ''))").alias(name)
            for name, i in positions.items()
        )
        return _with_field_columns(records, len(self.types), quoted_line).select(
            *keep, *field_exprs
        )

    def table(
        self, keep: Sequence[str] = (), columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the output of ``texts`` with each field cast to its inferred type."""
        strings_df = replace(self, lines=repartition_to_cores(self.lines)).texts(
            keep, columns
        )
        names = strings_df.columns[len(keep) :]
        return strings_df.withColumns(
            {name: column(name).cast(self.types[name]) for name in names}
        )

    def head(self, count: int) -> CsvDataset:
        """Return the first ``count`` records by file and line, applying the limit before parsing."""
        return replace(
            self, lines=_filter_data_lines(self.lines).orderBy(*LINE_KEY).limit(count)
        )


def infer_dataset(lines: DataFrame) -> CsvDataset:
    """Infer the narrowest type for each column; a single incompatible value widens it.

    Initial types come from a small sample. Every line is then checked against one regex that only
    matches records conforming to those types, and only unmatched lines are parsed field by field.
    """
    names = _parse_header(lines)
    records = _filter_data_lines(lines)
    if not names:
        return CsvDataset(lines, {})
    num_columns = len(names)
    sample_types = _infer_cell_types(records, num_columns).take(
        _GUESS_RECORDS * num_columns
    )
    unmatched_df = records.filter(
        ~col("line_text").rlike(
            _build_conforming_record_pattern(
                _infer_column_types(sample_types), num_columns
            )
        )
    )
    unmatched_types = (
        _infer_cell_types(unmatched_df, num_columns)
        .groupBy("position")
        .agg(bit_and("types"))
        .collect()
    )
    inferred_types = _infer_column_types([*sample_types, *unmatched_types])
    return CsvDataset(
        lines, {name: inferred_types.get(i, "string") for i, name in enumerate(names)}
    )


def parse_with_schema(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse every record with an explicit schema, without type inference.

    ``reject_reason`` is ``field_count`` for a record with too few or too many fields and
    ``bad_value`` for one with a field that can't be parsed as its type. Rejected records have null
    values and keep the raw line in ``rejected_text``.
    """
    struct = to_struct_type(schema)
    fields = _field_names(len(struct))
    values = {
        f"{field}_value": parse(col(field), struct_field.dataType.simpleString())
        for field, struct_field in zip(fields, struct)
    }
    has_bad_value = reduce(
        or_, (expr(f"{f} IS NOT NULL AND {f}_value IS NULL") for f in fields)
    )
    reason = when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), "field_count").when(
        has_bad_value, "bad_value"
    )
    validated_df = (
        _with_field_columns(_filter_data_lines(lines), len(fields))
        .withColumns(values)
        .withColumn("reject_reason", reason)
    )
    is_valid = col("reject_reason").isNull()
    return validated_df.select(
        *LINE_KEY,
        "reject_reason",
        *(
            when(is_valid, col(value)).alias(name)
            for value, name in zip(values, struct.names)
        ),
        when(~is_valid, col("line_text")).alias("rejected_text"),
    )


def _parse_header(lines: DataFrame) -> list[str]:
    """Return column names, suffixing empty, reserved or duplicate ones with their position.

    Names are compared case-insensitively.
    """
    header_row = lines.filter(col("line_no") == 1).select("line_text").first()
    raw_names = (
        next(csv.reader([header_row[0].removeprefix(BYTE_ORDER_MARK)]))
        if header_row
        else []
    )
    names, used_names = [], {"", *LINE_KEY}
    for position, name in enumerate(raw_names, start=1):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no != 1 AND line_text != ''")


def _field_names(num_columns: int) -> list[str]:
    return [f"field_{position}" for position in range(num_columns)]


def _with_field_columns(
    lines: DataFrame, num_columns: int, text: Column | str = "line_text"
) -> DataFrame:
    """Add the first ``num_columns`` fields of each line as string columns."""
    schema = ", ".join(
        f"{name} string"
        for name in [*_field_names(num_columns), _CORRUPT_RECORD_COLUMN]
    )
    parsed_df = lines.withColumn(
        "_record", evaluate_once(from_csv(text, schema, _RFC_4180_OPTIONS))
    )
    return parsed_df.select(*lines.columns, "_record.*")


def _infer_cell_types(records: DataFrame, num_columns: int) -> DataFrame:
    """Return the ``position`` and bitmask of compatible ``types`` for every non-null field."""
    cells = _with_field_columns(records, num_columns).selectExpr(
        f"posexplode(array({', '.join(_field_names(num_columns))})) AS (position, text)"
    )
    types = compatible_types(col("text")).alias("types")
    return cells.filter("text IS NOT NULL").select("position", types)


def _infer_column_types(cell_types: Iterable[tuple[int, int]]) -> dict[int, str]:
    """Return the narrowest type for each column position with at least one non-null value."""
    type_masks: dict[int, int] = {}
    for position, types in cell_types:
        type_masks[position] = type_masks.get(position, types) & types
    return {position: narrowest_type(types) for position, types in type_masks.items()}


def _build_conforming_record_pattern(types: Mapping[int, str], num_columns: int) -> str:
    """Build a regex for records that neither widen ``types`` nor populate an untyped column.

    Trailing string columns are skipped, since they are the longest and can't be widened.
    """

    def build_field_pattern(position: int) -> str:
        type_pattern = SAFE_CAST_PATTERNS.get(types.get(position), "")
        text = (
            FIELD_PATTERN
            if types.get(position) == "string"
            else f'{type_pattern}|"(?:{type_pattern})?"|'
        )
        return rf"(?>(?:{text})(?:,|\z))"

    last_non_string = max(
        (i for i in range(num_columns) if types.get(i) != "string"), default=-1
    )
    return r"\A" + "".join(map(build_field_pattern, range(last_non_string + 1)))
