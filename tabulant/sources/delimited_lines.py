"""Parse headers and records from delimited files of any size, read as lines in splittable blocks.

In most files each line is one record and is parsed without a shuffle. When quoted fields span
lines, each line preserves, sets or toggles the "inside quotes" state. These transitions are
composed within each block and then across a file's blocks, so multiline records are reassembled
without any task reading the whole file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    format_string,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tabulant.functions import delimited
from tabulant.functions.columns import bind
from tabulant.functions.delimited import COMMA, TAB, apply_with_separator
from tabulant.operators.joins import lookup_join
from tabulant.workspace import materialize

UNCLOSED_QUOTE_ERROR = "A quoted field is never closed"


class DelimitedFiles(NamedTuple):
    """Parsed output: ``files`` (path, names, problem) and ``records`` (path, names, values)."""

    files: DataFrame
    records: DataFrame


def read_delimited_lines(lines: DataFrame) -> DelimitedFiles:
    """Parse rows of (path, may_be_tab, block, line), which must be in scan order.

    A file is tab-separated if ``may_be_tab`` is true and its first line contains a tab. Empty lines
    are skipped. A file with an unclosed quote gets a ``problem`` and produces no records.
    """
    line = col("line")
    line_position = struct("block", "number")
    lines = lines.withColumn("number", monotonically_increasing_id())
    is_blank = line.isin("", "\r")
    first_line = min_by(line, when(~is_blank, line_position))
    is_tab = col("may_be_tab") & first_line.contains(TAB)
    is_multiline = when(
        is_tab, bool_or(col("may_be_tab") & _has_unclosed_quote(line, TAB))
    ).otherwise(bool_or(_has_unclosed_quote(line, COMMA)))
    file_metadata = lines.groupBy("path", "may_be_tab").agg(
        first_line.alias("first_line"),
        is_tab.alias("is_tab"),
        is_multiline.alias("spans_lines"),
    )
    enriched_lines = lookup_join(
        lines, materialize(file_metadata.drop("may_be_tab")), "path", "inner"
    )

    # Order matters for every line of a file with multiline records, otherwise only for the header.
    needs_order = col("spans_lines") | (line == col("first_line"))
    ordered_records, unclosed_quote_files = _merge_multiline_records(
        materialize(
            enriched_lines.filter(needs_order).select(
                "path", "is_tab", "block", "number", line
            )
        )
    )
    headers = materialize(
        ordered_records.groupBy("path", "is_tab")
        .agg(F.min("record").alias("header"), min_by(line, "record").alias("line"))
        .select(
            "path", "header", bind(_fields(), _deduplicate_column_names).alias("names")
        )
    )
    unordered_records = enriched_lines.filter(~needs_order & ~is_blank).select(
        "path", "is_tab", lit(-1), line
    )
    records = lookup_join(
        ordered_records.union(unordered_records), headers, "path", "inner"
    )
    rejected_files = unclosed_quote_files.withColumn(
        "problem", lit(UNCLOSED_QUOTE_ERROR)
    )
    return DelimitedFiles(
        headers.drop("header").unionByName(rejected_files, allowMissingColumns=True),
        records.filter("record != header").select(
            "path", "names", _fields().alias("values")
        ),
    )


def _has_unclosed_quote(line: Column, separator: str) -> Column:
    return line.contains('"') & delimited.has_open_quote(line, separator)


def _fields() -> Column:
    line = col("line")
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return apply_with_separator(col("is_tab"), delimited.fields, record)


def _deduplicate_column_names(header: Column) -> Column:
    """Make header names unique.

    Empty names become ``Unnamed: <position>``. Duplicates get the first unused numeric suffix, such
    as ``.1`` or ``.2``.
    """

    def suffix_duplicates(names: Column) -> Column:
        def append_unique_name(acc: Column, name: Column) -> Column:
            suffixes = sequence(lit(1), size(names))
            candidates = transform(
                suffixes, lambda suffix: concat_ws(".", name, suffix)
            )
            first_unused = array_except(candidates, concat(names, acc))[0]
            unique_name = when(array_contains(acc, name), first_unused).otherwise(name)
            return array_append(acc, unique_name)

        return aggregate(names, array().cast("array<string>"), append_unique_name)

    def fill_empty_name(name: Column, position: Column) -> Column:
        return when(name == "", format_string("Unnamed: %d", position)).otherwise(name)

    return bind(transform(header, fill_empty_name), suffix_duplicates)


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``opens`` and ``stays`` with their cumulative values over ``window``.

    ``opens`` is whether a transition ends inside quotes when it starts outside them. ``stays`` is
    whether it ends inside quotes when it starts inside them.
    """
    opens = col("opens")
    stays = col("stays")
    flipped = col("flipped")
    base_state = last(when(opens == stays, opens != flipped), ignorenulls=True).over(
        window
    )
    return transitions.withColumn(
        "flipped", count_if(opens & ~stays).over(window) % 2 == 1
    ).withColumns(
        {
            "opens": coalesce(base_state, lit(False)) != flipped,
            "stays": coalesce(base_state, lit(True)) != flipped,
        }
    )


def _merge_multiline_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return non-empty records (path, is_tab, record, line) and files with an unclosed quote."""
    block_window = Window.partitionBy("path", "block").orderBy("number")
    file_window = Window.partitionBy("path").orderBy("block")
    preceding_frame = (Window.unboundedPreceding, -1)
    line = col("line")
    is_tab = col("is_tab")
    starts_quoted = col("starts_quoted")
    transitions = {
        "opens": apply_with_separator(is_tab, _has_unclosed_quote, line),
        "stays": apply_with_separator(
            is_tab, _has_unclosed_quote, concat(lit('"'), line)
        ),
    }
    lines = _accumulate_quote_state(lines.withColumns(transitions), block_window)
    blocks = lines.groupBy("path", "block").agg(
        *(max_by(name, "number").alias(name) for name in transitions),
        *(count_if(~col(name)).alias(f"ends_unless_{name}") for name in transitions),
    )
    record_end_count = when(starts_quoted, col("ends_unless_stays")).otherwise(
        col("ends_unless_opens")
    )
    blocks = materialize(
        _accumulate_quote_state(blocks, file_window)
        .withColumn("starts_quoted", lag("opens", default=False).over(file_window))
        .select(
            "path",
            "block",
            starts_quoted,
            zeroifnull(
                F.sum(record_end_count).over(file_window.rowsBetween(*preceding_frame))
            ).alias("records_before"),
            max_by("opens", "block").over(Window.partitionBy("path")).alias("unclosed"),
        )
    )
    is_record_end = ~when(starts_quoted, col("stays")).otherwise(col("opens"))
    record_index = col("records_before") + count_if(is_record_end).over(
        block_window.rowsBetween(*preceding_frame)
    )
    record_lines = sort_array(collect_list(struct("block", "number", "line"))).line
    records = (
        lines.join(blocks.filter("NOT unclosed"), ["path", "block"])
        .withColumn("record", record_index)
        .groupBy("path", "is_tab", "record")
        .agg(array_join(record_lines, "\n").alias("line"))
    )
    unclosed_quote_files = blocks.filter("unclosed").select("path").distinct()
    return materialize(records.filter(~line.isin("", "\r"))), unclosed_quote_files
