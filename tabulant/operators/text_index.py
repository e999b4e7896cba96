"""Encode string features as integer indices in descending order of frequency.

The index is stored as a DataFrame. MLlib's ``StringIndexer`` assigns the same indices but holds
all values in one process, which doesn't scale to high-cardinality columns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, desc, octet_length

from tabulant.functions.columns import column, nested_literal, require_columns
from tabulant.operators.frequency import count_values
from tabulant.operators.joins import fits_broadcast, salted_join
from tabulant.operators.ranking import (
    RANGE,
    number_rows_from_ranges,
    range_partition_and_sort,
)


class VocabularyStats(NamedTuple):
    """The number of distinct values in a column and their total size in bytes."""

    num_values: int
    num_bytes: int


@dataclass(frozen=True)
class TextIndex:
    """A fitted string index.

    ``codes`` is a lookup table with ``column_name``, ``value_index``, ``value`` and ``count``.
    """

    codes: DataFrame
    vocabularies: Mapping[str, VocabularyStats]

    def encode(self, df: DataFrame, input_column: str, output_column: str) -> DataFrame:
        """Add the index of ``input_column`` as ``output_column``; null for null or unseen values."""
        keyed_df = df.withColumn("_text", column(input_column))
        codes = self.codes.filter(col("column_name") == input_column).select(
            col("value").alias("_text"), col("value_index").alias(output_column)
        )
        if fits_broadcast(*self.vocabularies[input_column]):
            return keyed_df.join(broadcast(codes), "_text", "left").drop("_text")
        return salted_join(keyed_df, codes.hint("merge"), "_text").drop("_text")


def fit_text_index(df: DataFrame, columns: Sequence[str]) -> TextIndex:
    """Index each column's non-null values from 0 by descending count, then code point order."""
    names = require_columns(df, columns)
    counts = count_values(df, names).filter(col("value").isNotNull())
    sorted_counts = range_partition_and_sort(
        counts, [asc("column_name"), desc("count"), asc("value")]
    )
    range_stats = sorted_counts.groupBy(RANGE, "column_name").agg(
        count("*"), F.sum(octet_length("value"))
    )
    range_sizes = Counter()
    num_values = Counter()
    num_bytes = Counter()
    for range_id, name, value_count, byte_count in range_stats.collect():
        range_sizes[range_id] += value_count
        num_values[name] += value_count
        num_bytes[name] += byte_count
    sorted_names = sorted(num_values)
    offsets = dict(
        zip(sorted_names, accumulate(map(num_values.get, sorted_names), initial=1))
    )
    value_index = (
        col("row") - nested_literal(offsets, "map<string, bigint>")[col("column_name")]
    )
    numbered = number_rows_from_ranges(sorted_counts, range_sizes, "row")
    return TextIndex(
        numbered.select(
            "column_name", value_index.alias("value_index"), "value", "count"
        ),
        {name: VocabularyStats(num_values[name], num_bytes[name]) for name in names},
    )
