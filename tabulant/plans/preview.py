"""Preview a dataset: its size, and each column's type, null flag and first values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabulant.functions.columns import column, quoted, type_name
from tabulant.operators.overview import PREVIEW_ROWS, head, measure_table
from tabulant.operators.validation import require_shape
from tabulant.sources.csv_lines import LINE_KEY, CsvDataset
from tabulant.sources.tables import create_local_df

_SCHEMA = """column_name string, position int, data_type string, num_rows bigint,
             has_nulls boolean, first_values array<string>"""


def preview_table(df: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return each column's type, whether it has nulls, and its first values as strings.

    ``num_rows`` and ``memory_mb``, the total size of all values, describe the whole table.
    """
    head_df = head(df, count).select(
        *(column(name).cast("string") for name in df.columns)
    )
    table_stats = measure_table(df).first()
    preview_df = _preview(
        table_stats.num_rows, table_stats.filled, dict(df.dtypes), head_df
    )
    return preview_df.withColumn("memory_mb", lit(table_stats.memory_mb))


def preview_csv(dataset: CsvDataset, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return each CSV column's type, null flag and first raw values, ordered by file and line."""
    head_df = (
        dataset.head(count).texts(keep=LINE_KEY).orderBy(*LINE_KEY).drop(*LINE_KEY)
    )
    count_exprs = (f"count({quoted(name)})" for name in dataset.types)
    num_rows, *non_null_counts = (
        dataset.texts().selectExpr("count(*)", *count_exprs).first()
    )
    return _preview(num_rows, non_null_counts, dataset.types, head_df)


def _preview(
    num_rows: int,
    non_null_counts: Sequence[int],
    types: Mapping[str, str],
    head_df: DataFrame,
) -> DataFrame:
    require_shape(num_rows, len(types))
    columns = zip(types.items(), non_null_counts, zip(*head_df.collect()))
    rows = [
        (
            name,
            position,
            type_name(data_type),
            num_rows,
            non_null_count < num_rows,
            list(values),
        )
        for position, ((name, data_type), non_null_count, values) in enumerate(
            columns, start=1
        )
    ]
    return create_local_df(head_df.sparkSession, rows, _SCHEMA)
