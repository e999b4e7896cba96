"""Batch and streaming Parquet I/O, and small DataFrames built from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulant.functions.columns import to_struct_type


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a single file or a directory, from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 1024**4
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # A glob lets the path match either a single file or a directory.
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work if it has fewer input files than cores.

    A Parquet row group is read by a single task and can hold many thousands of documents.
    Tables with enough files, which includes any large table, are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if 0 < len(df.inputFiles()) < num_cores else df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. ``path`` must not exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from sequences in column order or mappings by column name.

    Rows are transferred through Arrow, so reading the DataFrame needs no Python worker.
    """
    struct = to_struct_type(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
