"""Helpers for reading document text and joining results back to document rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tabulant.functions.columns import evaluate_once
from tabulant.operators.joins import broadcast_if_small

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
WHITESPACE = r"\x20\x09-\x0D"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024**2


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build the (doc_id, text_hash) join key.

    It distinguishes documents even if ids are null or duplicated. Duplicate rows share a key.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's key as ``document`` and its UTF-8 bytes as ``text``."""
    return docs.select(document_key().alias("document"), text_bytes().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add its fields, replacing columns of the same name."""
    temp_col = unique_column_name(docs, "result")
    df = docs.select("*", evaluate_once(struct_col).alias(temp_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_findings(
    docs: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``findings`` and add the fields of ``build_result(finding)`` to every row.

    ``findings`` is a materialized (document, finding) table with at most one row per document.
    The finding is null for unmatched documents.
    """
    finding_col = unique_column_name(docs, "finding")
    joined = _join_by_key(
        docs, findings.withColumnRenamed("finding", finding_col), "left"
    )
    return with_fields(joined, build_result(col(finding_col))).drop(finding_col)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``document`` keys of the materialized table ``excluded``."""
    return _join_by_key(docs, excluded.select("document"), "left_anti")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def _join_by_key(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    join_key = unique_column_name(docs, "document")
    other = broadcast_if_small(other.withColumnRenamed("document", join_key))
    return (
        docs.withColumn(join_key, document_key())
        .join(other, join_key, how)
        .drop(join_key)
    )
