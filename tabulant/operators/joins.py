"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tabulant.functions.columns import column
from tabulant.workspace import shuffle_partitions

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024**2

# Keys with at least this many rows are salted across multiple partitions.
HOT_KEY_ROWS = 5_000
# Salt only the most frequent keys. Any key past this limit holds under 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLE_FRACTION = 0.01


def fits_broadcast(num_rows: int, num_bytes: int) -> bool:
    """Return whether a table of the given size is within the broadcast limits."""
    return num_rows <= MAX_BROADCAST_ROWS and num_bytes <= MAX_BROADCAST_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    This scans ``df``, so it should be cached or materialized first.
    """
    num_rows, num_bytes = df.agg(
        count("*"), F.sum(octet_length(to_json(struct("*"))))
    ).first()
    return fits_broadcast(num_rows, num_bytes or 0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small enough, otherwise return it unchanged."""
    return broadcast(df) if is_broadcastable(df) else df


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise a salted join."""
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread_by: Column | None = None,
) -> DataFrame:
    """Perform an inner or left join on ``key``, salting hot keys across all partitions.

    Only lookup rows for hot keys are replicated. The salt is derived from ``spread_by`` (such as a
    row ID), or from the source partition ID by default. Hot keys are detected from a sample of
    ``rows``, which affects partitioning but never the result.
    """
    hot_hashes = _hot_key_hashes(rows, key)
    if not hot_hashes:
        return rows.join(lookup_df, key, how)
    num_partitions = shuffle_partitions(rows.sparkSession)
    num_salts = when(
        xxhash64(column(key)).isin(hot_hashes), 4 * num_partitions
    ).otherwise(1)
    salt_source = spark_partition_id() if spread_by is None else F.hash(spread_by)
    salted_df = rows.withColumn("_salt", pmod(salt_source, num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _hot_key_hashes(rows: DataFrame, key: str) -> list[int]:
    sample_df = rows.select(xxhash64(column(key)).alias("hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts_df = (
        sample_df.groupBy("hash")
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    )
    return [row.hash for row in counts_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
