"""Shared storage for intermediate data, so that results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS = 100_000


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tabulant-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that every later use sees the same rows.

    Checkpointing truncates the lineage, so Spark can delete upstream shuffle files immediately.
    """
    shared_folder(df.sparkSession)
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return df.select("*").checkpoint()


def materialize_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed so that joining or grouping by ``key`` needs no shuffle.

    Each task writes one file per bucket it has rows for, so it should see few distinct keys.
    """
    spark = df.sparkSession
    name = f"buckets_{uuid.uuid4().hex}"
    writer = df.write.options(path=new_folder(spark, "buckets"), compression="zstd")
    writer.bucketBy(min(shuffle_partitions(spark), _MAX_BUCKETS), key).saveAsTable(
        name, "parquet"
    )
    bucketed_df = spark.table(name)
    # Only the catalog entry is dropped. The files remain and ``bucketed_df`` keeps the bucket spec.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within this context. If it is already cached, leave it cached on exit."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
