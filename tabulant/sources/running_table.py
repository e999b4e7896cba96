"""A Parquet table that merges each batch exactly once."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.types import StructType

from tabulant.functions.columns import quoted
from tabulant.sources.folders import Folder
from tabulant.sources.tables import create_local_df
from tabulant.workspace import persisted

Combine = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN = "_section"
_VERSIONS = range(1, 2**31)
_EMPTY_COMMIT = {"version": 0, "batch": None, "sections": {}}


class IncrementalTable:
    """A single-writer, copy-on-write table that is updated one batch at a time.

    ``section`` is an integer partition expression over the table's key, with at most a few thousand
    distinct values. Each batch rewrites only the affected partitions into a new directory, then
    adds a small commit file that maps every partition to its current directory. Written files are
    immutable, and a failure at any point leaves the previous version readable.
    """

    def __init__(self, spark: SparkSession, path: str, section: Column | None = None):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._commits = Folder(spark, f"{self._path}/commits")
        self._is_divided = section is not None
        self._section = zeroifnull(section) if self._is_divided else lit(0)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._commits.holds(_commit_name(1))

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"No batch has been merged into {self._path}")
        return self._read(commit, list(commit["sections"]))

    def merge(self, batch_id: int, batch_df: DataFrame, combine: Combine) -> bool:
        """Replace the affected partitions with ``combine(existing_df, batch_df)``.

        Return False if the batch has already been committed.
        """
        previous = self._last_commit() or _EMPTY_COMMIT
        # The latest commit records its batch ID; every earlier batch has a marker file.
        if previous["batch"] == batch_id or self._commits.holds(_marker_name(batch_id)):
            return False
        version = previous["version"] + 1
        folder = f"data/{version}-{uuid.uuid4().hex}"
        if not previous["sections"]:
            written_partitions = self._write(batch_df, folder)
        else:
            with persisted(batch_df):
                existing_df = self._read(
                    previous, self._touched(batch_df, previous["sections"])
                )
                written_partitions = self._write(combine(existing_df, batch_df), folder)
        commit = {
            "version": version,
            "batch": batch_id,
            "schema": batch_df.schema.jsonValue(),
            "sections": previous["sections"]
            | dict.fromkeys(written_partitions, folder),
        }
        if previous["version"] and not self._commits.holds(
            _marker_name(previous["batch"])
        ):
            self._commits.write_text(_marker_name(previous["batch"]), "")
        self._commits.write_text(_commit_name(version), json.dumps(commit))
        return True

    def superseded_folders(self) -> list[str]:
        """List unreferenced data directories, which the caller may delete between batches."""
        active_dirs = set((self._last_commit() or _EMPTY_COMMIT)["sections"].values())
        all_dirs = (
            f"data/{name}" for name in Folder(self._spark, f"{self._path}/data").names()
        )
        return [
            f"{self._path}/{folder}" for folder in all_dirs if folder not in active_dirs
        ]

    def _touched(
        self, df: DataFrame, existing_partitions: Collection[str]
    ) -> list[str]:
        """Return the existing partitions affected by ``df``."""
        if not self._is_divided:
            return list(existing_partitions)
        partitions = (
            str(value) for (value,) in df.select(self._section).distinct().collect()
        )
        return [
            partition for partition in partitions if partition in existing_partitions
        ]

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        """Write ``df`` to a new directory and return the partition values written."""
        target = Folder(self._spark, f"{self._path}/{folder}")
        df.withColumn(_PARTITION_COLUMN, self._section).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(target.path)
        return [
            name.partition("=")[2] for name in target.names(f"{_PARTITION_COLUMN}=*")
        ]

    def _last_commit(self) -> dict | None:
        """Return the latest commit, or None if there is none.

        Versions are contiguous, so a binary search avoids listing every commit file.
        """
        latest = bisect_left(
            _VERSIONS, True, key=lambda n: not self._commits.holds(_commit_name(n))
        )
        return (
            json.loads(self._commits.read_text(_commit_name(latest)))
            if latest
            else None
        )

    def _read(self, commit: dict, partitions: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        if not partitions:
            return create_local_df(self._spark, [], schema)
        paths = [
            f"{self._path}/{commit['sections'][p]}/{_PARTITION_COLUMN}={p}"
            for p in partitions
        ]
        return self._spark.read.schema(schema).parquet(*paths)


def upsert_by(keys: Sequence[str]) -> Combine:
    """Return a function that upserts a batch on ``keys``, using null-safe equality."""

    def upsert(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        condition = [
            existing_df[quoted(key)].eqNullSafe(batch_df[quoted(key)]) for key in keys
        ]
        return existing_df.join(batch_df, condition, "left_anti").unionByName(batch_df)

    return upsert


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"


def _marker_name(batch_id: int) -> str:
    return f"batch_{batch_id:d}"
