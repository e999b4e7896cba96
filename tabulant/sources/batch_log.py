"""An incremental aggregate stored as an append-only log of per-batch partial results."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulant.sources.folders import Folder

FAN_IN = 16


class BatchLog:
    """A log of partial aggregates that ``combine`` reduces to one row per key.

    Batch IDs start at 0. Every 16 complete parts at one level are compacted into one at the next.
    A row is thus rewritten once per level, not once per batch, and a read opens at most 15 parts
    per level. A part is visible only once its commit file exists, so writes are crash-safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ):
        self._spark = spark
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")
        self._combine = combine

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._commits.holds(_part(0, 1))

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Append the next batch's partial result. Return False if it was already committed."""
        is_new = not self._commits.holds(_part(batch_id, 1))
        if is_new:
            self._write(_part(batch_id, 1), rows)
        end, size = batch_id + 1, FAN_IN
        while end % size == 0:
            if not self._commits.holds(_part(end - size, size)):
                child_size = size // FAN_IN
                parts = (
                    _part(start, child_size)
                    for start in range(end - size, end, child_size)
                )
                self._write(_part(end - size, size), self._read(parts))
            size *= FAN_IN
        return is_new

    def read(self) -> DataFrame:
        """Return the current aggregate, with one row per key."""
        return self._read(self._current_parts())

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by any current part. They can be deleted between batches."""
        active_folders = {
            self._commit(part)["folder"] for part in self._current_parts()
        }
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in active_folders
        ]

    def _current_parts(self) -> Iterator[str]:
        start, size = 0, 1
        while self._commits.holds(_part(0, size * FAN_IN)):
            size *= FAN_IN
        while size:
            if self._commits.holds(_part(start, size)):
                yield _part(start, size)
                start += size
            else:
                size //= FAN_IN

    def _commit(self, part: str) -> dict:
        return json.loads(self._commits.read_text(part))

    def _write(self, part: str, rows: DataFrame) -> None:
        commit = {"folder": uuid.uuid4().hex, "schema": rows.schema.jsonValue()}
        rows.write.parquet(f"{self._data.path}/{commit['folder']}")
        self._commits.write_text(part, json.dumps(commit))

    def _read(self, parts: Iterable[str]) -> DataFrame:
        commits = list(map(self._commit, parts))
        paths = (f"{self._data.path}/{commit['folder']}" for commit in commits)
        reader = self._spark.read.schema(StructType.fromJson(commits[0]["schema"]))
        return self._combine(reader.parquet(*paths))


def _part(first_batch: int, num_batches: int) -> str:
    return f"{first_batch}-{first_batch + num_batches - 1}.json"
