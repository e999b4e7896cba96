"""Folder utilities for shared storage: small metadata files, bulk file writes and file listings."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_replace,
    substring_index,
    timestamp_micros,
)

from tabulant.functions.files import size_text, decode_uri
from tabulant.kernels import files
from tabulant.sources.tables import repartition_to_cores, create_local_df
from tabulant.workspace import shared_folder

_LISTING_SCHEMA = "path string, length bigint, micros bigint"


class Folder:
    """A folder on any file system that Spark can access. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether anything exists at the path, which may be a glob."""
        return bool(self._file_system.globStatus(self._root))

    def create(self) -> None:
        """Create the folder, raising ``FileExistsError`` if it already exists."""
        if self._file_system.exists(self._root):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._root)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the folder doesn't exist."""
        statuses = self._file_system.globStatus(self._child(pattern))
        return sorted(status.getPath().getName() for status in statuses or ())

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        statuses = self._file_system.globStatus(self._child(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called ``name``."""
        return self._file_system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file via a temporary file, so readers never see a partial write."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._child(name)):
            raise OSError(f"Could not publish {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def write_files(df: DataFrame, folder: str, name: Column, body: Column) -> int:
    """Write each row's ``body`` to a file called ``name`` and return the number of files written.

    Files are written by the executors. To avoid overwrites, ``folder`` must not exist yet and the
    names must be unique. Rows with a null body are skipped.
    """
    target = Folder(df.sparkSession, folder)
    _require_shared_path(df.sparkSession, target.uri())
    target.create()
    contents = df.filter(body.isNotNull()).select(
        name.alias("name"), body.cast("binary").alias("body")
    )
    write_counts = repartition_to_cores(contents).mapInArrow(
        partial(files.write, target.uri()), "files bigint"
    )
    return write_counts.agg(F.sum("files")).first()[0] or 0


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the name, path, size and modification time of the files directly in ``folders``.

    No files are opened. For mounted folders, each task streams the names and fetches metadata for
    its own shard, so no process holds the full listing in memory. Other stores are listed through
    Spark's file index. Names starting with a dot or underscore are skipped as metadata files.
    """
    uris = [
        folder.uri()
        for folder in (Folder(spark, path) for path in folders)
        if folder.exists()
    ]
    for uri in uris:
        _require_shared_path(spark, uri)
    listing = _list_in_tasks(spark, {uri for uri in uris if uri.startswith("file:")})
    if remote_uris := [uri for uri in uris if not uri.startswith("file:")]:
        listing = listing.union(_list_from_index(spark, remote_uris))
    return listing.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("path").alias("file_path"),
        col("length").alias("size_bytes"),
        size_text(col("length")).alias("size_text"),
        timestamp_micros("micros").alias("modified_at"),
    )


def file_signature(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the count, total size and metadata digest of the files at or below ``path``.

    The signature changes with any file's name, size or modification time. No files are opened.
    """
    if not Folder(spark, path).exists():
        raise ValueError(f"No such file or folder: {path}")
    listing = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    totals = listing.selectExpr(
        "count(*) AS files",
        "sum(length) AS bytes",
        "bit_xor(xxhash64(path, length, modificationTime)) AS digest",
    )
    return totals.first().asDict()


def _list_in_tasks(spark: SparkSession, uris: set[str]) -> DataFrame:
    num_shards = spark.sparkContext.defaultParallelism
    folder = explode(lit(sorted(uris)).cast("array<string>")).alias("folder")
    tasks = spark.range(num_shards, numPartitions=num_shards).select(
        folder, col("id").alias("share")
    )
    return tasks.mapInArrow(partial(files.list_shares, num_shards), _LISTING_SCHEMA)


def _list_from_index(spark: SparkSession, uris: list[str]) -> DataFrame:
    """List files via Spark's file index. The scan skips empty files, so tasks look those up."""
    scan = spark.read.load(uris, "binaryFile", recursiveFileLookup=True)
    listing = scan.selectExpr(
        "path", "length", "unix_micros(modificationTime) AS micros"
    )
    if listing.count() < len(scan._jdf.inputFiles()):
        # Index URIs include an empty host component. Strip it to match the scanned paths.
        normalized_uris = (uri.replace(":///", ":/", 1) for uri in scan.inputFiles())
        indexed_files = create_local_df(spark, zip(normalized_uris), "uri string")
        empty_files = indexed_files.select(decode_uri(col("uri")).alias("path")).join(
            listing, "path", "anti"
        )
        listing = listing.union(empty_files.mapInArrow(files.look_up, listing.schema))
    return listing.filter(regexp_replace("path", "/[^/]*$", "").isin(uris))


def _require_shared_path(spark: SparkSession, uri: str) -> None:
    """On a cluster, reject local paths outside the shared folder, since they differ per node."""
    if uri.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        if not f"{uri}/".startswith(Folder(spark, shared_folder(spark)).uri() + "/"):
            raise ValueError(f"{uri} is not known to be shared by all executors")
