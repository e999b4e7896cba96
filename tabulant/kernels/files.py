"""File system operations that run on executors."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs

_FILES_PER_BATCH = 10_000


def write(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write ``(name, body)`` rows as files via a temporary file. Task retries are idempotent."""
    file_system, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    for batch in batches:
        for name, body in zip(batch["name"].to_pylist(), batch["body"]):
            if name in (None, "", ".", "..") or "/" in name:
                raise ValueError(f"Not a plain file name: {name!r}")
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body.as_buffer())
            file_system.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch({"files": [batch.num_rows]})


def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``path`` with its file size and modification time in microseconds."""
    for batch in batches:
        resolved_paths = map(_resolve_filesystem, batch["path"].to_pylist())
        entries = [
            file_system.get_file_info(path) for file_system, path in resolved_paths
        ]
        yield pa.record_batch(
            {
                "path": batch["path"],
                "length": [entry.size for entry in entries],
                "micros": [entry.mtime_ns // 1000 for entry in entries],
            }
        )


def list_shares(
    shares: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the files in each mounted ``folder`` whose names hash to shard ``share``.

    ``shares`` is the number of shards. The output schema matches ``look_up``.
    """
    for batch in batches:
        for folder, shard in zip(
            batch["folder"].to_pylist(), batch["share"].to_pylist()
        ):
            for rows in batched(
                _list_shard_files(folder, shard, shares), _FILES_PER_BATCH
            ):
                yield pa.record_batch(
                    list(zip(*rows)), names=["path", "length", "micros"]
                )


def _list_shard_files(
    folder_uri: str, shard: int, shares: int
) -> Iterator[tuple[str, int, int]]:
    _, folder = _resolve_filesystem(folder_uri)
    if not os.path.isdir(folder):
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            name = entry.name
            hidden = name.startswith((".", "_")) or name.endswith("._COPYING_")
            if (
                not hidden
                and zlib.crc32(os.fsencode(name)) % shares == shard
                and entry.is_file()
            ):
                file_stat = entry.stat()
                yield f"{folder_uri}/{name}", file_stat.st_size, file_stat.st_mtime_ns // 1000


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
