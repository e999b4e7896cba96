"""Remove boilerplate lines repeated across documents, such as menus and footers.

The first pass inserts line hashes into seen-once and seen-twice Bloom filters. The second pass
probes the seen-twice filter for candidate duplicates. Candidates are counted by hash and then by
exact text, so false positives only affect runtime and never change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    flatten,
    lit,
    octet_length,
    replace,
    size,
    struct,
    when,
)

from tabulant.llm.documents import (
    KEY_TYPE,
    keyed_texts,
    limit_arrow_batches,
    text_or_empty,
    with_findings,
)
from tabulant.llm.kernels import bloom
from tabulant.llm.kernels.arrays import as_lists, coalesce_batches, find_runs
from tabulant.operators.joins import lookup_join
from tabulant.workspace import materialize, shuffle_partitions

MAX_FILTER_BYTES = 64 * 1024**2

_LINES_PER_SHARD = 8_000_000
_HASH_BYTES_PER_MESSAGE = 16 * 1024**2


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove lines from ``text`` that appear in at least ``min_documents`` documents.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    Blank lines are always kept. With ``keep_first``, the first occurrence of each line is also
    kept, ordered by document ID (nulls first). Rows with the same ID and text count as one document.

    Returns every row, adding ``n_lines`` (before removal) and ``n_dropped``. A null text counts as
    one line and stays null; a text with all lines removed becomes empty. ``max_filter_bytes`` limits
    the size of the broadcast Bloom filter; a smaller filter produces more false positives.
    """
    dropped = _find_lines_to_drop(docs, min_documents, keep_first, max_filter_bytes)
    return with_findings(docs, dropped, _rewrite_text)


def strip_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove lines like ``drop_repeated_lines``, without adding the line count columns."""
    dropped = _find_lines_to_drop(docs, min_documents, keep_first, max_filter_bytes)
    return with_findings(
        docs, dropped, lambda finding: struct(_rewrite_text(finding).text.alias("text"))
    )


def _rewrite_text(dropped: Column) -> Column:
    schema_template = "struct<text: {}, n_lines: long, n_dropped: long>"
    remove_lines_udf = arrow_udf(_remove_lines, schema_template.format("binary"))
    return remove_lines_udf(col("text").cast("binary"), dropped).cast(
        schema_template.format("string")
    )


def _find_lines_to_drop(
    docs: DataFrame, min_documents: int, keep_first: bool, max_filter_bytes: int
) -> DataFrame:
    """Return a materialized (document, finding) table of the line numbers to drop per document."""
    if min_documents < 2:
        raise ValueError("A line can only repeat in two documents or more")
    limit_arrow_batches(docs.sparkSession)
    candidates = materialize(find_candidate_lines(docs, max_filter_bytes))
    # Prune rare hashes before shuffling line text. This works even if the filter is saturated.
    frequent_hashes = (
        candidates.groupBy("hash").count().filter(col("count") >= min_documents)
    )
    candidates = lookup_join(
        candidates, materialize(frequent_hashes.select("hash")), "hash", "inner"
    )
    candidates = materialize(candidates.drop("hash").distinct())
    repeated_lines = (
        candidates.groupBy("key")
        .agg(count("*").alias("documents"), F.min("document").alias("first"))
        .filter(col("documents") >= min_documents)
        .select("key", *(["first"] if keep_first else []))
    )
    line_numbers = col("line_numbers")
    if keep_first:
        later_occurrences = F.slice(line_numbers, 2, size(line_numbers))
        line_numbers = when(
            col("document") == col("first"), later_occurrences
        ).otherwise(line_numbers)
    return materialize(
        lookup_join(candidates, materialize(repeated_lines), "key", "inner")
        .groupBy("document")
        .agg(flatten(collect_list(line_numbers)).alias("finding"))
    )


def find_candidate_lines(docs: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Return (document, hash, key, line_numbers) for line keys that may occur in multiple rows."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_repeat_filter(docs, max_filter_bytes))
    )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_twice = bloom.ShardedFilter(*broadcast_filter.value)
        for batch in batches:
            keys_per_doc = [_line_keys(text) for text in batch["text"].to_pylist()]
            entries = [
                (row, *entry)
                for row, keys in enumerate(keys_per_doc)
                for entry in keys.items()
            ]
            hashes = _hash_line_keys(keys_per_doc)
            (candidate_indices,) = seen_twice.may_hold(hashes).nonzero()
            if len(candidate_indices):
                rows, keys, line_numbers = zip(*(entries[i] for i in candidate_indices))
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(pa.array(rows)),
                        "hash": hashes[candidate_indices].view(np.int64),
                        "key": pa.array(keys, pa.binary()),
                        "line_numbers": pa.array(line_numbers, pa.list_(pa.int32())),
                    }
                )

    schema = f"document {KEY_TYPE}, hash long, key binary, line_numbers array<int>"
    return keyed_texts(docs).mapInArrow(probe_filter, schema)


def _build_repeat_filter(docs: DataFrame, max_bytes: int) -> bloom.ShardedFilter:
    """Build the seen-twice filter. Each shard is built in one task with a local seen-once filter."""
    text = text_or_empty()
    num_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    num_lines = docs.agg(F.sum(num_newlines + 1)).first()[0] or 0
    num_shards = max(
        shuffle_partitions(docs.sparkSession), math.ceil(num_lines / _LINES_PER_SHARD)
    )

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_batches = (
            pa.record_batch(
                {
                    "hash": _hash_line_keys(
                        list(map(_line_keys, batch["text"].to_pylist()))
                    )
                }
            )
            for batch in batches
        )
        for table in coalesce_batches(hash_batches, _HASH_BYTES_PER_MESSAGE):
            # Emit each hash at most twice per coalesced batch, which is enough to detect duplicates.
            unique_hashes, counts = np.unique(
                table["hash"].to_numpy(), return_counts=True
            )
            hashes = np.concatenate([unique_hashes, unique_hashes[counts > 1]])
            shard_ids = bloom.assign_shards(hashes, num_shards)
            order = np.argsort(shard_ids)
            starts, lengths = find_runs(shard_ids[order])
            hashes_per_shard = as_lists(hashes[order].view(np.int64), lengths)
            yield pa.record_batch(
                {"shard": shard_ids[order[starts]], "hashes": hashes_per_shard}
            )

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hash_chunks = (
            pc.list_flatten(batch["hashes"]).to_numpy().view(np.uint64)
            for batch in batches
        )
        bitset = bloom.build_duplicate_filter(
            hash_chunks, num_lines // num_shards, max_bytes // num_shards
        )
        yield pa.record_batch({"shard": [key[0].as_py()], "words": [bitset.tobytes()]})

    shards = (
        keyed_texts(docs)
        .select("text")
        .mapInArrow(partition_hashes, "shard long, hashes array<long>")
        .groupBy("shard")
        .applyInArrow(build_shard, "shard long, words binary")
    )
    return bloom.ShardedFilter.of(dict(shards.collect()), num_shards)


def _line_keys(text: bytes) -> dict[bytes, list[int]]:
    """Map each normalized, non-blank line to the line numbers where it occurs."""
    keys = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        if key := line.strip():
            keys.setdefault(key, []).append(line_number)
    return keys


def _hash_line_keys(keys_per_doc: list[dict[bytes, list[int]]]) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(key) for keys in keys_per_doc for key in keys),
        np.uint64,
    )


def _remove_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    results = []
    for text, line_numbers in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
        lines, drop_indices = (text or b"").split(b"\n"), set(line_numbers or ())
        if drop_indices:
            text = b"\n".join(
                line for i, line in enumerate(lines) if i not in drop_indices
            )
        results.append((text, len(lines), len(drop_indices)))
    fields = {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
    return pa.array(results, pa.struct(fields))
