"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code keys.

Exact duplicates share a fingerprint, so fingerprints are deduplicated first. They are then bucketed
by locality-sensitive keys, and candidate pairs are verified by Hamming distance. Each task emits
only the edges needed to preserve the connectivity of its matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tabulant.llm.components import connected_components
from tabulant.llm.documents import (
    document_key,
    limit_arrow_batches,
    text_bytes,
    unique_column_name,
)
from tabulant.llm.kernels import golay
from tabulant.llm.kernels.forests import spanning_edges
from tabulant.operators.joins import broadcast_if_small, lookup_join
from tabulant.workspace import materialize, shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 100_000

_SEED = 42
_SHINGLES_PER_BATCH = 65_536
_ROWS_PER_BATCH = 200_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text given as UTF-8 bytes.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, including duplicates. A text shorter than a shingle
    is treated as one shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text, shingle_words) for text in texts.to_pylist()), pa.int64()
        )

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Texts with no words, including null texts, share fingerprint 0 and so form one group.
    """
    return _assign_representatives(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties arbitrarily."""
    key_col = unique_column_name(docs, "document")
    row_number_col = unique_column_name(docs, "copy")
    members = _assign_representatives(docs, shingle_words, max_distance)
    duplicate_keys = (
        members.filter(col("document") != col("keeper"))
        .select("document")
        .toDF(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(
            broadcast_if_small(materialize(duplicate_keys.distinct())),
            key_col,
            "left_anti",
        )
        .drop(key_col, row_number_col)
    )


def fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges (left, right) with the connectivity of all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Skewed keys
    with more than ``bucket_rows`` rows are salted into groups of about that size. Each pair of
    groups gets its own bucket, so no candidate pair is missed and no task holds more than two
    groups at a time.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"The keys find distances from 0 to {golay.MAX_DISTANCE} bits")
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _emit_bucket_keys, "key long, fingerprint long"
    )
    skewed_keys = (
        keyed.groupBy("key")
        .agg(ceil(count("*") / bucket_rows).alias("parts"))
        .filter(col("parts") > 1)
    )
    num_salts = coalesce("parts", lit(1))
    salt = pmod(xxhash64("fingerprint"), num_salts)
    other_salt = col("other")
    return (
        lookup_join(keyed, materialize(skewed_keys), "key")
        .withColumn("other", explode(sequence(lit(0), num_salts - 1)))
        .filter((num_salts == 1) | (salt != other_salt))
        .select(
            xxhash64("key", least(salt, other_salt), greatest(salt, other_salt)).alias(
                "bucket"
            ),
            "fingerprint",
        )
        .repartition(shuffle_partitions(fingerprints.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _emit_verified_edges(batches, max_distance),
            "left long, right long",
        )
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (document, fingerprint, keeper) per row; ``keeper`` has the group's smallest id."""
    limit_arrow_batches(docs.sparkSession)
    # Order documents by id, with nulls last.
    sort_key = struct(
        col("doc_id").isNull().alias("anonymous"), document_key().alias("document")
    )
    simhash = fingerprint(text_bytes(), shingle_words)
    doc_fingerprints = materialize(
        docs.select(sort_key.alias("rank"), simhash.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("rank").alias("first"), count("*").alias("copies")
        )
    )
    components = connected_components(
        fingerprint_edges(distinct_fingerprints, max_distance)
    )
    duplicate_groups = materialize(
        distinct_fingerprints.join(
            broadcast_if_small(components.toDF("fingerprint", "component")),
            "fingerprint",
            "left",
        )
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = materialize(
        duplicate_groups.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    representative_lookup = materialize(
        lookup_join(duplicate_groups, representatives, "component").select(
            "fingerprint", "keeper"
        )
    )
    return lookup_join(doc_fingerprints, representative_lookup, "fingerprint").select(
        "rank.document",
        "fingerprint",
        coalesce("keeper", "rank").document.alias("keeper"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    digest = xxhash.xxh64_digest
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hashes := [
        digest(b" ".join(s), _SEED) for s in islice(shingles, _SHINGLES_PER_BATCH)
    ]:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _emit_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = golay.Decoder()
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = decoder.keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _emit_verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for buckets, fingerprints in _rebatch_by_bucket(batches):
        left, right = spanning_edges(buckets, fingerprints, max_distance)
        yield pa.record_batch({"left": left, "right": right})


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch bucket-sorted rows into (buckets, fingerprints) arrays without splitting a bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        if last_bucket_start >= _ROWS_PER_BATCH:
            yield buffer[:, :last_bucket_start]
            buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield buffer
