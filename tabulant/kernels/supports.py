"""Support counting for candidate itemsets, using bitmaps of 64 baskets per machine word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCHEMA = "candidate bigint, freq bigint"

_CANDIDATES_PER_BATCH = 512


def count(
    vocabulary: Sequence[str],
    levels: Sequence[np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the support of each candidate in one partition.

    Each level is a matrix whose rows are candidates of the same size, given as indices into
    ``vocabulary``. Candidates are numbered consecutively across all ``levels``.
    """
    vocabulary_array = pa.array(vocabulary, pa.string())
    chunks = [
        level[start : start + _CANDIDATES_PER_BATCH]
        for level in levels
        for start in range(0, len(level), _CANDIDATES_PER_BATCH)
    ]
    counts = [np.zeros(len(chunk), np.int64) for chunk in chunks]
    for batch in batches:
        bitmaps = _build_item_bitmaps(batch[0], vocabulary_array)
        for chunk, chunk_counts in zip(chunks, counts):
            intersection = bitmaps[chunk[:, 0]]
            for item_indices in chunk.T[1:]:
                intersection &= bitmaps[item_indices]
            chunk_counts += np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
    freq = np.concatenate(counts)
    candidate_ids = np.flatnonzero(freq)
    yield pa.record_batch({"candidate": candidate_ids, "freq": freq[candidate_ids]})


def _build_item_bitmaps(baskets: pa.ListArray, vocabulary: pa.Array) -> np.ndarray:
    """Build a bitmap for each vocabulary item, with one bit per basket."""
    item_idx = pc.index_in(baskets.flatten(), vocabulary).fill_null(-1).to_numpy()
    basket_idx = np.repeat(
        np.arange(len(baskets)), baskets.value_lengths().fill_null(0).to_numpy()
    )
    membership = np.zeros((len(vocabulary), -(-len(baskets) // 64) * 64), bool)
    membership[item_idx[item_idx >= 0], basket_idx[item_idx >= 0]] = True
    return np.packbits(membership, axis=1).view(np.uint64)
