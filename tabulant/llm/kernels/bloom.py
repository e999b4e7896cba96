"""Bloom filters over 64-bit hashes, and duplicate detection using a pair of filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np

from tabulant.llm.kernels.arrays import lengths_to_offsets

BITS_PER_HASH = 16

# Each hash sets four bits in a single 64-bit word. Its lowest 24 bits select the bit positions.
_PROBE_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_MAX_BITS_SET_PER_WORD = 16


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each hash to a shard, independently of the word and bits it sets in that shard."""
    mixed_hashes = hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (mixed_hashes % np.uint64(num_shards)).astype(np.int64)


def build_duplicate_filter(
    hash_batches: Iterable[np.ndarray], capacity: int, max_bytes: int
) -> np.ndarray:
    """Build a Bloom filter of all duplicate hashes in ``hash_batches``, with some false positives.

    Each hash is added to a seen-once filter, and to a seen-twice filter if already present. The
    seen-twice filter is then folded in half as long as it stays sparse or exceeds ``max_bytes``.
    """
    num_words = 1 << (capacity * BITS_PER_HASH // 64).bit_length()
    seen_once, seen_twice = np.zeros((2, num_words), np.uint64)
    for batch in hash_batches:
        hashes, counts = np.unique(batch, return_counts=True)
        word_indices = _word_index(hashes, num_words)
        masks = _probe_mask(hashes)
        is_duplicate = (counts > 1) | (seen_once[word_indices] & masks == masks)
        np.bitwise_or.at(seen_twice, word_indices[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(seen_once, word_indices, masks)
    while len(seen_twice) > 1:
        folded = np.bitwise_or(*seen_twice.reshape(2, -1))
        if (
            seen_twice.nbytes <= max_bytes
            and np.bitwise_count(folded).mean() > _MAX_BITS_SET_PER_WORD
        ):
            break
        seen_twice = folded
    return seen_twice


class ShardedFilter(NamedTuple):
    """Per-shard Bloom filters concatenated into one array."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, shards: Mapping[int, bytes], num_shards: int) -> ShardedFilter:
        """Build a filter from serialized ``shards``, treating missing shards as empty."""
        filters = [
            np.frombuffer(shards.get(i, bytes(8)), np.uint64) for i in range(num_shards)
        ]
        return cls(
            np.concatenate(filters),
            lengths_to_offsets([len(shard_filter) for shard_filter in filters]),
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership; False means it was definitely never added."""
        shards = assign_shards(hashes, len(self.offsets) - 1)
        starts = self.offsets[shards]
        masks = _probe_mask(hashes)
        return (
            self.words[starts + _word_index(hashes, self.offsets[shards + 1] - starts)]
            & masks
            == masks
        )


def _word_index(hashes: np.ndarray, num_words: int | np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(_WORD_SHIFT)).astype(np.int64) & (num_words - 1)


def _probe_mask(hashes: np.ndarray) -> np.ndarray:
    probes = [
        np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        for shift in _PROBE_SHIFTS
    ]
    return np.bitwise_or.reduce(probes)
