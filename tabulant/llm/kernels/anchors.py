"""Anchors (minimizers) for byte windows: the leftmost fixed-length substring with the lowest hash.

An anchor depends only on the window's bytes, so identical windows have the same anchor at the same
offset. Adjacent windows usually share an anchor and are reported as a single run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tabulant.llm.kernels.arrays import find_runs

_WINDOWS_PER_BATCH = 32_768
_POSITION_MASK = np.uint64(2**32 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_JOIN = np.uint64(0xC2B2AE3D27D4EB4F)


class AnchoredRuns(NamedTuple):
    """Runs of ``windows`` consecutive windows from ``start``, anchored at ``start + lead``.

    ``copies`` is the number of consecutive occurrences of the run in periodic text.
    """

    row: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    copies: np.ndarray


def anchor_bytes(window_size: int) -> int:
    """Return the anchor length: the largest power of two up to a third of the window size."""
    return 1 << max(window_size // 3, 1).bit_length() - 1


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchoredRuns:
    """Return runs covering each window of the texts ``data[offsets[i]:offsets[i + 1]]`` once."""
    parts = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _window_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            anchor_bytes(window_size),
        )
        min_positions = _sliding_argmin(
            hashes, window_size - anchor_bytes(window_size) + 1
        )
        starts, _ = find_runs(min_positions)
        min_positions = min_positions[starts].view(np.int64)
        parts.append(
            [
                batch_start + starts,
                batch_start + min_positions,
                hashes[min_positions].view(np.int64),
            ]
        )
    change_points, anchor_positions, anchors = np.hstack(parts)

    # Split runs where each text's windows start and end, and drop those that span two texts.
    ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets, ends]))
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    rows = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (counts > 0) & (starts < ends[rows])
    rows = rows[is_valid]
    starts = starts[is_valid]
    counts = counts[is_valid]
    run_indices = np.searchsorted(change_points, starts, "right") - 1
    anchors = anchors[run_indices]
    anchor_offsets = anchor_positions[run_indices] - starts

    copies = np.ones(len(rows), np.int64)
    group_starts, lengths = find_runs(rows, anchors, counts, anchor_offsets)
    for first, length in zip(
        group_starts[lengths > 1], lengths[lengths > 1], strict=True
    ):
        period = counts[first]
        segment = data[
            starts[first] : starts[first] + period * length + window_size - 1
        ]
        match_length = np.append(segment[:-period] == segment[period:], False).argmin()
        copies[first] = max(match_length - window_size + 1, 0) // period + 1
        copies[first + 1 : first + copies[first]] = 0
    columns = rows, anchors, starts - offsets[rows], counts, anchor_offsets, copies
    return AnchoredRuns(*(column[copies > 0] for column in columns))


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` bytes by combining the hashes of its two halves."""
    current_length = min(length, 8)
    hashes = np.ndarray(
        len(data) - current_length + 1, f"<u{current_length}", data, strides=1
    ).astype(np.uint64)
    while True:
        hashes *= _MIX
        hashes ^= hashes >> np.uint64(29)
        if current_length == length:
            return hashes
        hashes = hashes[:-current_length] * _JOIN + hashes[current_length:]
        current_length *= 2


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return keys & _POSITION_MASK
