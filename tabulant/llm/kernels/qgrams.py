"""Approximate search for many short passages using a q-gram filter and banded alignment.

By the q-gram lemma, if a passage of m characters occurs with at most k edits, then at least
m + 1 - q(k + 1) of its q-grams occur unchanged on k + 1 adjacent diagonals (text position minus
passage position). Diagonal bands with fewer shared q-grams cannot contain a match and are skipped.

A passage starts at every character of an item. Adjacent passages are filtered together, as the
section of the item that they cover. Their common substring, the core, is aligned first: if it
exceeds the edit budget, so does every passage in the section.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

from tabulant.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slices_by_size,
)

_SPACE, _GAP = ord(" "), 0
_MULTIPLIER = np.uint32(0x9E3779B1)
# A short passage's edit budget is reduced until the lemma guarantees this many shared q-grams.
_MIN_SHARED_QGRAMS = 4
_POSITIONS_AT_ONCE = 65_536
_HITS_AT_ONCE = 1_000_000
_ALIGNMENTS_PER_BATCH = 2_048


class Normalizer:
    """Lowercases text and collapses runs of anything but letters, marks or digits to one space."""

    def __init__(self) -> None:
        self._plain = np.arange(0x110000, dtype=np.uint32)
        self._plain[:0x10000] = [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else _SPACE
            for char in map(chr, range(0x10000))
        ]

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points and a mask of the input positions that were kept."""
        codes = self._plain.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        return codes[keep_mask], keep_mask


class PassageIndex:
    """Inverted q-gram index of items, split into overlapping sections that cover every passage."""

    def __init__(
        self,
        items: Sequence[str],
        length: int,
        min_length: int,
        max_edit_ratio: float,
        q: int,
    ) -> None:
        self._normalize, self._q = Normalizer(), q
        span = length + length // 4 - 1
        entries = [
            (item_id, section)
            for item_id, text in enumerate(items)
            for section in _sections(
                self._normalize(text)[0], length, span, max(min_length, q)
            )
        ]
        self._items = np.array([item_id for item_id, _ in entries], np.int64)
        section_lengths = np.array([len(section) for _, section in entries], np.int64)
        # Passage length and passage count for each section.
        self._lengths = np.minimum(section_lengths, length)
        self._counts = section_lengths - self._lengths + 1
        self._sections = np.zeros((len(entries), span), np.uint32)
        for row, (_, section) in zip(self._sections, entries, strict=True):
            row[: len(section)] = section

        num_qgrams = self._lengths - q + 1
        self._budgets = edit_budgets(self._lengths, max_edit_ratio, q)
        self._needed = num_qgrams - q * self._budgets
        self._slack = int(self._budgets.max(initial=0))
        # A band spans two adjacent bins, so any k + 1 consecutive diagonals fit in some band.
        self._bin_bits = self._slack.bit_length()
        self._width = (2 << self._bin_bits) + 2 * self._slack
        self._reach = span + self._width

        positions = concat_ranges(
            np.arange(len(entries)) * span, section_lengths - q + 1
        )
        hashes = _gram_hashes(self._sections.ravel(), q)[positions]
        slot_bits = min(max(16 * len(positions), 1).bit_length(), 23)
        self._shift = np.uint32(32 - slot_bits)
        self._sizes = np.bincount(
            hashes >> self._shift, minlength=1 << slot_bits
        ).astype(np.int32)
        self._starts = self._sizes.cumsum(dtype=np.int32) - self._sizes
        self._occupied = self._sizes > 0
        # Entry + text position has the section in the high 32 bits and the diagonal in the low 32.
        positions = positions[np.argsort(hashes)]
        self._entries = (positions // span << 32) - positions % span

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text, item, start, end, edits) for each span of an item's overlapping matches.

        ``edits`` is the span's lowest edit distance; ``start`` and ``end`` are code point offsets
        into the original text.
        """
        normalized = [self._normalize(text) for text in texts]
        # Separate texts with non-matching padding so that no band crosses a text boundary.
        gap = np.full(2 * self._reach, _GAP, np.uint32)
        codes = np.concatenate(
            [gap, *(part for chars, _ in normalized for part in (chars, gap))]
        )
        offsets = lengths_to_offsets(
            [len(chars) + len(gap) for chars, _ in normalized]
        ) + len(gap)

        sections, starts, ends, edits = self._occurrences(codes)
        rows = np.searchsorted(offsets, starts + self._reach, "right") - 1
        items = self._items[sections]
        order = np.lexsort((starts, items, rows))
        for run_start, count in zip(*find_runs(rows[order], items[order]), strict=True):
            matches = order[run_start : run_start + count]
            row, item_id = rows[matches[0]], items[matches[0]]
            (positions,) = normalized[row][1].nonzero()
            for start, end, distance in _merge_spans(
                starts[matches], ends[matches], edits[matches]
            ):
                span = positions[
                    np.clip([start, end - 1] - offsets[row], 0, len(positions) - 1)
                ]
                yield row, item_id, span[0], span[1] + 1, distance

    def _occurrences(self, codes: np.ndarray) -> np.ndarray:
        """Return (sections, starts, ends, edits) for the alignments within their edit budget."""
        matches = [np.empty((4, 0), np.int64)]
        pending = np.empty(0, np.int64)
        for bands in self._promising_bands(codes):
            pending = np.concatenate([pending, bands])
            while len(pending) >= _ALIGNMENTS_PER_BATCH:
                matches.extend(self._verify(codes, pending[:_ALIGNMENTS_PER_BATCH]))
                pending = pending[_ALIGNMENTS_PER_BATCH:]
        return np.hstack([*matches, *self._verify(codes, pending)])

    def _promising_bands(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate bands that pass the q-gram filter, as section * 2^32 + first diagonal."""
        for offset in range(0, len(codes), _POSITIONS_AT_ONCE):
            chunk = codes[offset : offset + _POSITIONS_AT_ONCE + self._reach]
            slots = _gram_hashes(chunk, self._q) >> self._shift
            (positions,) = (
                self._occupied.take(slots) & (chunk[: len(slots)] != _GAP)
            ).nonzero()
            starts = self._starts.take(slots[positions])
            sizes = self._sizes.take(slots[positions])
            for batch in slices_by_size(sizes, _HITS_AT_ONCE):
                batch = slice(
                    batch.start,
                    positions.searchsorted(positions[batch][-1] + self._reach),
                )
                hits = self._entries[concat_ranges(starts[batch], sizes[batch])]
                hits += (offset + positions[batch]).repeat(sizes[batch])
                hits >>= self._bin_bits
                hits.sort()
                # A band qualifies if its first and last required hits are at most one bin apart.
                last_idx = np.arange(len(hits)) + self._needed[hits >> 32] - 1
                qualifies = (last_idx < len(hits)) & (
                    hits.take(last_idx, mode="clip") - hits <= 1
                )
                yield np.unique(hits[qualifies]) << self._bin_bits

    def _verify(self, codes: np.ndarray, bands: np.ndarray) -> Iterator[np.ndarray]:
        """Align every passage in the bands where its section's core is within the edit budget."""
        counts = self._counts[bands >> 32]
        lengths = self._lengths[bands >> 32]
        sections, *_, edits = self._align(
            codes, bands, counts - 1, lengths - counts + 1
        )
        (candidates,) = (edits <= self._budgets[sections]).nonzero()
        for batch in slices_by_size(counts[candidates], _ALIGNMENTS_PER_BATCH):
            idx = candidates[batch]
            band_idx = idx.repeat(counts[idx])
            offsets = concat_ranges(0 * idx, counts[idx])
            alignments = self._align(codes, bands[band_idx], offsets, lengths[band_idx])
            yield alignments[:, alignments[3] <= self._budgets[alignments[0]]]

    def _align(
        self,
        codes: np.ndarray,
        bands: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Semi-globally align ``lengths`` characters from ``offsets`` within their widened bands.

        Each DP cell stores edit count * band width + the diagonal on which its path started.
        """
        sections = bands >> 32
        origins = (bands & 2**32 - 1) - self._slack + offsets
        max_length = lengths.max(initial=0)
        width = np.int32(self._width)
        text = codes.take(origins + np.arange(max_length + width)[:, None], mode="clip")
        pattern_starts = sections * self._sections.shape[1] + offsets
        patterns = self._sections.take(
            pattern_starts + np.arange(max_length)[:, None], mode="clip"
        )
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        cells = diagonals.repeat(len(bands), axis=1)
        final_cells = cells.copy()
        for i in range(max_length):
            deletion_costs = cells[1:] + width
            cells = cells + (text[i : i + width] != patterns[i]) * width
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            cells = np.minimum.accumulate(cells - diagonals * width) + diagonals * width
            np.copyto(final_cells, cells, where=lengths == i + 1)
        edits, start_diagonals = np.divmod(final_cells.min(axis=0), width)
        ends = origins + lengths + final_cells.argmin(axis=0)
        return np.array([sections, origins + start_diagonals, ends, edits])


def edit_budgets(lengths: np.ndarray, max_edit_ratio: float, q: int) -> np.ndarray:
    """Return the maximum number of edits allowed for each passage length."""
    qgram_bound = np.maximum(lengths - q + 1 - _MIN_SHARED_QGRAMS, 0) // q
    return np.minimum((lengths * max_edit_ratio + 1e-9).astype(np.int64), qgram_bound)


def _sections(
    codes: np.ndarray, length: int, span: int, min_length: int
) -> list[np.ndarray]:
    """Split an item into distinct sections of up to ``span`` characters.

    Sections overlap so that every passage is fully contained in one of them.
    """
    codes = codes[:-1] if len(codes) and codes[-1] == _SPACE else codes
    if len(codes) < min_length:
        return []
    last = max(len(codes) - length, 0)
    sections = (
        codes[start : start + span] for start in range(0, last + 1, span - length + 1)
    )
    return list({section.tobytes(): section for section in sections}.values())


def _gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions cause false positives, never false negatives."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, edits: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Merge overlapping or adjacent spans, presorted by start, keeping the minimum edit count."""
    (run_starts,) = np.append(
        True, starts[1:] > np.maximum.accumulate(ends)[:-1]
    ).nonzero()
    merged = np.maximum.reduceat(ends, run_starts), np.minimum.reduceat(
        edits, run_starts
    )
    return zip(starts[run_starts], *merged, strict=True)
