"""Log-space forward-backward over the lattice of word segmentations into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tabulant.llm.kernels.arrays import concat_ranges, find_runs, slices_by_size

BYTES_PER_BATCH = 128 * 1024


class Trie(NamedTuple):
    """Vocabulary trie. ``branches[i]`` is the edge to node ``i + 1``, as parent * 256 + byte."""

    branches: np.ndarray
    pieces: np.ndarray
    depth: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> Trie:
        """Build a trie, numbering nodes breadth-first so that ``branches`` is sorted."""
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        return cls(
            np.array(
                [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
            ),
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes]),
            len(prefixes[-1]),
        )


class Lattice:
    """A graph with one node per word position, including the end, and one edge per piece match."""

    def __init__(self, trie: Trie, data: np.ndarray, offsets: np.ndarray) -> None:
        word_ids = np.arange(len(offsets) - 1)
        self.firsts = offsets[:-1] + word_ids
        self.lasts = offsets[1:] + word_ids
        byte_to_word = word_ids.repeat(np.diff(offsets))
        remaining_bytes = offsets[1:][byte_to_word] - np.arange(len(data))

        edges = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for length in range(1, trie.depth + 1):
            branches = nodes << 8 | data[starts + length - 1]
            nodes = np.searchsorted(trie.branches, branches, "right")
            is_prefix = trie.branches[nodes - 1] == branches
            (matches,) = (is_prefix & (trie.pieces[nodes] >= 0)).nonzero()
            edges.append(
                [starts[matches], starts[matches] + length, trie.pieces[nodes[matches]]]
            )
            can_extend = is_prefix & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        starts, ends, self.pieces = np.hstack(edges)
        self.words = byte_to_word[starts]
        self.sources, self.targets = starts + self.words, ends + self.words

    def forward(
        self, scores: np.ndarray, initial_alpha: Sequence[float] = (0.0,)
    ) -> np.ndarray:
        """Return each node's forward log weight, given the weights of each word's first nodes."""
        alpha = np.zeros(self.lasts[-1] + 1)
        alpha[self.firsts[:, None] + np.arange(len(initial_alpha))] = initial_alpha
        levels = self.targets - self.firsts[self.words] - len(initial_alpha)
        return _sweep(alpha, self.sources, self.targets, scores[self.pieces], levels)

    def backward(self, scores: np.ndarray) -> np.ndarray:
        """Return the log weight of all paths from each node to the end of its word."""
        beta = np.zeros(self.lasts[-1] + 1)
        levels = self.lasts[self.words] - self.sources
        return _sweep(beta, self.targets, self.sources, scores[self.pieces], levels)


def log_probabilities(
    trie: Trie,
    scores: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    batch_bytes: int = BYTES_PER_BATCH,
) -> np.ndarray:
    """Return each word's log probability, marginalized over all its segmentations.

    Words longer than ``batch_bytes`` are processed in chunks, each initialized with the previous
    chunk's forward weights.
    """
    log_probs = np.empty(len(offsets) - 1)
    for batch in slices_by_size(np.diff(offsets), batch_bytes):
        begin = offsets[batch.start]
        end = offsets[batch.stop]
        if end - begin <= batch_bytes:
            lattice = Lattice(
                trie, data[begin:end], offsets[batch.start : batch.stop + 1] - begin
            )
            log_probs[batch] = lattice.forward(scores)[lattice.lasts]
            continue
        alpha = np.zeros(1)
        for start in range(begin, end, batch_bytes):
            chunk = data[start + 1 - len(alpha) : min(start + batch_bytes, end)]
            lattice = Lattice(trie, chunk, np.array([0, len(chunk)]))
            alpha = lattice.forward(scores, alpha)[-trie.depth :]
        log_probs[batch] = alpha[-1]
    return log_probs


def expected_counts(
    trie: Trie,
    scores: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return each piece's expected count, weighted by the word frequencies in ``counts``.

    Words too long for one lattice are split into consecutive chunks and counted per chunk.
    """
    num_chunks = -(-np.diff(offsets) // BYTES_PER_BATCH)
    chunk_offsets = BYTES_PER_BATCH * concat_ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    offsets = np.append(offsets[:-1].repeat(num_chunks) + chunk_offsets, len(data))
    counts = counts.repeat(num_chunks)
    totals = np.zeros(len(scores))
    for batch in slices_by_size(np.diff(offsets), BYTES_PER_BATCH):
        bounds = offsets[batch.start : batch.stop + 1]
        lattice = Lattice(trie, data[bounds[0] : bounds[-1]], bounds - bounds[0])
        alpha = lattice.forward(scores)
        beta = lattice.backward(scores)
        log_joint = (
            alpha[lattice.sources] + scores[lattice.pieces] + beta[lattice.targets]
        )
        posterior = np.exp(log_joint - alpha[lattice.lasts][lattice.words])
        totals += np.bincount(
            lattice.pieces, posterior * counts[batch][lattice.words], len(scores)
        )
    return totals


def _sweep(
    totals: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    levels: np.ndarray,
) -> np.ndarray:
    """Propagate log weights into ``totals`` level by level, skipping negative-level edges."""
    order = np.argsort(levels * len(totals) + targets)[(levels < 0).sum() :]
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    run_starts, _ = find_runs(targets)
    bounds = np.append(run_starts, len(order))
    for i, count in zip(*find_runs(levels[order[run_starts]]), strict=True):
        first_edges = run_starts[i : i + count]
        edges = slice(bounds[i], bounds[i + count])
        path_weights = totals[sources[edges]] + weights[edges]
        totals[targets[first_edges]] = np.logaddexp.reduceat(
            path_weights, first_edges - edges.start
        )
    return totals
