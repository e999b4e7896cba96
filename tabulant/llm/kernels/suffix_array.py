"""Suffix arrays by Lyndon grouping, based on Baier, "Linear-time Suffix Sorting" (CPM 2016).

Suffixes are initially grouped by their first byte. The groups are processed in descending order:
each member finds the nearest preceding suffix in a lower group (its previous-smaller pointer). That
suffix appends the member's Lyndon prefix to its own and moves to a new group just above its old
one. After this phase, a group's members share their longest Lyndon prefix. The groups are then
emitted in ascending order, each sorted by the suffixes that follow that prefix. No renaming or
recursive sorting is needed.

The steps for one text are sequential, so the work is vectorized across texts: every NumPy operation
below processes the current group of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabulant.llm.kernels.arrays import concat_ranges, find_runs


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of each text ``data[offsets[i]:offsets[i + 1]]``, sorted by suffix.

    Each text's positions occupy the same slice of the result as its bytes do in ``data``.
    """
    # Insert a sentinel that sorts below any byte before every text and after the last one.
    sentinels = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.int64) + 1, offsets, 0)
    text_ids = np.cumsum(symbols == 0) - 1
    steps = list(_descend(_Groups(text_ids * 257 + symbols), sentinels))

    ranks = np.zeros(len(symbols), np.int64)
    for step in reversed(steps):
        order = (step.tiers * np.int64(len(ranks)) + ranks[step.followers]).argsort()
        ranks[step.members[order]] = step.slots
    positions = np.empty(len(data), np.int64)
    positions[(ranks - text_ids - 1)[symbols != 0]] = np.arange(len(data))
    return positions


class _Step(NamedTuple):
    """One finalized suffix group per text.

    Each member consists of repetitions of its Lyndon prefix and then its follower, a suffix in a
    lower group. Fewer repetitions give a lower tier; ties are broken by follower rank.
    """

    members: np.ndarray
    tiers: np.ndarray
    followers: np.ndarray
    slots: np.ndarray


class _Groups:
    """Ordered groups of suffixes, each identified by its first slot in the suffix array.

    A group's member list is written once, in text order, when the group is created. Deletion is
    lazy: members that move to another group stay in the list and are filtered out on read.
    """

    def __init__(self, keys: np.ndarray) -> None:
        count = len(keys)
        sorted_keys = np.sort(keys * count + np.arange(count))
        state = np.empty((5, count), np.int32)
        self.of, self.ending_at, self._size, self._list_start, self._list_length = state
        self._lists = np.empty(2 * count, np.int32)
        self._listed = 0
        starts, sizes = find_runs(sorted_keys // count)
        self._create(starts, sorted_keys % count, starts, sizes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the current members of the given groups, concatenated group by group."""
        lengths = self._list_length[groups]
        entries = self._lists[concat_ranges(self._list_start[groups], lengths)].astype(
            np.int64
        )
        return entries[self.of[entries] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones, by ascending repeat count."""
        keys = self.of[suffixes].astype(np.int64) << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, n_moved = find_runs(keys >> 32)
        groups = keys[run_starts] >> 32
        self._size[groups] = n_kept = self._size[groups] - n_moved
        self.ending_at[groups + np.maximum(n_kept - 1, 0)] = groups
        starts, sizes = find_runs(keys)
        self._create(
            concat_ranges(groups + n_kept, n_moved)[starts],
            suffixes[order],
            starts,
            sizes,
        )

    def _create(
        self,
        groups: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[members] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._list_length[groups] = sizes
        self._list_start[groups] = self._listed + starts
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)


def _descend(groups: _Groups, sentinels: np.ndarray) -> Iterator[_Step]:
    previous_smaller = np.empty(len(groups.of), np.int64)
    prefix_end = np.arange(1, len(groups.of) + 1, dtype=np.int32)
    starts, ends = sentinels[:-1] + 1, sentinels[1:]
    while (is_active := ends > starts).any():
        starts, ends = starts[is_active], ends[is_active]
        current = groups.ending_at[ends - 1].astype(np.int64)
        members = groups.members(current)
        group_ids = current.repeat(ends - current)

        pointers = members - 1
        (pending,) = (groups.of[pointers] > group_ids).nonzero()
        while len(pending):
            pointers[pending] = targets = previous_smaller[pointers[pending]]
            pending = pending[groups.of[targets] > group_ids[pending]]

        # A member that points to another member repeats its prefix and inherits its pointer.
        (run_starts,) = (groups.of[pointers] < group_ids).nonzero()
        run_ends = np.concatenate([run_starts[1:], [len(members)]]) - 1
        predecessors = pointers[run_starts]
        repeats = run_ends - run_starts + 1
        previous_smaller[members] = predecessors.repeat(repeats)
        prefix_end[predecessors] = followers = prefix_end[members[run_ends]]
        groups.promote(predecessors, repeats)

        tiers = group_ids + run_ends.repeat(repeats) - np.arange(len(members))
        slots = concat_ranges(current, ends - current)
        yield _Step(
            *np.array([members, tiers, followers.repeat(repeats), slots], np.int32)
        )
        ends = current
