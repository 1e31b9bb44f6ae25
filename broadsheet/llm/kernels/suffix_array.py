"""Suffix array construction by Lyndon grouping, without recursion or renaming (Baier, 2016).

The longest Lyndon prefix of a suffix extends to the next smaller suffix. Phase one groups the suffixes by that prefix
and sorts the groups. Phase two sorts the members of each group by the suffixes that follow the prefix.

The groups of a single text must be processed sequentially, so the algorithm is vectorized across texts: each step
handles the next group or suffix of every text with a few array operations. Text ``t`` occupies the positions and
slots in ``bounds[t]:bounds[t + 1]``, and position ``n + t`` represents its empty suffix.
"""

from __future__ import annotations

import numpy as np

from broadsheet.llm.kernels.arrays import (
    sizes_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    runs,
)


def build_suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as byte positions in ``data``."""
    bounds = np.unique(bounds)
    group_ids, next_smaller = _group_by_lyndon_prefix(data, bounds)
    return _order_within_groups(group_ids, next_smaller, bounds)


class _SuffixGroups:
    """Suffix positions, sorted by group in ``order``. A group's ID is its first slot, which also indexes ``size``."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = _stable_argsort(keys)
        starts, sizes = runs(keys[self.order])
        self.slot, self.group, self.size = (
            np.zeros(len(keys), dtype=np.int64) for _ in range(3)
        )
        self.slot[self.order], self.group[self.order] = np.arange(
            len(keys)
        ), starts.repeat(sizes)
        self.size[starts] = sizes

    def promote(self, positions: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Split ``positions`` into new groups right after their current one, one per chain length, shortest first."""
        keys = self.group[positions] << 32 | chain_lengths
        key_order = keys.argsort()
        positions = positions[key_order]
        keys = keys[key_order]
        old_groups = keys >> 32
        starts, n_moved = runs(old_groups)
        split_groups = old_groups[starts]
        self.size[split_groups] -= n_moved
        group_ends = split_groups + self.size[split_groups]
        slots = concat_ranges(group_ends, n_moved)

        # Move unpromoted positions out of the new groups' slots and into the vacated ones.
        self.group[positions] = -1
        occupants = self.order[slots]
        old_slots = self.slot[positions]
        displaced = occupants[self.group[occupants] >= 0]
        vacated = old_slots[old_slots < group_ends.repeat(n_moved)]
        self.order[vacated], self.slot[displaced] = displaced, vacated
        self.order[slots], self.slot[positions] = positions, slots
        starts, sizes = runs(keys)
        self.group[positions], self.size[slots[starts]] = (
            slots[starts].repeat(sizes),
            sizes,
        )


def _group_by_lyndon_prefix(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final group ID and next smaller suffix of each position.

    Suffixes are initially grouped by first byte, and groups are processed in descending order. Each member's
    previous-smaller pointer refers to the suffix whose prefix ends where the member starts. That prefix is extended
    by the group's prefix once per member pointing to it, so the suffix is promoted above the rest of its group.
    """
    n, n_texts = len(data), len(bounds) - 1
    sentinel = n + n_texts
    grouping = _SuffixGroups(bounds_to_row_indices(bounds) << 8 | data)
    # Doubly linked list of the positions whose groups have not been processed yet.
    prev_links = np.arange(-1, sentinel)
    next_links = np.arange(1, sentinel + 2)
    prev_links[bounds[:-1]], next_links[bounds[1:] - 1] = sentinel, n + np.arange(
        n_texts
    )

    text_starts, group_ends = bounds[:-1], bounds[1:]
    while len(group_ends):
        group_starts = grouping.group[grouping.order[group_ends - 1]]
        members = grouping.order[concat_ranges(group_starts, group_ends - group_starts)]
        members.sort()
        # Adjacent members form a chain and share its first member's pointer.
        predecessors = prev_links[members]
        is_chain_start = np.ones(len(members) + 1, dtype=bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_chain_start[1:-1])
        chain_bounds = is_chain_start.nonzero()[0]
        prev_smaller = predecessors[chain_bounds[:-1]]
        successors = next_links[members[chain_bounds[1:] - 1]]
        prev_links[successors], next_links[prev_smaller] = prev_smaller, successors
        has_prev = prev_smaller != sentinel
        grouping.promote(
            prev_smaller[has_prev], (chain_bounds[1:] - chain_bounds[:-1])[has_prev]
        )
        is_active = group_starts > text_starts
        text_starts = text_starts[is_active]
        group_ends = group_starts[is_active]
    return grouping.group, next_links[:n]


def _order_within_groups(
    group_ids: np.ndarray, next_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Order the members of each group by induced sorting.

    Scan the suffixes in ascending order, placing each suffix whose Lyndon prefix ends at the current one in its
    group's next free slot.
    """
    n, sizes = len(group_ids), np.diff(bounds)
    pending = _stable_argsort(next_smaller)
    n_pending = np.bincount(next_smaller, minlength=n + len(sizes))
    pending_bounds = sizes_to_bounds(n_pending)
    pending_groups = group_ids[pending]
    suffixes = np.empty(n, dtype=np.int64)
    next_slot = np.arange(n)

    longest_first = np.argsort(-sizes)
    text_starts = bounds[longest_first]
    current = n + longest_first
    n_active = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)))
    for rank, n_texts in enumerate(n_active.tolist()):
        ready = concat_ranges(pending_bounds[current], n_pending[current])
        ready_groups = pending_groups[ready]
        slots = next_slot[ready_groups]
        suffixes[slots], next_slot[ready_groups] = pending[ready], slots + 1
        current = suffixes[text_starts[:n_texts] + rank]
    return suffixes


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF
