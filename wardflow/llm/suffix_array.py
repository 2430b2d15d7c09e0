"""Non-recursive suffix sorting by Lyndon grouping (Baier 2016, "Linear-time Suffix Sorting").

Phase 1 groups suffixes by Lyndon prefix, i.e. the text up to the next smaller suffix. Suffixes are
initially grouped by first byte, and groups are processed in descending order. The Lyndon prefix of
the highest unprocessed group is final, so it is appended to the prefix of each member's previous
smaller suffix, which moves to a new, higher group. Phase 2 induces the order within each group.

Both phases are sequential within a text, so the implementation is vectorized across texts: each
iteration processes the next group or suffix of every text.
"""

from __future__ import annotations

import numpy as np

from wardflow.llm.batches import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix positions of each text in a ragged array, in lexicographic order."""
    # Prepend a sentinel smaller than any byte to each text. It also terminates the previous text.
    symbols = np.insert(data.astype(np.int64) + 1, offsets[:-1], 0)
    sentinels = offsets + np.arange(len(offsets))
    text_ids = offsets_to_row_indices(sentinels)
    order = _induce_suffix_order(
        *_group_by_lyndon_prefix(text_ids << 9 | symbols, sentinels), sentinels
    )
    return np.delete(order - text_ids - 1, sentinels[:-1])


def _group_by_lyndon_prefix(
    keys: np.ndarray, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group start slot and the position of its next smaller suffix."""
    groups = _SuffixGroups(keys)
    # Doubly linked list of unprocessed suffixes, in text order. All remaining groups are lower
    # than the current one, so the list gives its members' previous and next smaller suffixes.
    prev_pos = np.arange(-1, len(keys))
    next_pos = np.arange(1, len(keys) + 1)
    text_starts = sentinels[:-1] + 1
    group_ends = sentinels[1:]
    while len(active := np.flatnonzero(group_ends > text_starts)):
        text_starts = text_starts[active]
        group_ends = group_ends[active]
        group_starts = groups.heads[groups.suffixes[group_ends - 1]]
        members = np.sort(
            groups.suffixes[concat_ranges(group_starts, group_ends - group_starts)]
        )
        # Members that are adjacent in the list share the same previous smaller suffix.
        run_last = np.flatnonzero(
            np.append(next_pos[members[:-1]] != members[1:], True)
        )
        run_first = np.append(0, run_last[:-1] + 1)
        prev_smaller = prev_pos[members[run_first]]
        next_smaller = next_pos[members[run_last]]
        next_pos[prev_smaller], prev_pos[next_smaller] = next_smaller, prev_smaller
        groups.move_up(prev_smaller, run_last - run_first)
        group_ends = group_starts
    return groups.heads, next_pos


class _SuffixGroups:
    """Suffixes grouped into contiguous slot ranges, each identified by its first slot (head)."""

    def __init__(self, keys: np.ndarray):
        keys, self.suffixes = _sort_with_indices(keys)
        starts, sizes = find_runs(keys)
        self.slots, self.heads, self.ends = np.empty((3, len(keys)), np.int64)
        self.slots[self.suffixes] = np.arange(len(keys))
        self.heads[self.suffixes] = np.repeat(starts, sizes)
        self.ends[starts] = starts + sizes

    def move_up(self, promoted: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their current group, ordered by rank."""
        heads = self.heads[promoted]
        non_singleton = np.flatnonzero(self.ends[heads] - heads > 1)
        promoted = promoted[non_singleton]
        keys = (heads << 32 | ranks)[non_singleton]
        order = np.argsort(keys, kind="stable")
        promoted, keys = promoted[order], keys[order]
        old_heads = keys >> 32
        starts, counts = find_runs(old_heads)
        split_groups = old_heads[starts]
        self.ends[split_groups] = new_ends = self.ends[split_groups] - counts
        new_slots = concat_ranges(new_ends, counts)

        starts, counts = find_runs(keys)
        new_heads = new_slots[starts]
        self.heads[promoted] = new_heads.repeat(counts)
        # Within each group, swap displaced suffixes into the slots freed by the promoted ones.
        displaced = self.suffixes[new_slots]
        old_slots = self.slots[promoted]
        self.slots[promoted] = -1
        displaced = displaced[self.slots[displaced] >= 0]
        free_slots = old_slots[old_slots < self.ends[old_heads]]
        self.suffixes[free_slots], self.slots[displaced] = displaced, free_slots
        self.suffixes[new_slots], self.slots[promoted] = promoted, new_slots
        self.ends[new_heads] = new_heads + counts


def _induce_suffix_order(
    heads: np.ndarray, next_smaller: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Order each group's members by their next smaller suffix, since they share a prefix."""
    _, dependents = _sort_with_indices(next_smaller)
    counts = np.bincount(next_smaller, minlength=len(heads) + 1)
    offsets = sizes_to_offsets(counts)
    order = np.empty(len(heads), np.int64)
    free_slots = np.arange(len(heads))
    slots = sentinels[:-1]
    text_ends = sentinels[1:]
    current = sentinels[1:]
    while len(slots):
        induced = dependents[concat_ranges(offsets[current], counts[current])]
        groups = heads[induced]
        target_slots = free_slots[groups]
        order[target_slots], free_slots[groups] = induced, target_slots + 1
        active = slots + 1 < text_ends
        slots = slots[active] + 1
        text_ends = text_ends[active]
        current = order[slots]
    return order


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort keys below 2**31 as packed (key, index) pairs, faster than using ``argsort``."""
    packed = keys << 32
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF
