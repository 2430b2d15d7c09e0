"""A word-level generalised suffix automaton over benchmark items, stored in flat integer arrays."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wardflow.llm.batches import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
)

LANE_WORDS = 32
_LOW_32_MASK = 0xFFFFFFFF


class Matches(NamedTuple):
    """The end offset, window id and longest match length at each occurrence of a window."""

    ends: np.ndarray
    windows: np.ndarray
    longest: np.ndarray


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts any contiguous word sequence found in an item, using about 50 bytes per word.

    A state represents the sequences with the same set of end positions in the items. These are the
    suffixes of its longest sequence (``lengths[state]`` words) that are longer than those of its
    suffix link, ``links[state]``. ``moves`` holds the sorted transition keys, packed as
    ``state << 32 | token_id``, and ``targets`` holds the corresponding target states. Windows
    (n-grams) are sorted by state. ``nearest`` maps each state to the first state with windows on
    its suffix link chain, or to the root if there is none.
    """

    links: np.ndarray
    lengths: np.ndarray
    moves: np.ndarray
    targets: np.ndarray
    nearest: np.ndarray
    window_states: np.ndarray
    window_sizes: np.ndarray
    holder_offsets: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, items: Iterable[tuple[Sequence[int], int]]) -> SuffixAutomaton:
        """Build an automaton from each item's token ids and window size in words."""
        builder = _AutomatonBuilder()
        items = [(array("i", token_ids), size) for token_ids, size in items]
        for token_ids, _ in items:
            builder.add(token_ids)
        marked = array("i")
        for token_ids, size in items:
            marked.extend(builder.window_states(token_ids, size))
        links, lengths, transitions, targets = builder.finish()

        counts = [
            len(token_ids) - size + 1 if token_ids else 0 for token_ids, size in items
        ]
        item_ids = np.repeat(np.arange(len(items), dtype=np.int32), counts)
        sizes = _downcast(np.array([size for _, size in items], np.int32))[item_ids]
        order = np.lexsort([sizes, marked])
        states = np.asarray(marked)[order]
        sizes = sizes[order]
        item_ids = _downcast(item_ids[order])
        starts = run_starts(states, sizes)
        windows = (
            states[starts],
            sizes[starts],
            np.append(starts, len(order)).astype(np.int32),
        )
        return cls(
            links,
            lengths,
            transitions,
            targets,
            _find_marked_ancestors(links, states),
            *windows,
            item_ids,
        )

    def matches(self, token_ids: np.ndarray) -> Matches:
        """Find all window matches in a token stream. Negative ids are out-of-vocabulary words."""
        states, longest = self._follow(token_ids)
        positions = np.arange(len(token_ids))
        marked = self.nearest[states]
        results = [(positions[:0], positions[:0])]
        while len(active := np.flatnonzero(marked)):
            positions = positions[active]
            marked = marked[active]
            starts = np.searchsorted(self.window_states, marked)
            counts = np.searchsorted(self.window_states, marked, "right") - starts
            end_positions = np.repeat(positions, counts)
            windows = concat_ranges(starts, counts)
            is_match = self.window_sizes[windows] <= longest[end_positions]
            results.append((end_positions[is_match], windows[is_match]))
            marked = self.nearest[self.links[marked]]
        positions, windows = map(np.concatenate, zip(*results))
        return Matches(positions + 1, windows, longest[positions])

    def items_with(self, windows: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the items that contain any of the given windows."""
        windows = np.unique(windows)
        starts = self.holder_offsets[windows]
        return np.unique(
            self.holders[
                concat_ranges(starts, self.holder_offsets[windows + 1] - starts)
            ]
        )

    def _follow(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and longest match length after each token.

        The stream is scanned in vectorized lanes, each starting at the root. A lane continues into
        the next while its match is longer than the one recorded there, so no match is truncated.
        """
        all_states = np.zeros(len(token_ids), np.int64)
        all_lengths = np.full(len(token_ids), -1)
        positions = np.arange(0, len(token_ids), LANE_WORDS)
        states, lengths = np.zeros((2, len(positions)), np.int64)
        while len(positions):
            self._step(states, lengths, token_ids[positions])
            is_longer = lengths > all_lengths[positions]
            all_states[positions[is_longer]] = states[is_longer]
            all_lengths[positions[is_longer]] = lengths[is_longer]
            active = is_longer & (positions + 1 < len(token_ids))
            positions = positions[active] + 1
            states = states[active]
            lengths = lengths[active]
        return all_states, all_lengths

    def _step(
        self, states: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Advance each lane by one token in place, following suffix links on a mismatch."""
        states[token_ids < 0] = lengths[token_ids < 0] = 0
        pending = np.flatnonzero(token_ids >= 0)
        while len(pending):
            keys = states[pending] << 32 | token_ids[pending]
            indices = np.searchsorted(self.moves[:-1], keys)
            is_match = self.moves[indices] == keys
            matched = pending[is_match]
            pending = pending[~is_match & (states[pending] > 0)]
            states[matched] = self.targets[indices[is_match]]
            lengths[matched] += 1
            states[pending] = self.links[states[pending]]
            lengths[pending] = self.lengths[states[pending]]


class _AutomatonBuilder:
    """Online builder. Transitions are ``token_id << 32 | target``; most states have only one."""

    def __init__(self):
        self.links = array("i", [-1])
        self.lengths = array("i", [0])
        self.first_moves = array("q", [-1])
        self.more_moves: list[array | None] = [None]

    def add(self, token_ids: Sequence[int]) -> None:
        state = 0
        for token_id in token_ids:
            state = self._extend(state, token_id)

    def window_states(
        self, token_ids: Sequence[int], window_size: int
    ) -> Iterable[int]:
        state = 0
        for end, token_id in enumerate(token_ids, 1):
            state = self._target(state, token_id)
            while self.lengths[self.links[state]] >= window_size:
                state = self.links[state]
            if end >= window_size:
                yield state

    def finish(self) -> tuple[np.ndarray, ...]:
        """Return suffix links, lengths, sorted transitions and targets, consuming the builder."""
        overflow, self.more_moves = self.more_moves, []
        counts = np.fromiter(
            (len(transitions or ()) for transitions in overflow), np.int32
        )
        overflow = np.frombuffer(b"".join(filter(None, overflow)), np.int64)
        first = np.asarray(self.first_moves)
        packed = np.concatenate([first[first >= 0], overflow])
        transitions = np.concatenate(
            [
                np.flatnonzero(first >= 0),
                offsets_to_row_indices(sizes_to_offsets(counts)),
            ]
        )
        targets = packed.astype(np.int32)
        transitions <<= 32
        packed >>= 32
        transitions |= packed
        targets = targets[np.argsort(transitions)]
        transitions.sort()
        return (
            np.asarray(self.links),
            _downcast(np.asarray(self.lengths)),
            transitions,
            targets,
        )

    def _extend(self, last: int, token_id: int) -> int:
        if self._target(last, token_id):
            return self._exact_target(last, token_id)
        state = self._add_state(-1, None, 0, self.lengths[last] + 1)
        while last >= 0 and not self._target(last, token_id):
            self._set_move(last, token_id, state)
            last = self.links[last]
        if last >= 0:
            self.links[state] = self._exact_target(last, token_id)
        return state

    def _exact_target(self, source: int, token_id: int) -> int:
        """Return the target state of length ``lengths[source] + 1``, cloning it if necessary."""
        target = self._target(source, token_id)
        length = self.lengths[source] + 1
        if self.lengths[target] == length:
            return target
        first = self.first_moves[target]
        overflow = self.more_moves[target]
        clone = self._add_state(
            first, overflow and overflow[:], self.links[target], length
        )
        self.links[target] = clone
        while source >= 0 and self._target(source, token_id) == target:
            self._set_move(source, token_id, clone)
            source = self.links[source]
        return clone

    def _add_state(
        self, transition: int, overflow: array | None, link: int, length: int
    ) -> int:
        self.first_moves.append(transition)
        self.more_moves.append(overflow)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _target(self, state: int, token_id: int) -> int:
        """Return the target state, or 0 if there is none (no transition leads to the root)."""
        transition = self.first_moves[state]
        if transition >> 32 != token_id and (overflow := self.more_moves[state]):
            transition = overflow[
                bisect_left(overflow, token_id << 32, 0, len(overflow) - 1)
            ]
        return transition & _LOW_32_MASK if transition >> 32 == token_id else 0

    def _set_move(self, state: int, token_id: int, target: int) -> None:
        transition = token_id << 32 | target
        overflow = self.more_moves[state]
        if self.first_moves[state] >> 32 in (-1, token_id):
            self.first_moves[state] = transition
        elif overflow is None:
            self.more_moves[state] = array("q", [transition])
        elif (i := bisect_left(overflow, token_id << 32)) < len(overflow) and overflow[
            i
        ] >> 32 == token_id:
            overflow[i] = transition
        else:
            overflow.insert(i, transition)


def _find_marked_ancestors(links: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Find the first marked state (or the root) on each suffix link chain by pointer jumping."""
    nearest = np.maximum(links, 0)
    nearest[marked] = marked
    while not np.array_equal(ancestors := nearest[nearest], nearest):
        nearest = ancestors
    return nearest


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
