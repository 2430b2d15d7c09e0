"""Tokenize and normalize text, and hash sliding windows of words (n-grams)."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from wardflow.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
)

# Words are delimited by whitespace or CJK punctuation. Marks, symbols and operators are meaningful,
# so they stay part of the word. Only trailing sentence punctuation is stripped.
_WIDE, _STOPS = "、。，；：！？", ".,;:!?"
_PUNCTUATION = re.compile(
    rf"[{_WIDE}{_STOPS}](?:(?<=[{_WIDE}])|(?<![{_STOPS}].)[{_STOPS}]*+(?![^\s{_WIDE}]))"
)
# Unicode has no whitespace characters above U+3000.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
# Salt passage hashes so that a passage spanning a whole line is not treated as its duplicate.
_PASSAGE_SALT = 1
_WINDOW_BATCH_SIZE = 1 << 12


def words(text: str) -> list[str]:
    return _PUNCTUATION.sub(" ", text).split()


def word_spans(text: str) -> np.ndarray:
    """Return one row of (start, end) code point offsets for each token in ``words(text)``."""
    masked = _PUNCTUATION.sub(lambda match: " " * len(match[0]), text)
    is_space = _IS_SPACE.take(
        np.frombuffer(f" {masked} ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)


def normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


class WordWindows:
    """Sliding windows of ``length`` words over a batch of texts.

    A window is identified by its text's row index and the position of its first word in that text.
    ``totals`` holds the number of windows per text.
    """

    def __init__(self, texts: Sequence[str], length: int):
        encoded = [
            normalize_text("\n".join([*words(text), ""])).encode() for text in texts
        ]
        self._length = length
        self._data = b"".join(encoded)
        word_ends = np.flatnonzero(np.frombuffer(self._data, np.uint8) == ord("\n")) + 1
        self._word_offsets = np.append(0, word_ends)
        self._offsets = np.searchsorted(
            self._word_offsets, sizes_to_offsets(list(map(len, encoded)))
        )
        self.totals = np.maximum(np.diff(self._offsets) - length + 1, 0)
        self._sums = self._hash_sums()

    def digests(
        self, rows: np.ndarray | int, positions: np.ndarray, n_windows=1
    ) -> list[bytes]:
        """Hash the passage covered by ``n_windows`` consecutive windows starting at each position."""
        first_words = self._offsets[rows] + positions
        starts = self._word_offsets[first_words].tolist()
        ends = (
            self._word_offsets[first_words + n_windows + self._length - 1] - 1
        ).tolist()
        passages = (self._data[start:end] for start, end in zip(starts, ends))
        return [xxhash.xxh3_128_digest(passage, _PASSAGE_SALT) for passage in passages]

    def fragments(self) -> tuple[np.ndarray, ...]:
        """Group consecutive windows that share a minimizer into runs.

        Returns each run's row, position, window count and minimizer (seed). A window's minimizer is
        the smallest hash among its n-grams of just over half the window length.
        """
        if not self.totals.any():
            return (np.empty(0, np.int64),) * 4
        ngram_size = self._length // 2 + 1
        hashes = (self._sums[ngram_size:] - self._sums[:-ngram_size]).view(np.int64)
        candidates = sliding_window_view(hashes, self._length - ngram_size + 1)
        batches = np.array_split(candidates, len(candidates) // _WINDOW_BATCH_SIZE + 1)
        window_starts = concat_ranges(self._offsets[:-1], self.totals)
        min_indices = (
            np.concatenate([batch.argmin(axis=1) for batch in batches])[window_starts]
            + window_starts
        )
        run_starts, run_lengths = find_runs(min_indices)
        rows = offsets_to_row_indices(sizes_to_offsets(self.totals))[run_starts]
        return (
            rows,
            window_starts[run_starts] - self._offsets[rows],
            run_lengths,
            hashes[min_indices[run_starts]],
        )

    def repeats(self, row: int, is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping duplicate windows and return each span's first and last word index."""
        originals = np.flatnonzero(is_first)
        duplicates = np.flatnonzero(~is_first)
        prefix_sums = self._sums[self._offsets[row] : self._offsets[row + 1] + 1]
        hashes = prefix_sums[self._length :] - prefix_sums[: -self._length]
        starts = duplicates.copy()
        ends = duplicates + self._length
        # A duplicate can overlap its first occurrence. Removing it in full would truncate the original.
        originals = originals[
            duplicates.searchsorted(originals)
            < duplicates.searchsorted(originals + self._length)
        ]
        candidates = np.flatnonzero(_isin(hashes[duplicates], hashes[originals]))
        if len(candidates):
            end_by_digest = dict(
                zip(self.digests(row, originals), (originals + self._length).tolist())
            )
            original_ends = [
                end_by_digest.get(digest, 0)
                for digest in self.digests(row, duplicates[candidates])
            ]
            starts[candidates] = np.maximum(duplicates[candidates], original_ends)
        starts = np.minimum.accumulate(starts[::-1])[::-1]
        is_span_start = starts >= np.append(0, ends)[:-1]
        return starts[is_span_start], ends[np.roll(is_span_start, -1)] - 1

    def _hash_sums(self) -> np.ndarray:
        """Return prefix sums of word hashes. Sums ignore word order, so matches are only candidates."""
        encoded = to_binary_array(self._data, self._word_offsets).dictionary_encode()
        vocabulary = (
            word[:-1] for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        return np.append(np.uint64(0), hashes[encoded.indices.to_numpy()].cumsum())


def _isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but without first deduplicating both arrays."""
    test_values = np.sort(test_values)
    return test_values.searchsorted(values) < test_values.searchsorted(values, "right")
