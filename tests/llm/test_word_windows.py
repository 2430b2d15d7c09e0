import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from wardflow.llm.word_windows import WordWindows, word_spans, words

WORD = re.compile(r"[^\s、。，；：！？]*[^\s、。，；：！？.,;:!?]")
SMALL_VOCAB_TEXTS = st.lists(st.sampled_from(["a", "A.", "b", "é"]), max_size=40).map(
    " ".join
)


@given(st.text("ab.,!? \n\x1c\xa0　́。、😀") | st.text())
def test_words_and_spans_match_reference_regex(text):
    assert words(text) == WORD.findall(text)
    assert word_spans(text).tolist() == [
        list(match.span()) for match in WORD.finditer(text)
    ]


def test_long_punctuation_run_is_tokenized_in_linear_time():
    dots = "." * 1_000_000
    assert words(f"a{dots} {dots}b {dots}") == ["a", f"{dots}b"]


@given(st.lists(SMALL_VOCAB_TEXTS, max_size=5), st.integers(2, 9))
def test_fragments_partition_windows_and_equal_windows_share_seed_and_digest(
    texts, length
):
    windows = WordWindows(texts, length)
    covered = []
    hashes_by_window = {}
    tokenized = [text.lower().replace(".", "").split() for text in texts]
    for row, start, size, seed in zip(*windows.fragments()):
        offsets = np.arange(start, start + size)
        for offset, digest in zip(offsets, windows.digests(row, offsets)):
            covered.append((row, offset))
            window = tuple(tokenized[row][offset : offset + length])
            assert hashes_by_window.setdefault(window, (seed, digest)) == (seed, digest)
    assert len({digest for _, digest in hashes_by_window.values()}) == len(
        hashes_by_window
    )
    window_counts = (len(tokens) - length + 1 for tokens in tokenized)
    assert covered == [
        (row, offset)
        for row, count in enumerate(window_counts)
        for offset in range(count)
    ]
