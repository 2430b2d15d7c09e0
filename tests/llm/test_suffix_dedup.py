import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import apply_random_edits, generate_text
from tests.support import sort_rows, read_parquet_rows, to_sorted_tuples
from wardflow.llm import anchors, queries
from wardflow.llm.batches import to_ragged_bytes
from wardflow.llm.suffix_array import build_suffix_arrays
from wardflow.llm.suffix_dedup import remove_repeated_substrings

REPETITIVE_TEXTS = st.lists(
    st.text("ab\x00é", max_size=60).map(str.encode), min_size=1, max_size=6
)


def reference_substring_dedup(rows, length):
    """Yield (doc_id, original bytes, removed spans, retained bytes) for each row."""
    ranked = [
        (float("inf") if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for rank, doc_id, data in ranked:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removal_mask[start : start + length] = True
        spans = [run.span() for run in re.finditer(b"\x01+", removal_mask.tobytes())]
        yield doc_id, data, spans, np.frombuffer(data, np.uint8)[
            ~removal_mask
        ].tobytes()


@given(REPETITIVE_TEXTS | st.lists(st.binary(max_size=200), min_size=1, max_size=4))
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = to_ragged_bytes(pa.array(texts))
    expected = [
        start + i
        for start, text in zip(offsets, texts)
        for _, i in sorted((text[i:], i) for i in range(len(text)))
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


@given(REPETITIVE_TEXTS, st.integers(1, 30), st.integers(0, 2))
def test_fragments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, length, level
):
    data, offsets = to_ragged_bytes(pa.array(texts))
    covered_offsets, anchor_by_window = [], {}
    for _, start, size, anchor in zip(
        *anchors.split_into_fragments(data, offsets, length, level)
    ):
        assert size < 2 * length
        for i in range(start, start + size - length + 1):
            covered_offsets.append(i)
            assert (
                anchor_by_window.setdefault(data[i : i + length].tobytes(), anchor)
                == anchor
            )
    assert covered_offsets == [
        i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - length + 1)
    ]


@pytest.mark.parametrize(("length", "max_shard_fragments"), [(50, 64), (12, 2)])
def test_substring_dedup_matches_brute_force(docs, length, max_shard_fragments):
    rng = random.Random(4)
    base = generate_text(0, 150)
    passage = generate_text(1, 7)
    texts = [
        base,
        base,
        None,
        "",
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        "ab" * 400,
        "ba" * 90,
    ]
    texts += [apply_random_edits(base, i, 3) for i in range(20)] + [
        base[:30],
        base[30:60],
        "é" + base[1:80],
    ]
    texts += [
        f"{generate_text(100 + i, 6)} {passage} {generate_text(-i, 6)}"
        for i in range(150)
    ]
    texts += [generate_text(2, 40) * 2, generate_text(3, 20_000) + base[200:300]]
    rows = list(zip(rng.sample(range(-50, 1_000), len(texts)), texts))
    rows += [rows[0], (None, base), (None, generate_text(5, 30))]
    rows += [(2_000, generate_text(6, 30)), (2_000, generate_text(6, 31))]
    result_df = remove_repeated_substrings(
        docs(rows).repartition(3), length, max_shard_fragments
    )
    actual = [
        (i, n_bytes, [tuple(span.values()) for span in spans], kept_bytes)
        for i, n_bytes, spans, kept_bytes in to_sorted_tuples(
            result_df, "doc_id", "n_bytes", "removed_spans", "kept_bytes"
        )
    ]
    expected = [
        (i, len(data), spans, kept_bytes)
        for i, data, spans, kept_bytes in reference_substring_dedup(rows, length)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_skewed_anchor_matches_brute_force(docs):
    boilerplate = "All rights reserved by the made-up firm"
    rows = [
        (i, f"{generate_text(i, 4)} {boilerplate} {generate_text(-i, 4)}")
        for i in range(1, 5_000)
    ]
    data, offsets = to_ragged_bytes(pa.array([text for _, text in rows]))
    fragments = zip(*anchors.split_into_fragments(data, offsets, 50))
    distinct_fragments = {
        (anchor, data[i : i + size].tobytes()) for _, i, size, anchor in fragments
    }
    assert max(Counter(anchor for anchor, _ in distinct_fragments).values()) > 2_000

    result_df = remove_repeated_substrings(docs(rows))
    expected = [
        (i, kept_bytes) for i, _, _, kept_bytes in reference_substring_dedup(rows, 50)
    ]
    assert (
        sum(
            kept_bytes != text.encode()
            for (_, kept_bytes), (_, text) in zip(expected, rows)
        )
        > 1_000
    )
    assert to_sorted_tuples(result_df, "doc_id", "kept_bytes") == sort_rows(expected)


def test_query_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(data_root / "sf0.001", "documents")
    ]
    expected = [
        (
            i,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, data, spans, kept_bytes in reference_substring_dedup(rows, 50)
    ]
    result_df = queries.suffix_array_dedup(spark, str(data_root / "sf0.001"))
    assert to_sorted_tuples(result_df) == sort_rows(expected)
