import random
import re

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.brute_force import sha256
from tests.llm.texts import generate_text
from tests.support import sort_rows, records, read_parquet_rows, to_sorted_tuples
from wardflow.llm import queries
from wardflow.llm.decontamination import decontaminate
from wardflow.llm.suffix_automaton import SuffixAutomaton


@pytest.fixture(scope="module")
def items(table):
    schema = "item_id long, text string"
    return lambda rows: table(schema, (dict(item_id=i, text=text) for i, text in rows))


def words(text):
    lowercased = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_decontaminate(texts, benchmark, window):
    ngram_index = {}
    for item_id, item_words in (
        (i, words(text)) for i, text in benchmark if words(text)
    ):
        for i in range(max(len(item_words) - window, 0) + 1):
            ngram_index.setdefault(item_words[i : i + window], set()).add(str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    for doc_words in map(words, texts):
        ngrams = (
            (i, doc_words[i : i + n])
            for n in ngram_sizes
            for i in range(len(doc_words) - n + 1)
        )
        matches = [(i, ngram) for i, ngram in ngrams if ngram in ngram_index]
        hit_positions = {
            i + offset for i, ngram in matches for offset in range(len(ngram))
        }
        yield len(doc_words), len(hit_positions), sorted(
            set().union(*(ngram_index[ngram] for _, ngram in matches))
        )


@given(
    st.lists(st.text("ab", min_size=1, max_size=9), max_size=5),
    st.text("abc"),
    st.integers(1, 5),
)
@example(["ab" * 60, "a" * 70], "c" + "ab" * 90 + "a" * 100, 4)
def test_automaton_finds_all_windows_and_longest_match(benchmark, text, window):
    automaton = SuffixAutomaton.of(
        (list(x.encode()), min(window, len(x))) for x in benchmark
    )
    alphabet = set("".join(benchmark))
    matches = automaton.matches(
        np.array([ord(c) if c in alphabet else -1 for c in text], np.int64)
    )
    assert {
        (end, automaton.window_sizes[window_id], longest_match, i)
        for end, window_id, longest_match in zip(*matches)
        for i in automaton.items_with([window_id])
    } == {
        (
            end,
            size,
            end - min(s for s in range(end) if text[s:end] in "|".join(benchmark)),
            i,
        )
        for i, item in enumerate(benchmark)
        for size in [min(window, len(item))]
        for end in range(size, len(text) + 1)
        if text[end - size : end] in item
    }
    assert len(automaton.links) <= 2 * sum(map(len, benchmark)) + 1


def test_removes_spans_meeting_length_or_coverage_threshold(docs, items):
    edge_case_items = [(None, "q"), (3, None), (4, "!")]
    benchmark_df = items(
        [(10, "a b c d e f g h i j"), (9, "x y z é"), *edge_case_items]
    )
    texts = ["😀 1 2 3 4 5 6, B-C  d E; X y z. 7", "a b c, y z É", "q Q 1", None, ""]
    result = decontaminate(docs(texts), benchmark_df, window=4, item_coverage=0.75)
    first_row = records(result.filter("doc_id = 0"))[0]
    assert first_row["removed_spans"] == [dict(start=15, end=30)]
    assert (first_row["n_words"], first_row["n_hit"], first_row["longest_match"]) == (
        15,
        7,
        4,
    )
    assert to_sorted_tuples(result, "doc_id", "clean_text", "item_ids", "discard") == [
        (0, "😀 1 2 3 4 5 6, . 7", ["10", "9"], False),
        (1, texts[1], [], False),
        (2, " 1", [], True),
        (3, None, [], False),
        (4, "", [], False),
    ]


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 1_500], ids=["one automaton", "shards"]
)
def test_hits_match_reference(docs, items, automaton_bytes):
    rng = random.Random(10)
    benchmark = [(i, generate_text(i, rng.randint(2, 30))) for i in range(40)] * 2
    passages = [text[rng.randrange(12) :] for _, text in benchmark] + [
        t for _, t in benchmark
    ]
    texts = [" ".join(rng.choices(passages, k=3)) for _ in range(100)]
    texts.append(generate_text(-1, 100_000) + passages[-1])
    result = decontaminate(
        docs(texts), items(benchmark), automaton_bytes=automaton_bytes
    )
    actual = [
        (r["n_words"], r["n_hit"], r["item_ids"])
        for r in records(result.sort("doc_id"))
    ]
    assert actual == list(reference_decontaminate(texts, benchmark, 10))


def test_large_benchmark_runs_in_single_pass_without_shuffle(docs, items):
    benchmark = [(i, generate_text(i, 100)) for i in range(3_200)]
    assert sum(len(text) for _, text in benchmark) > 2_000_000
    texts = [
        f"{generate_text(-i, 50)} {benchmark[i][1][200:500]} {generate_text(i / 7, 9)}"
        for i in range(1, 60)
    ]
    result = decontaminate(docs(texts), items(benchmark))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    actual = [(r["n_words"], r["n_hit"], r["item_ids"]) for r in records(result)]
    assert actual == list(reference_decontaminate(texts, benchmark, 10))


def test_empty_benchmark_produces_no_hits(docs, items):
    assert to_sorted_tuples(
        decontaminate(docs(["a b"]), items([])), "n_words", "n_hit"
    ) == [(2, 0)]


def test_benchmark_overlap_query_matches_reference(spark, data_root):
    rows = read_parquet_rows(data_root / "sf0.01", "documents")
    benchmark = [
        tuple(item.values())
        for item in read_parquet_rows(data_root / "sf0.01", "benchmark")
    ]
    expected = [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for row, (n_words, n_hit, item_ids) in zip(
            rows, reference_decontaminate([r["text"] for r in rows], benchmark, 10)
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(
        queries.benchmark_overlap(spark, str(data_root / "sf0.01"))
    ) == sort_rows(expected)
