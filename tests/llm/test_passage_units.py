import random
import re

import pytest

from tests.llm.texts import normalize_line, normalize_words
from tests.support import read_parquet_rows, to_sorted_tuples
from wardflow.llm import queries
from wardflow.llm.line_dedup import remove_repeated_units


def words(rng, n):
    return " ".join(f"é{rng.randrange(10**9)}" for _ in range(n))


def run_passage_dedup(df):
    result_df = remove_repeated_units(df, passage_words=50).sort("doc_id")
    return result_df.select("kept_text", "removed_spans").collect()


def test_keeps_only_first_occurrence_of_inline_passage(docs):
    rng = random.Random(1)
    passages = [words(rng, n) for n in [50] * 20 + [51, 80, 400]]
    contexts = [
        (words(rng, rng.randrange(1, 90)), words(rng, 30)) for _ in passages * 2
    ]
    occurrences = passages + [passage.upper() for passage in passages]
    texts = [
        f"{left} {passage}, {right}"
        for passage, (left, right) in zip(occurrences, contexts)
    ]
    actual = run_passage_dedup(docs(texts))
    n = len(passages)
    assert [kept_text for kept_text, _ in actual[:n]] == texts[:n]
    for text, (left, right), (kept_text, [(start, end)]) in zip(
        texts[n:], contexts[n:], actual[n:]
    ):
        assert kept_text == text[:start] + text[end:]
        assert kept_text == f"{left} , {right}"


def test_handles_null_short_unique_and_periodic_texts(docs):
    texts = [
        None,
        "",
        "?!",
        "a few words",
        words(random.Random(2), 30_000),
        "ha " * 500,
    ]
    *unchanged, periodic = [
        kept_text for kept_text, _ in run_passage_dedup(docs(texts))
    ]
    assert unchanged == texts[:-1]
    # Only the first 50-word window is retained.
    assert periodic.split() == ["ha"] * 50
    assert to_sorted_tuples(remove_repeated_units(docs([]), passage_words=50)) == []


def reference_passage_dedup(texts, length):
    seen_lines, seen_passages = {}, {}
    for doc_idx, text in enumerate(texts):
        removed_offsets = set()
        for line in re.finditer(r"[^\n]*\n?", text):
            normalized = normalize_line(line[0])
            location = (doc_idx, line.start())
            if normalized and seen_lines.setdefault(normalized, location) != location:
                removed_offsets.update(range(*line.span()))
        tokens = normalize_words(text)
        terms = tuple(word for word, _, _ in tokens)
        for pos in range(len(terms) - length + 1):
            first_doc_idx, first_pos = seen_passages.setdefault(
                terms[pos : pos + length], (doc_idx, pos)
            )
            if (first_doc_idx, first_pos) != (doc_idx, pos):
                start = pos if first_doc_idx < doc_idx else max(pos, first_pos + length)
                removed_offsets.update(
                    range(tokens[start][1], tokens[pos + length - 1][2])
                )
        yield "".join(c for i, c in enumerate(text) if i not in removed_offsets)


@pytest.mark.parametrize("length", [2, 9])
def test_overlapping_passages_from_multiple_sources_match_brute_force(docs, length):
    rng = random.Random(length)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(120))) for _ in range(150)]
    texts += ["x y " * 7, "p q r " * 30]
    rows = list(enumerate(texts))
    result_df = remove_repeated_units(docs(rows + rows[:5]), passage_words=length)
    actual = dict(to_sorted_tuples(result_df, "doc_id", "kept_text"))
    assert actual == dict(enumerate(reference_passage_dedup(texts, length)))


def test_query_matches_brute_force_and_fully_removes_long_passages(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    actual = dict(
        to_sorted_tuples(queries.line_dedup(spark, data_dir), "doc_id", "kept_text")
    )
    ids, texts = zip(
        *sorted(
            (r["doc_id"], r["text"]) for r in read_parquet_rows(data_dir, "documents")
        )
    )
    assert actual == dict(zip(ids, reference_passage_dedup(texts, 50)))


def test_query_removes_short_duplicate_lines_but_keeps_lines_without_words(
    spark, docs, root
):
    texts = [f"{title}\n\n---\nAll rights reserved.\nx\n" for title in ("One", "Two")]
    (root / "documents.parquet").write(docs(texts))
    actual = to_sorted_tuples(
        queries.line_dedup(spark, root.path), "doc_id", "kept_text"
    )
    assert actual == [(0, texts[0]), (1, "Two\n\n---\n")]
