import random

import pytest

from tests.llm.texts import normalize_line, generate_text
from tests.support import records, read_parquet_rows, to_sorted_tuples
from wardflow.llm import queries
from wardflow.llm.line_dedup import remove_repeated_units

A, B, C = (generate_text(seed, 8) for seed in "abc")


def reference_line_dedup(texts):
    seen = set()
    for text in texts:
        kept_lines, lines = [], text.split("\n")
        for i, line in enumerate(lines):
            if not (dedup_key := normalize_line(line)) or dedup_key not in seen:
                kept_lines.append(line + "\n" * (i + 1 < len(lines)))
            seen.add(dedup_key)
        yield "".join(kept_lines)


def test_removes_later_duplicates_and_reports_original_offsets(docs):
    texts = ["one two\nthree", "😀\n ONE,  ｔｗｏ!\r\nfour\nfour\nx\nx"]
    rows = records(remove_repeated_units(docs(texts), min_chars=2).sort("doc_id"))
    assert [row["kept_text"] for row in rows] == [texts[0], "😀\nfour\nx\nx"]
    assert [(row["n_units"], row["n_removed"]) for row in rows] == [(2, 0), (6, 2)]
    assert rows[1]["removed_spans"] == [dict(start=2, end=15), dict(start=20, end=25)]


@pytest.mark.parametrize("passage_words", [None, 3])
def test_lines_differing_by_combining_mark_or_symbol_are_not_duplicates(
    docs, passage_words
):
    texts = [
        "दिन अच्छा है",
        "दान अच्छा है",
        "ข้าว",
        "ข่าว",
        "dose > 10 mg",
        "dose < 10 mg",
    ]
    texts += [
        "Temp -5 C",
        "Temp +5 C",
        "x = a+b",
        "x = a-b",
        "1.5 ml",
        "1,5 ml",
        ".5 g",
        "5 g",
    ]
    texts += ["if a != b", "if a = b"] + ["y = a + b", "y = a - b"] * (
        passage_words is None
    )
    result = remove_repeated_units(docs(texts), passage_words=passage_words)
    assert [row["kept_text"] for row in records(result.sort("doc_id"))] == texts


def test_paragraph_mode_compares_whole_paragraphs(docs):
    texts = [f"{A}\n{B}\n\n{C}", f"{A}\n \n\n{A} {B}\n\n{B}"]
    result = remove_repeated_units(docs(texts), unit="paragraph")
    assert to_sorted_tuples(result, "doc_id", "kept_text") == [
        (0, texts[0]),
        (1, f"{A}\n \n\n{B}"),
    ]
    with pytest.raises(ValueError):
        remove_repeated_units(docs(texts), unit="page")


def test_rank_takes_precedence_over_id_with_nulls_last(table):
    rows = [
        dict(doc_id=i, text=A, trust=rank) for i, rank in enumerate([None, 2, 1, 1])
    ]
    ranked_df = table("doc_id long, text string, trust int", rows)
    result = remove_repeated_units(ranked_df, rank_col="trust")
    assert to_sorted_tuples(result, "doc_id", "kept_text") == [
        (0, ""),
        (1, ""),
        (2, A),
        (3, ""),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(docs):
    result = remove_repeated_units(
        docs([(5, A), (5, A), (None, A), (6, None), (7, "")])
    )
    expected = [(5, A, 1), (5, A, 1), (6, None, 0), (7, "", 0), (None, "", 1)]
    assert to_sorted_tuples(result, "doc_id", "kept_text", "n_units") == expected


def test_matches_reference_when_all_documents_share_a_line(docs):
    rng = random.Random(1)
    lines = [generate_text(i, 1 + i % 9) for i in range(400)]
    texts = ["\n".join([*rng.choices(lines, k=4), A]) for _ in range(600)]
    result = remove_repeated_units(docs(texts).repartition(3)).sort("doc_id")
    assert [row["kept_text"] for row in records(result)] == list(
        reference_line_dedup(texts)
    )


def test_matches_reference_on_sample_corpus(spark, data_root):
    rows = sorted(
        read_parquet_rows(data_root / "sf0.001", "documents"),
        key=lambda row: row["doc_id"],
    )
    corpus_df = queries.read_documents(spark, str(data_root / "sf0.001"))
    result = records(remove_repeated_units(corpus_df).sort("doc_id"))
    assert [row["kept_text"] for row in result] == list(
        reference_line_dedup(r["text"] for r in rows)
    )
