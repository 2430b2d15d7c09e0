import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.texts import generate_text
from tests.support import records, read_parquet_rows, to_sorted_tuples
from wardflow.llm import queries
from wardflow.llm.language_id import fit_language_filters, identify_language

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Use ten synthetic languages so the language bitmask spans more than one byte.
ALPHABETS = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx", "абв", "山川田"]


@pytest.fixture(scope="module")
def labelled(table):
    rows = [
        dict(text=generate_text(i, 80, list(a)), lang=a)
        for a in ALPHABETS
        for i in range(5)
    ]
    edge_case_rows = [
        dict(text=None, lang="abc"),
        dict(text="123", lang="digits"),
        dict(text="yz", lang=None),
    ]
    return table(LABELLED_SCHEMA, rows + edge_case_rows).coalesce(2)


def test_identifies_language_and_returns_und_for_text_without_letters(docs, labelled):
    texts = [
        generate_text("new", 6, list(alphabet)).upper() + "…" for alphabet in ALPHABETS
    ]
    texts += [None, "", "12 ¿…😀 _", "yz", "abc " * 10 + "def " * 100_000]
    rows = records(
        identify_language(docs(texts), fit_language_filters(labelled)).sort("doc_id")
    )
    assert [row["lang_pred"] for row in rows] == [
        *ALPHABETS,
        "und",
        "und",
        "und",
        "abc",
        "def",
    ]
    assert all(0.8 < row["score"] <= 1 for row in rows[:10])
    assert [row["score"] for row in rows[10:14]] == [0, 0, 0, 0]


def test_scores_are_corrected_for_false_positives_in_saturated_filters(docs, labelled):
    filters = fit_language_filters(labelled, n_slots=384)
    unseen_keys = np.random.default_rng(0).integers(2**50, 2**60, 20_000)
    observed_rates = np.unpackbits(filters.masks(unseen_keys), axis=1)[:, :10].mean(
        axis=0
    )
    assert observed_rates.min() > 0.15
    assert observed_rates == pytest.approx(filters.false_positive_rates, abs=0.03)
    unknown_lang_text = generate_text(
        1, 3_000, [chr(code) for code in range(0xAC00, 0xD7A4)]
    )
    assert (
        records(identify_language(docs([unknown_lang_text]), filters))[0]["score"] < 0.1
    )


def extract_char_ngrams(text):
    padded_words = [
        f" {word} ".encode() for word in regex.findall(r"\p{L}+", text.lower())
    ]
    return [
        w[i : i + n]
        for w in padded_words
        for n in (2, 3, 4, 5)
        for i in range(len(w) - n + 1)
    ]


def test_large_filters_match_exact_ngram_sets(spark, data_root):
    rows = read_parquet_rows(data_root / "sf0.001", "documents")
    counts = defaultdict(Counter)
    for row in rows:
        counts[row["lang"]].update(
            extract_char_ngrams(row["text"]) if row["doc_id"] % 2 else ()
        )
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}

    def is_frequent(ngram, lang):
        max_frequency = max(counts[other][ngram] / totals[other] for other in counts)
        return counts[lang][ngram] / totals[lang] >= max(2e-5, 0.25 * max_frequency)

    ngrams_by_lang = {
        lang: {g for g in counts[lang] if is_frequent(g, lang)}
        for lang in sorted(counts)
    }
    corpus_df = queries.read(spark, str(data_root / "sf0.001"), "documents")
    filters = fit_language_filters(
        corpus_df.filter("doc_id % 2 = 1"), 2e-5, n_slots=1 << 24
    )
    for row in records(identify_language(corpus_df, filters)):
        if doc_ngrams := extract_char_ngrams(row["text"]):
            hit_rates = {
                lang: sum(g in lang_ngrams for g in doc_ngrams) / len(doc_ngrams)
                for lang, lang_ngrams in ngrams_by_lang.items()
            }
            assert hit_rates[row["lang_pred"]] == max(hit_rates.values())
            assert row["score"] == pytest.approx(max(hit_rates.values()), abs=1e-6)


def test_held_out_labels_do_not_affect_predictions(spark, data_root, root):
    data_dir = str(data_root / "sf0.001")
    corrupted_lang = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    relabelled_df = queries.read(spark, data_dir, "documents").withColumn(
        "lang", corrupted_lang
    )
    (root / "documents.parquet").write(relabelled_df)
    before, after = (
        to_sorted_tuples(queries.language_id(spark, path))
        for path in (data_dir, root.path)
    )
    assert after == before


def test_empty_training_set_returns_und(docs, table):
    result = identify_language(
        docs(["words"]), fit_language_filters(table(LABELLED_SCHEMA, []))
    )
    assert to_sorted_tuples(result, "lang_pred", "score") == [("und", 0.0)]


def test_language_id_query_is_accurate_on_held_out_documents(spark, data_root):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(data_root / "sf0.01", "documents")
    }
    rows = records(queries.language_id(spark, str(data_root / "sf0.01")))
    expected_held_out = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in true_labels}
    assert {row["doc_id"]: row["held_out"] for row in rows} == expected_held_out
    assert (
        np.mean(
            [r["lang_pred"] == true_labels[r["doc_id"]] for r in rows if r["held_out"]]
        )
        > 0.98
    )
