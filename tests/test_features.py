import math
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows_equal, records, settings, to_sorted_tuples
from wardflow.functions.text import normalized, partial_term_totals, term_counts
from wardflow.operators.features import fit_vocabulary

TEXTS_SCHEMA = "id int, text string"


def make_texts_df(table, texts):
    return table(TEXTS_SCHEMA, (dict(id=i, text=text) for i, text in enumerate(texts)))


def test_normalization_lowercases_first_and_strips_only_combining_marks(table):
    cases = {
        "Irradiação no BRAÇO\n": "irradiacao no braco\n",
        "Straße ﬁbrose Łø": "straße fibrose łø",
        "A™\u00a0e\u0301 İ ΟΔΟΣ": "aTM e i οδος",
        "": "",
        None: None,
    }
    result_df = make_texts_df(table, cases).select(
        "text", normalized("text").alias("plain")
    )
    assert_rows_equal(result_df, cases.items())


def test_bigrams_span_punctuation_and_dropped_characters(table):
    terms_df = make_texts_df(table, ["Zone B lump, 3.5 ml", "a b c"]).select(
        F.inline(term_counts("text"))
    )
    assert_rows_equal(
        terms_df, [(term, 1) for term in ("zone", "lump", "ml", "zone lump", "lump ml")]
    )


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_term_counts_match_reference_regex_on_edge_case_texts(spark, table, batch_rows):
    rng = random.Random(2)
    alphabet = "aaB_7 \t\n\x00\x1f-é\u0301ßﬁ½²İΣ\u00ad\u2028\u0085脈한क\u093f\U0001fa7a\U0001d6fc"
    texts = [
        None,
        "",
        "x",
        *("".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(400)),
    ]
    expected = [
        (i, *entry)
        for i, text in enumerate(texts)
        for entry in brute_force.count_terms(text).items()
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert_rows_equal(
            make_texts_df(table, texts).select("id", F.inline(term_counts("text"))),
            expected,
        )


def test_tfidf_matches_hand_computed_values(table):
    corpus_df = make_texts_df(table, ["aa aa bb", "aa bb cc", "aa bb", "aa dd"])
    vocabulary = fit_vocabulary(corpus_df)
    rare_idf = math.log(5 / 4) + 1
    assert_rows_equal(
        vocabulary.terms,
        [("aa", 0, 4, 5, 1.0), ("aa bb", 1, 3, 3, rare_idf), ("bb", 2, 3, 3, rare_idf)],
    )
    vectors = {
        row["id"]: row["vector"] for row in records(vocabulary.vectorize(corpus_df))
    }
    assert vectors[0]["weights"] == pytest.approx(
        [0.699498, 0.505323, 0.505323], abs=1e-6
    )
    assert vectors[1]["weights"] == pytest.approx(
        [0.500491, 0.612172, 0.612172], abs=1e-6
    )
    assert vectors[3] == {"keys": [0], "tf": [1], "weights": [1.0]}


def test_max_terms_keeps_most_frequent_terms_and_breaks_ties_alphabetically(table):
    corpus_df = make_texts_df(
        table,
        ["zz", "zz", "zz", "cc", "cc", "bb", "bb", "dd", "dd", "aa aa aa aa", "?"],
    )
    vocabulary = fit_vocabulary(corpus_df, min_df=2, max_terms=3)
    assert to_sorted_tuples(vocabulary.terms, "term", "term_id") == [
        ("bb", 0),
        ("cc", 1),
        ("zz", 2),
    ]
    assert vocabulary.size == 3
    assert vocabulary.terms.filter("term = 'zz'").first().idf == pytest.approx(
        math.log(12 / 4) + 1
    )


@pytest.mark.parametrize("values", [[], ["?", None], ["once only"]])
def test_vocabulary_can_be_empty(table, values):
    vocabulary = fit_vocabulary(make_texts_df(table, values))
    assert vocabulary.size == vocabulary.terms.count() == 0
    assert to_sorted_tuples(
        vocabulary.vectorize(make_texts_df(table, ["once"])).select("vector.*")
    ) == [([], [], [])]


def test_term_counting_peak_memory_does_not_scale_with_batch_size():
    def measure_peak_bytes(n_texts):
        batch = pa.record_batch({"text": ["aa bb " * 100] * n_texts})
        doc_freq = Counter()
        corpus_freq = Counter()
        tracemalloc.start()
        try:
            for totals in partial_term_totals(iter([batch])):
                for row in totals.to_pylist():
                    doc_freq[row["term"]] += row["df"]
                    corpus_freq[row["term"]] += row["cf"]
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        counts_per_text = {"": 0, "aa": 100, "bb": 100, "aa bb": 100, "bb aa": 99}
        assert dict(doc_freq) == dict.fromkeys(counts_per_text, n_texts)
        assert dict(corpus_freq) == {
            term: n * n_texts for term, n in counts_per_text.items()
        }
        return peak

    assert measure_peak_bytes(1_000) * 1.5 > measure_peak_bytes(8_000)


def test_terms_stay_aligned_with_rows_across_chunks(table):
    texts = [
        None,
        "É " + "aa " * 200_000,
        "",
        *(f"Ç w{i} bb " * 9_000 for i in range(20)),
        None,
    ]
    corpus_df = make_texts_df(table, texts).coalesce(1)
    counts = [brute_force.count_terms(text) for text in texts]
    expected = [
        (i, *entry)
        for i, text_counts in enumerate(counts)
        for entry in text_counts.items()
    ]
    assert_rows_equal(corpus_df.select("id", F.inline(term_counts("text"))), expected)
    normalized_texts = [
        text and text.replace("É", "e").replace("Ç", "c") for text in texts
    ]
    assert_rows_equal(
        corpus_df.select("id", normalized("text")), enumerate(normalized_texts)
    )

    vocabulary = fit_vocabulary(corpus_df, min_df=1)
    terms = vocabulary.table["term"].to_pylist()
    for row in records(vocabulary.vectorize(corpus_df)):
        entries = zip(row["vector"]["keys"], row["vector"]["tf"], strict=True)
        assert {terms[key]: tf for key, tf in entries} == counts[row["id"]]
