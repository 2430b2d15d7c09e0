import math
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import generate_text
from tests.support import records, read_parquet_rows, to_sorted_tuples
from wardflow.llm import quality, queries
from wardflow.llm.quality import (
    QualityModel,
    SparseRows,
    fit_quality_model,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 3))
    x = rng.normal(size=9) / 3
    model = QualityModel(np.array([0.3]), weights, factors, np.zeros(0), np.ones(0), ())
    scores, _ = model.forward(SparseRows(np.arange(9), x, np.array([0, 0, 9])))
    interactions = sum(
        factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(9), 2)
    )
    logits = np.array([0.3, 0.3 + weights @ x + interactions])
    assert scores == pytest.approx(1 / (1 + np.exp(-logits)))


def reference_features(text):
    data = (text or "").encode()
    words = data.lower().split()
    counts = Counter(zlib.crc32(word) % quality.N_BUCKETS for word in words)
    bigrams = list(pairwise(words))
    word_stats = [
        sum(first == second for first, second in bigrams),
        len(bigrams) - len(set(bigrams)),
        len(words) - len(counts),
        math.sqrt(sum(n * (n - 1) for n in counts.values())),
        sum(len(word) == 1 for word in words),
        sum(len(word) > 20 for word in words),
    ]
    class_counts = [
        sum(chr(byte) in byte_class for byte in data)
        for byte_class in quality.BYTE_CLASSES
    ]
    ratios = [n / (len(data) + 30) for n in class_counts] + [
        n / (len(words) + 5) for n in word_stats
    ]
    hashed_features = {
        bucket: math.sqrt(n / len(words)) for bucket, n in counts.items()
    }
    return hashed_features, [*ratios, math.log1p(len(words))]


def test_features_match_reference_implementation():
    texts = [
        generate_text(1, 300).title(),
        None,
        "",
        "A a A\n$$$ 12, é!",
        "x" * 25 + " b c b c",
    ]
    actual = quality._extract_features(
        pa.array(texts), pa.array([[7]] * len(texts), pa.list_(pa.int32()))
    )
    for text, row in zip(texts, pa.table(actual).to_pylist(), strict=True):
        hashed_features, statistics = reference_features(text)
        assert (row["buckets"].pop(), row["values"].pop()) == (7, 0.25)
        assert dict(zip(row["buckets"], row["values"])) == pytest.approx(
            hashed_features
        )
        assert row["statistics"] == pytest.approx(statistics)


def test_adagrad_step_matches_numerical_gradient():
    def train_params(steps):
        model = QualityModel(*map(np.zeros, (1, 4, (4, 2), 0, 0)), ())
        quality._train_adagrad(
            model, SparseRows(np.arange(4), x, np.array([0, 4])), np.ones(1), steps, 0
        )
        return np.concatenate([model.bias, model.weights, model.factors.ravel()])

    def loss(params):
        bias = params[0]
        weights = params[1:5]
        factors = params[5:].reshape(4, 2)
        interactions = sum(
            factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(4), 2)
        )
        penalty = 1e-3 * (weights**2).sum() + 1e-2 * (factors**2).sum()
        return math.log1p(math.exp(-bias - weights @ x - interactions)) + penalty / 2

    x = np.array([0.5, -2.0, 3.0, 1.0])
    initial_params = train_params(0)
    gradient = (
        np.array(
            [
                loss(initial_params + h) - loss(initial_params - h)
                for h in 1e-6 * np.eye(13)
            ]
        )
        / 2e-6
    )
    expected_update = -0.2 * gradient / np.sqrt(0.01 + gradient**2)
    assert train_params(1) - initial_params == pytest.approx(expected_update, abs=1e-8)


def test_learns_xor_interaction_between_words_and_metadata(table):
    rows = [
        dict(doc_id=i, text=("cat", "dog")[i % 2], site=("a", None)[i // 2 % 2])
        for i in range(80)
    ]
    expected = [(i, (i + i // 2) % 2) for i in range(80)]
    labels_df = table(
        LABELS_SCHEMA, [dict(doc_id=i, quality=label) for i, label in expected[:60]]
    )
    docs_df = table("doc_id long, text string, site string", rows)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, ["site"]), threshold=0.5
    )
    assert sorted(to_sorted_tuples(scored_df, "doc_id", "predicted")) == expected


def test_training_sample_is_bounded_and_independent_of_order_and_partitioning(
    docs, table
):
    texts = [generate_text(i, 30) if i % 3 else "$$$ " * (20 + i) for i in range(90)]
    labels = [dict(doc_id=i, quality=int(i % 3 > 0)) for i in range(90)]
    invalid_labels = [
        dict(doc_id=None, quality=0),
        dict(doc_id=1, quality=None),
        dict(doc_id=2, quality=7),
    ]
    model = fit_quality_model(
        docs(texts), table(LABELS_SCHEMA, labels), max_examples=12, steps=80
    )
    duplicated_dfs = docs([*enumerate(texts)] * 2).repartition(5), table(
        LABELS_SCHEMA, invalid_labels + labels[::-1] * 2
    )
    assert np.array_equal(
        fit_quality_model(*duplicated_dfs, (), 12, steps=80).factors, model.factors
    )
    assert np.count_nonzero(model.weights) < 12 * 30
    scored = records(score_quality(docs([*texts, None, ""]), model).sort("doc_id"))
    assert [row["predicted"] for row in scored[:90]] == [
        row["quality"] for row in labels
    ]
    assert 0 <= scored[-1]["score"] == scored[-2]["score"] <= 1


def test_unmatched_labels_do_not_affect_scores(spark, docs):
    docs_df = docs(
        [generate_text(i, 30) if i % 3 else "$$$ " * (20 + i) for i in range(30)]
    )
    all_labels_df = spark.range(50_000).selectExpr(
        "id AS doc_id", "int(id % 3 > 0) AS quality"
    )
    expected, actual = (
        to_sorted_tuples(
            score_quality(
                docs_df,
                fit_quality_model(docs_df, labels_df, max_examples=20, steps=40),
            )
        )
        for labels_df in (all_labels_df.filter("doc_id < 30"), all_labels_df)
    )
    assert actual == expected and {predicted for *_, predicted in actual} == {0, 1}


def test_held_out_labels_do_not_affect_scores(spark, data_root, root):
    data_dir = str(data_root / "sf0.001")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    (root / "labels.parquet").write(
        queries.read(spark, data_dir, "labels").withColumn("quality", flipped_label)
    )
    (root / "documents.parquet").write(queries.read(spark, data_dir, "documents"))
    before, after = (
        to_sorted_tuples(queries.quality_scores(spark, path))
        for path in (data_dir, root.path)
    )
    assert after == before


def test_empty_training_set_gives_neutral_scores(docs, table):
    model = fit_quality_model(docs(["a"]), table(LABELS_SCHEMA, []))
    assert (
        to_sorted_tuples(score_quality(docs(["a", None]), model), "score", "predicted")
        == [(0.5, 0)] * 2
    )


def test_query_is_accurate_on_held_out_documents_of_both_classes(spark, data_root):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(data_root / "sf0.01", "labels")
    }
    rows = records(queries.quality_scores(spark, str(data_root / "sf0.01")))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) > 0.9
