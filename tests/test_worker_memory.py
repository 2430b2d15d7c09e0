"""Jobs must tokenize Arrow batches in chunks. All texts and models here are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.builders import make_keyword_weights, make_keyword_gold_df, model
from tests.support import assert_rows_equal
from wardflow.functions import text
from wardflow.jobs.evaluation import evaluate
from wardflow.operators import evaluation, gates
from wardflow.operators.models import BACKENDS, LinearModels
from wardflow.operators.scoring import Scorer
from wardflow.operators.split import filter_splits
from wardflow.sources.versions import Table


@pytest.fixture
def gold(table, monkeypatch):
    """Build one batch with over 2 MB of text per split and make the tokenizer fail above 1 MB."""
    original_tokenize = text._tokens

    def tokenize_with_size_limit(texts):
        if texts.nbytes > 1 << 20:
            raise MemoryError(f"{texts.nbytes} bytes were tokenized at once")
        return original_tokenize(texts)

    # The package is pickled by value, so this patch also applies on the workers.
    monkeypatch.setattr(text, "_tokens", tokenize_with_size_limit)
    return (
        make_keyword_gold_df(table)
        .coalesce(1)
        .withColumn("text", F.rpad("text", 200_000, "."))
    )


@pytest.fixture
def cues(table):
    return model(table, make_keyword_weights())


def test_evaluation_report_scores_in_chunks(gold, cues, root):
    report = evaluate(
        Scorer(cues), gold, root / "report", Table(root / "none", "model_id long")
    )
    assert_rows_equal(report.select("split", "n_correct"), [("val", 12), ("test", 12)])


def test_quality_gate_scores_in_chunks(gold, cues):
    scores = evaluation.summary(
        evaluation.score_and_count_pairs(filter_splits(gold, "val"), Scorer(cues))
    )
    assert_rows_equal(
        gates.quality_gate(scores, cues, {"run": 1.0}).select("passed"), [(True,)]
    )


def test_multiple_models_score_in_chunks(gold, cues, table):
    scorer = Scorer(
        LinearModels.combine([cues, model(table, make_keyword_weights(), model_id=2)])
    )
    report = evaluation.class_report(evaluation.score_and_count_pairs(gold, scorer))
    assert_rows_equal(report.select("model_id", "f1"), [(1, 1.0), (2, 1.0)] * 10)


def test_single_precision_scores_in_chunks(gold, cues):
    predictions = Scorer(cues.at("fp32")).predict(gold)
    assert_rows_equal(
        predictions.select("doc_key", "predicted"), gold.select("doc_key", "urgency")
    )


def test_backends_are_compared_in_chunks(gold, cues):
    comparison = gates.compare_backends(
        filter_splits(gold, "test"), Scorer(cues.at(*BACKENDS))
    )
    assert_rows_equal(
        gates.equivalence_gate(comparison, cues).select("n_texts", "passed"),
        [(12, True)],
    )


def test_triage_errors_are_scored_in_chunks(gold, cues):
    errors = evaluation.triage_errors(filter_splits(gold, "test"), Scorer(cues))
    assert_rows_equal(errors.select("n_correct", "n_under", "n_over"), [(4, 0, 0)] * 3)
