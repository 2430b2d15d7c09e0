"""Queries that score corpus texts and triage API calls with stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.jobs.serving import publish_rejections, serve
from wardflow.operators import calls, explanations, traffic
from wardflow.operators.models import convert_term_weights
from wardflow.operators.scoring import Scorer
from wardflow.plans import inputs
from wardflow.sources.model_store import (
    CLASSES,
    current_model,
    stored_models,
    read_model_terms,
)
from wardflow.sources.storage import new_scratch_dir
from wardflow.sources.tables import read_table, repartition_across_cores


def score_corpus(
    spark: SparkSession, data_dir: str, backend: str = "fp64"
) -> DataFrame:
    """Score each corpus row with non-null text using the served model.

    Each output row has the ``predicted`` urgency, its ``confidence`` and per-class probabilities.
    """
    texts_df = inputs.read_raw_texts(spark, data_dir).filter(F.col("text").isNotNull())
    return Scorer(current_model(spark, data_dir).at(backend)).predict(texts_df)


def score_fp32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``score_corpus`` in single precision, which halves the size of the weights."""
    return score_corpus(spark, data_dir, "fp32").drop("model_version")


def score_int8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``score_corpus`` with int8 quantization, which makes the weights 8x smaller."""
    return score_corpus(spark, data_dir, "int8").drop("model_version")


def quantize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every stored model's weights to int8, returning one row per model and term.

    A quantized value times ``weight_scale`` is within half a quantization step of the original
    coefficient.
    """
    terms_df = convert_term_weights(read_model_terms(spark, data_dir), ["int8"])
    quantized_cols = (
        F.col("int8")[k].alias(f"q_{name}") for k, name in enumerate(CLASSES)
    )
    return terms_df.select("model_id", "term", "weight_scale", *quantized_cols)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors: one row per call and invalid field, with the ``reason``."""
    return calls.explode_call_faults(
        calls.validate_calls(read_table(spark, data_dir, "api_calls"))
    )


def rejection_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected calls and return the validation error message for each."""
    api_calls_df = read_table(spark, data_dir, "api_calls")
    rejections_df = publish_rejections(
        api_calls_df, new_scratch_dir(spark, "rejections")
    )
    return rejections_df.select(
        "call_id", F.size("faults").alias("n_faults"), "message"
    )


def request_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts to score, one row per accepted call and position."""
    return _load_accepted_texts(spark, data_dir).withColumn("n_chars", F.length("text"))


def serve_requests(
    spark: SparkSession, data_dir: str, backend: str = "fp64"
) -> DataFrame:
    """Process every call with the served model, writing responses and rejections separately.

    Returns one row per call: status 200 with an urgency and a confidence for each text, or 422
    with the validation errors in ``detail``.
    """
    model = current_model(spark, data_dir).at(backend)
    return serve(
        read_table(spark, data_dir, "api_calls"),
        model,
        new_scratch_dir(spark, "serving"),
    )


def candidate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay real traffic to compare staged models with the served model, without needing labels.

    Returns one row per staged model and pair of classes that the served and staged models
    predict for the same texts.
    """
    current_id = current_model(spark, data_dir).head.model_id
    models = stored_models(spark, data_dir)
    return traffic.compare_to_current_model(
        _load_accepted_texts(spark, data_dir), models, current_id
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted text's top five terms favouring the predicted class over the runner-up.

    A small ``margin`` or clinically irrelevant terms indicate that a supervisor should review
    the prediction.
    """
    scorer = Scorer(current_model(spark, data_dir))
    return explanations.explain(_load_accepted_texts(spark, data_dir), scorer)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each accepted text's terms found in the served model's vocabulary.

    A ``prior_only`` text has no in-vocabulary terms, so its prediction uses only the intercepts.
    """
    return traffic.compute_text_coverage(
        _load_accepted_texts(spark, data_dir), current_model(spark, data_dir)
    )


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's vocabulary coverage and confidence per document language.

    Low coverage with high ``mean_confidence`` means predictions for that language are unreliable.
    """
    documents_df = repartition_across_cores(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    texts_df = documents_df.filter(F.col("text").isNotNull()).fillna("", ["lang"])
    return traffic.compute_group_coverage(
        texts_df, current_model(spark, data_dir), "lang"
    )


def _load_accepted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.explode_call_items(
        calls.validate_calls(read_table(spark, data_dir, "api_calls"))
    )
