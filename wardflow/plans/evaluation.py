"""Queries that evaluate the stored models on the held-out gold splits.

Gate queries run in strict mode when ``required`` lists model IDs, and raise an error unless all
of those models pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.jobs.concurrency import run_concurrently
from wardflow.jobs.evaluation import (
    calibrate,
    evaluate_challengers,
    evaluate,
    measure_throughput,
)
from wardflow.operators import evaluation, gates
from wardflow.operators.models import BACKENDS, LinearModels
from wardflow.operators.scoring import Scorer
from wardflow.operators.split import HELD_OUT_SPLITS
from wardflow.plans import inputs
from wardflow.sources.model_store import CLASSES, current_model, stored_models
from wardflow.sources.registry import ModelRegistry
from wardflow.sources.storage import materialize, new_scratch_dir
from wardflow.sources.tables import SCHEMAS, read_table
from wardflow.sources.versions import Table


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and macro-F1, one row per stored model and split (val and test).

    Also writes a JSON report that includes per-class metrics and the confusion matrix, and
    updates each model's record with its validation score.
    """
    scratch_dir = new_scratch_dir(spark, "evaluation")
    model_records = Table(
        scratch_dir / "records", SCHEMAS["model_store"] + ", macro_f1_val double"
    )
    _, (gold_df, scorer) = run_concurrently(
        spark,
        lambda: model_records.replace(read_table(spark, data_dir, "model_store")),
        lambda: _load_gold_and_scorer(spark, data_dir, HELD_OUT_SPLITS),
    )
    return evaluate(scorer, gold_df, scratch_dir / "report", model_records).drop(
        "classes", "confusion"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's confusion matrix on the val and test splits.

    One row per model, split, true ``urgency`` and ``predicted`` class, including zero counts.
    """
    return evaluation.confusion_matrix(
        evaluation.score_and_count_pairs(
            *_load_gold_and_scorer(spark, data_dir, HELD_OUT_SPLITS)
        )
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's per-class metrics on the val and test splits.

    Includes ``macro avg`` and ``weighted avg`` summary rows.
    """
    return evaluation.class_report(
        evaluation.score_and_count_pairs(
            *_load_gold_and_scorer(spark, data_dir, HELD_OUT_SPLITS)
        )
    )


def triage_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the served model's under- and over-triage on the test split per clinical category.

    ``n_under`` counts the high-risk errors, where the predicted urgency is below the true one.
    """
    return evaluation.triage_errors(
        *_load_gold_and_scorer(spark, data_dir, ["test"], models=current_model)
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the served model's confidence calibration on the val and test splits.

    One row per split and monitored confidence band, with its observed accuracy.
    """
    return evaluation.calibration(
        *_load_gold_and_scorer(spark, data_dir, HELD_OUT_SPLITS, models=current_model)
    )


def calibrate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the served model on the val split and return probabilities for each test text.

    The calibration curves are stored with the model, along with the test calibration error
    before and after calibration.
    """
    served_model = ModelRegistry(new_scratch_dir(spark, "models")).adopt(
        current_model(spark, data_dir)
    )
    calibrated_df = calibrate(
        served_model, inputs.load_gold_for_scoring(spark, data_dir, HELD_OUT_SPLITS)
    )
    prediction_cols = ("predicted", "confidence", *(f"p_{name}" for name in CLASSES))
    return calibrated_df.select(
        "doc_key", "urgency", "raw_confidence", *prediction_cols
    )


def challenger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a comparison of each staged model with the served model on val and test.

    The ``verdict`` is ``undecided`` if the 95% confidence interval of the macro-F1 gain includes 0.
    """
    current_id = current_model(spark, data_dir).head.model_id
    gold_df = inputs.load_gold_for_scoring(spark, data_dir, HELD_OUT_SPLITS)
    models = stored_models(spark, data_dir)
    return evaluate_challengers(
        models, current_id, gold_df, new_scratch_dir(spark, "challenge")
    )


def backend_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored model and test text where int8 and fp64 predictions differ.

    ``downgraded`` flags rows where int8 predicts a lower urgency.
    """
    return evaluation.find_int8_disagreements(
        *_load_gold_and_scorer(spark, data_dir, ["test"], "int8")
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[int] = (),
    floor_name: str = "default",
) -> DataFrame:
    """Check each stored model against the default and raised macro-F1 thresholds.

    This is the first release gate. It uses the val split to keep test metrics unbiased.
    ``floor_name`` selects the threshold enforced in strict mode.
    """
    val_df, scorer = _load_gold_and_scorer(spark, data_dir, ["val"])
    summary_df = evaluation.summary(evaluation.score_and_count_pairs(val_df, scorer))
    thresholds = {"default": gates.DEFAULT_FLOOR, "raised": gates.RAISED_FLOOR}
    verdicts_df = gates.quality_gate(summary_df, scorer.models, thresholds)
    return _enforce_gate(verdicts_df, required, F.col("floor_name") == floor_name)


def equivalence_gate(
    spark: SparkSession, data_dir: str, required: Sequence[int] = ()
) -> DataFrame:
    """Check that each stored model's fp32 predictions match its fp64 predictions.

    This is the second release gate. Single precision should only add rounding noise, so any
    changed prediction on the test split fails the gate.
    """
    test_df, scorer = _load_gold_and_scorer(spark, data_dir, ["test"], "fp32")
    verdicts_df = gates.equivalence_gate(
        gates.compare_backends(test_df, scorer), scorer.models
    )
    return _enforce_gate(verdicts_df, required)


def degradation_gate(
    spark: SparkSession, data_dir: str, required: Sequence[int] = ()
) -> DataFrame:
    """Check each stored model's macro-F1 drop under int8 quantization.

    This is the third release gate. Quantization may flip borderline predictions, so only the
    drop in test macro-F1 is limited.
    """
    test_df, scorer = _load_gold_and_scorer(spark, data_dir, ["test"], "int8")
    verdicts_df = gates.degradation_gate(
        gates.compare_backends(test_df, scorer), scorer.models
    )
    return _enforce_gate(verdicts_df, required).drop("macro_f1_drop")


def scoring_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the served model's throughput on the test split, one row per backend.

    Reports seconds and texts per second for vectorization, classification and both in one pass.
    """
    model = current_model(spark, data_dir)
    texts_df = inputs.load_gold_for_scoring(spark, data_dir, ["test"]).select(
        "doc_key", "text"
    )
    return measure_throughput([model.at(backend) for backend in BACKENDS], texts_df)


def _load_gold_and_scorer(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[str],
    *variants: str,
    models: Callable[[SparkSession, str], LinearModels] = stored_models,
) -> tuple[DataFrame, Scorer]:
    """Concurrently load the gold splits and build a scorer for fp64 and the given variants."""
    return run_concurrently(
        spark,
        lambda: inputs.load_gold_for_scoring(spark, data_dir, splits),
        lambda: Scorer(models(spark, data_dir).at("fp64", *variants)),
    )


def _enforce_gate(
    verdicts_df: DataFrame, required: Sequence[int], condition: Column | bool = True
) -> DataFrame:
    if required:
        verdicts_df = materialize(verdicts_df)
        gates.require_passed(verdicts_df.filter(F.lit(condition)), required)
    return verdicts_df
