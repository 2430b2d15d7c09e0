"""Model evaluation, calibration and comparison on held-out splits, and throughput benchmarks."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.errors import MissingModelError
from wardflow.operators import calibration, evaluation
from wardflow.operators.frames import create_local_df, union_all
from wardflow.operators.models import LinearModels
from wardflow.operators.scoring import Scorer
from wardflow.operators.significance import paired_bootstrap
from wardflow.operators.split import HELD_OUT_SPLITS, filter_splits
from wardflow.sources.registry import THROUGHPUT_SCHEMA, StagedModel
from wardflow.sources.storage import Location, materialize, store
from wardflow.sources.versions import Table

_log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    model_id bigint, split string, n_texts bigint, n_correct bigint, accuracy double,
    macro_f1 double,
    classes array<struct<class_name: string, class_precision: double, class_recall: double,
                         f1: double, support: bigint>>,
    confusion array<struct<urgency: string, predicted: string, n_texts: bigint>>"""
CHALLENGE_SCHEMA = """
    model_id bigint, split string, n_texts bigint, macro_f1_staged double, macro_f1_current double,
    difference double, ci_low double, ci_high double, verdict string"""


def report_table(root: Location) -> Table:
    return Table(root, REPORT_SCHEMA, "json")


def evaluate(
    scorer: Scorer, gold: DataFrame, report_root: Location, records: Table
) -> DataFrame:
    """Write the JSON report for val and test, and update each model's record with its val score.

    Only ``macro_f1_val`` is updated in ``records``, and missing records are not inserted. Returns
    the report read back from storage.
    """
    if not scorer.models.heads:
        raise MissingModelError("there is no model to evaluate")
    pair_counts = materialize(
        evaluation.score_and_count_pairs(filter_splits(gold, *HELD_OUT_SPLITS), scorer)
    )
    report = report_table(report_root).replace(
        evaluation.build_full_report(pair_counts)
    )
    if records.exists():
        existing = records.read()
        scores = filter_splits(report, "val").select("model_id", "macro_f1")
        merged = existing.join(scores, "model_id", "left").withColumn(
            "macro_f1_val", F.coalesce("macro_f1", "macro_f1_val")
        )
        records.replace(merged.select(*existing.columns))
    else:
        _log.warning("there are no model records to add the val scores to")
    return report


def calibrate(staged: StagedModel, gold: DataFrame) -> DataFrame:
    """Fit calibration curves on val, store them with the model, and return calibrated test rows.

    The rows are calibrated with the stored curves. The accompanying report has the test split's
    confidence bands and calibration error, before and after calibration. The model is not modified.
    """
    model = staged.model
    scored = store(Scorer(model).predict(_select_held_out(gold)), "held-out-scores")
    test = filter_splits(scored, "test")
    with staged.calibration.versions.commit() as version_dir:
        fitted = calibration.fit_curves(filter_splits(scored, "val"), model.classes)
        curves = (version_dir / "curves").write(fitted)
        calibrated_test = calibration.calibrated(test, curves, model.classes)
        report = union_all(
            evaluation.confidence_bands(df).withColumn(
                "is_calibrated", F.lit(is_calibrated)
            )
            for is_calibrated, df in ((False, test), (True, calibrated_test))
        )
        report = report.withColumn("model_version", F.lit(model.head.model_version))
        (version_dir / "report").write(report, "json")
    return calibrated_test


def evaluate_challengers(
    models: LinearModels, current_id: int, gold: DataFrame, root: Location
) -> DataFrame:
    """Compare each challenger with ``current_id`` on val and test, overwriting the stored results.

    The results are advisory: nothing is promoted. The held-out splits of ``gold`` should not
    overlap with any model's training data.
    """
    if current_id not in models.ids:
        raise MissingModelError(f"no model has the id {current_id}")
    predictions = (
        Scorer(models).score(_select_held_out(gold)).select("*", "fp64.predicted")
    )
    return Table(root, CHALLENGE_SCHEMA).replace(
        paired_bootstrap(predictions, current_id)
    )


def _select_held_out(gold: DataFrame) -> DataFrame:
    return filter_splits(gold, *HELD_OUT_SPLITS).select(
        "doc_key", "split", "urgency", "text"
    )


def measure_throughput(variants: Sequence[LinearModels], texts: DataFrame) -> DataFrame:
    """Time vectorization, classification and end-to-end scoring of all texts for each variant.

    Texts and vectors are materialized first, so timings exclude input preparation. Materializing
    the vectors also warms up the Python workers, which keeps startup cost out of the first timing.
    """
    texts = materialize(texts)
    n_texts, timings = texts.count(), []
    for model in variants:
        scorer = Scorer(model)
        vectors = materialize(scorer.vectorizer.vectorize(texts))
        timings.append(
            {
                "backend": model.backends[0],
                "model_version": model.head.model_version,
                "n_texts": n_texts,
                "vectorize_s": _time_computation(scorer.vectorizer.vectorize(texts)),
                "classify_s": _time_computation(scorer.classify(vectors)),
                "total_s": _time_computation(scorer.score(texts)),
            }
        )
    return create_local_df(texts.sparkSession, timings, THROUGHPUT_SCHEMA).withColumns(
        {
            f"{stage}_texts_per_s": F.col("n_texts") / F.col(f"{stage}_s")
            for stage in ("vectorize", "classify", "total")
        }
    )


def _time_computation(df: DataFrame) -> float:
    start_time = time.perf_counter()
    df.write.format("noop").mode("append").save()
    return time.perf_counter() - start_time
