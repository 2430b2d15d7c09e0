"""Batch inference for a table of triage API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.jobs.concurrency import run_concurrently
from wardflow.operators import calls
from wardflow.operators.calibration import CalibratedScorer
from wardflow.operators.models import LinearModels
from wardflow.operators.scoring import Scorer
from wardflow.sources.storage import Location, materialize
from wardflow.sources.versions import VersionedOutput


def serve(
    api_calls: DataFrame,
    model: LinearModels,
    root: Location,
    curves: DataFrame | None = None,
) -> DataFrame:
    """Write ``responses`` and ``rejected`` as one version under ``root``.

    Returns one row per call, read back from storage: its status, and either its classes and
    confidences in input order or its rejection reasons. Predictions are calibrated if the model's
    ``curves`` are provided.
    """
    scorer, validated = run_concurrently(
        root.spark,
        lambda: Scorer(model) if curves is None else CalibratedScorer(model, curves),
        lambda: materialize(calls.validate_calls(api_calls)),
    )
    with VersionedOutput(root).commit() as version_dir:
        responses, rejected = run_concurrently(
            root.spark,
            lambda: (version_dir / "responses").write(
                calls.build_responses(validated, scorer)
            ),
            lambda: (version_dir / "rejected").write(calls.build_rejections(validated)),
        )
    response_summary = responses.select(
        "call_id",
        F.lit(calls.STATUS_OK).alias("status_code"),
        F.size("results").alias("n_results"),
        F.col("results.predicted").alias("urgencies"),
        F.col("results.confidence").alias("confidences"),
        F.col("results")[0]["model_version"].alias("model_version"),
    )
    rejection_summary = rejected.select(
        "call_id",
        F.lit(calls.STATUS_REJECTED).alias("status_code"),
        F.lit(0).alias("n_results"),
        "detail",
    )
    return response_summary.unionByName(rejection_summary, allowMissingColumns=True)


def publish_rejections(api_calls: DataFrame, root: Location) -> DataFrame:
    """Validate the calls without scoring them, and overwrite the rejections table under ``root``."""
    with VersionedOutput(root).commit() as version_dir:
        return (version_dir / "rejected").write(
            calls.build_rejections(calls.validate_calls(api_calls))
        )
