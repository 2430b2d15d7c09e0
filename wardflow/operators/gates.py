"""The three release gates for a trained model: quality, equivalence and degradation.

Each returns one row per model with a ``passed`` column. A gate with no texts to evaluate fails.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.errors import GateFailedError
from wardflow.functions.numeric import sum_if
from wardflow.operators.evaluation import exact_summary, round_score
from wardflow.operators.frames import create_local_df, explode_records
from wardflow.operators.models import LinearModels
from wardflow.operators.scoring import Scorer

# Release thresholds: two minimums for validation macro-F1, and the fp32 and int8 tolerances.
DEFAULT_FLOOR = 0.5
RAISED_FLOOR = 0.99
MAX_PROBABILITY_DIFF = 1e-4
MAX_MACRO_F1_DROP = 0.02


def quality_gate(
    summary: DataFrame, models: LinearModels, floors: Mapping[str, float]
) -> DataFrame:
    """Check rounded validation macro-F1 against each named floor. The test split is ignored."""
    scores = summary.filter(F.col("split") == "val").select("model_id", "macro_f1")
    records = (
        dict(floor_name=name, min_macro_f1=float(floor))
        for name, floor in floors.items()
    )
    results = _left_join_from_models(scores, models).select(
        "model_id",
        explode_records(records),
        round_score("macro_f1").alias("macro_f1_val"),
    )
    return _with_verdict(results, F.col("macro_f1_val") >= F.col("min_macro_f1"))


def compare_backends(gold: DataFrame, scorer: Scorer) -> DataFrame:
    """Score texts with fp64 and the scorer's other backends in one pass, and count the outcomes.

    Each row has ``model_id``, the true ``urgency``, a predicted class column per backend, the
    count ``n``, and each variant's maximum probability difference as ``VARIANT_diff``.
    """
    _, *variants = backends = scorer.models.backends
    scored = scorer.score(gold.select("doc_key", "urgency", "text"))

    def max_abs_diff(variant: str) -> Column:
        probability_cols = "fp64.probabilities", f"{variant}.probabilities"
        diffs = F.zip_with(
            *probability_cols, lambda full, reduced: F.abs(full - reduced)
        )
        return F.max(F.array_max(diffs)).alias(f"{variant}_diff")

    predicted_cols = (
        F.col(backend)["predicted"].alias(backend) for backend in backends
    )
    return scored.groupBy("model_id", "urgency", *predicted_cols).agg(
        F.count("*").alias("n"), *map(max_abs_diff, variants)
    )


def equivalence_gate(
    comparison: DataFrame, models: LinearModels, max_diff: float = MAX_PROBABILITY_DIFF
) -> DataFrame:
    """Check that fp32 predicts the same classes as fp64, with probabilities within ``max_diff``."""
    metrics = comparison.groupBy("model_id").agg(
        F.sum("n").alias("n_texts"),
        F.max("fp32_diff").alias("max_diff"),
        _count_changed("fp32"),
    )
    results = _left_join_from_models(metrics, models).fillna(
        0, ["n_texts", "n_changed"]
    )
    return _with_verdict(
        results, (F.col("max_diff") <= max_diff) & (F.col("n_changed") == 0)
    )


def degradation_gate(
    comparison: DataFrame, models: LinearModels, max_drop: float = MAX_MACRO_F1_DROP
) -> DataFrame:
    """Check that int8 lowers unrounded macro-F1 by at most ``max_drop``. Predictions may differ."""
    # Using the fp64 prediction as ground truth counts unchanged predictions in the same pass.
    views = {
        "fp64": ("truth", "fp64"),
        "int8": ("truth", "int8"),
        "change": ("fp64", "int8"),
    }
    records = (
        dict(view=view, urgency=F.col(label_col), predicted=F.col(predicted_col))
        for view, (label_col, predicted_col) in views.items()
    )
    pairs = comparison.withColumnRenamed("urgency", "truth").select(
        "*", explode_records(records)
    )

    def get_metric(view: str, metric_expr: str) -> Column:
        return F.expr(f"max({metric_expr}) FILTER (WHERE view = '{view}')")

    metrics = (
        exact_summary(pairs.repartition("model_id"), ["model_id", "view"])
        .groupBy("model_id")
        .agg(
            get_metric("change", "n_texts").alias("n_texts"),
            get_metric("change", "n_texts - n_correct").alias("n_changed"),
            round_score(get_metric("fp64", "macro_f1")).alias("macro_f1_fp64"),
            round_score(get_metric("int8", "macro_f1")).alias("macro_f1_int8"),
            # Rounding to 12 digits removes only floating-point noise, so a drop at the limit passes.
            F.bround(
                get_metric("fp64", "macro_f1") - get_metric("int8", "macro_f1"), 12
            ).alias("macro_f1_drop"),
        )
    )
    results = _left_join_from_models(metrics, models)
    return _with_verdict(
        results.fillna(0, ["n_texts", "n_changed"]), F.col("macro_f1_drop") <= max_drop
    )


def require_passed(verdicts: DataFrame, model_ids: Iterable[int]) -> None:
    """Raise ``GateFailedError`` if any given model has a missing or failed verdict (strict mode)."""
    required_ids = set(model_ids)
    rows = verdicts.filter(F.col("model_id").isin(required_ids)).collect()
    failures = [str(row.asDict()) for row in rows if not row.passed]
    failures += [
        f"no verdict on {id_}" for id_ in required_ids - {row.model_id for row in rows}
    ]
    if failures:
        raise GateFailedError(f"gate not passed: {'; '.join(failures)}")


def _count_changed(variant: str) -> Column:
    return sum_if(~F.col("fp64").eqNullSafe(F.col(variant)), "n").alias("n_changed")


def _left_join_from_models(df: DataFrame, models: LinearModels) -> DataFrame:
    ids = ({"model_id": model_id} for model_id in models.ids)
    return create_local_df(df.sparkSession, ids, "model_id bigint").join(
        df, "model_id", "left"
    )


def _with_verdict(df: DataFrame, pass_condition: Column) -> DataFrame:
    return df.withColumn("passed", F.coalesce(pass_condition, F.lit(False)))
