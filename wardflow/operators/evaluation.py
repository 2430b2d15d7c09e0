"""Classification metrics.

Texts are scored and counted once. Every metric is then derived from ``pairs``: the count ``n``
of texts per true ``urgency`` and ``predicted`` class, grouped by ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.histogram import CONFIDENCE_BUCKETS
from wardflow.functions.numeric import ratio_or_zero, round_half_even
from wardflow.operators.frames import explode_records
from wardflow.operators.scoring import Scorer
from wardflow.operators.taxonomy import severity_of

MODEL_AND_SPLIT = ("model_id", "split")
SCORE_DIGITS = 4
_METRIC_COLUMNS = ("class_precision", "class_recall", "f1")


def score_and_count_pairs(gold: DataFrame, scorer: Scorer) -> DataFrame:
    """Score gold texts at full precision and count (true, predicted) pairs per model and split."""
    scored = scorer.score(gold.select("doc_key", "split", "urgency", "text"))
    return count_pairs(scored.select("*", "fp64.predicted"), MODEL_AND_SPLIT)


def count_pairs(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*keys, "urgency", "predicted").agg(
        F.count("*").alias("n")
    )


def class_scores(pairs: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT) -> DataFrame:
    """Compute precision, recall, F1 and support for every true or predicted class."""
    n = F.col("n")
    true_positives = F.when(F.col("urgency") == F.col("predicted"), n).otherwise(0)
    class_records = [
        dict(class_name=F.col("urgency"), hits=true_positives, support=n, picked=0),
        dict(class_name=F.col("predicted"), hits=0, support=0, picked=n),
    ]
    totals = (
        pairs.select(*keys, explode_records(class_records))
        .groupBy(*keys, "class_name")
        .agg(*(F.sum(name).alias(name) for name in ("hits", "support", "picked")))
    )
    return totals.select(
        *keys,
        "class_name",
        ratio_or_zero("hits", "picked").alias("class_precision"),
        ratio_or_zero("hits", "support").alias("class_recall"),
        ratio_or_zero(2 * F.col("hits"), F.col("support") + F.col("picked")).alias(
            "f1"
        ),
        "support",
        "hits",
    )


def class_report(pairs: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT) -> DataFrame:
    """Return the per-class scores along with their ``macro avg`` and ``weighted avg``."""
    report_records = [
        dict(line=F.col("class_name"), share=1),
        dict(line="macro avg", share=1),
        dict(line="weighted avg", share=F.col("support")),
    ]
    means = (
        F.expr(f"sum({name} * share) / sum(share) AS {name}")
        for name in _METRIC_COLUMNS
    )
    return (
        class_scores(pairs, keys)
        .select("*", explode_records(report_records))
        .groupBy(*keys, F.col("line").alias("class_name"))
        .agg(*means, F.sum("support").alias("support"))
    )


def exact_summary(pairs: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT) -> DataFrame:
    """Compute accuracy and macro-F1. Macro-F1 is unweighted, so rare classes count equally."""
    grouped = class_scores(pairs, keys).groupBy(*keys)
    return grouped.agg(
        F.sum("support").alias("n_texts"),
        F.sum("hits").alias("n_correct"),
        (F.sum("hits") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
    )


def summary(pairs: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT) -> DataFrame:
    """Return ``exact_summary`` with the scores rounded for reporting."""
    rounded = {name: round_score(name) for name in ("accuracy", "macro_f1")}
    return exact_summary(pairs, keys).withColumns(rounded)


def round_score(score: Column | str) -> Column:
    return round_half_even(score, SCORE_DIGITS)


def confusion_matrix(
    pairs: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT
) -> DataFrame:
    """Return the confusion matrix over each group's true classes, including zero counts."""
    cell = F.struct("urgency", "predicted")
    groups = pairs.groupBy(*keys).agg(
        F.collect_set("urgency").alias("classes"),
        F.map_from_entries(F.collect_list(F.struct(cell, "n"))).alias("cells"),
    )
    matrix = groups.withColumn("urgency", F.explode("classes")).withColumn(
        "predicted", F.explode("classes")
    )
    n_texts = F.coalesce(F.try_element_at("cells", cell), F.lit(0))
    return matrix.select(*keys, "urgency", "predicted", n_texts.alias("n_texts"))


def build_full_report(
    pairs: DataFrame, keys: Sequence[str] = MODEL_AND_SPLIT
) -> DataFrame:
    """Return one summary row per group, with nested ``classes`` and ``confusion`` arrays."""

    def collect_structs(df: DataFrame, name: str) -> DataFrame:
        entry = F.struct(*df.drop(*keys).columns)
        return df.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias(name))

    # Groups are small. Repartition by key once so the three report sections need no more shuffles.
    pairs = pairs.repartition(*keys)
    return (
        summary(pairs, keys)
        .join(collect_structs(class_report(pairs, keys), "classes"), list(keys))
        .join(collect_structs(confusion_matrix(pairs, keys), "confusion"), list(keys))
    )


def triage_errors(gold: DataFrame, scorer: Scorer) -> DataFrame:
    """Count correctly triaged, under-triaged and over-triaged texts per category."""
    scored = scorer.predict(gold.select("doc_key", "category", "urgency", "text"))
    severity_diff = severity_of("predicted") - severity_of("urgency")
    counts = scored.groupBy("category", "urgency").agg(
        F.count("*").alias("n_texts"),
        F.count_if(severity_diff == 0).alias("n_correct"),
        F.count_if(severity_diff < 0).alias("n_under"),
        F.count_if(severity_diff > 0).alias("n_over"),
    )
    return counts.withColumn("under_rate", F.col("n_under") / F.col("n_texts"))


def calibration(gold: DataFrame, scorer: Scorer) -> DataFrame:
    """Score gold texts with one model and return their ``confidence_bands``."""
    return confidence_bands(
        scorer.predict(gold.select("doc_key", "split", "urgency", "text"))
    )


def confidence_bands(scored: DataFrame) -> DataFrame:
    """Compute accuracy and mean confidence per split and confidence histogram bucket.

    ``calibration_error`` is the split's expected calibration error: the mean absolute difference
    between the two, weighted by the number of texts in each bucket.
    """
    bounds = F.lit(list(CONFIDENCE_BUCKETS.bounds))
    band_no = F.size(F.filter(bounds, lambda bound: bound < F.col("confidence")))
    bands = scored.groupBy("split", band_no.alias("band_no")).agg(
        F.count("*").alias("n_texts"),
        F.count_if(F.col("predicted") == F.col("urgency")).alias("n_correct"),
        F.avg("confidence").alias("mean_confidence"),
    )
    accuracy = F.col("n_correct") / F.col("n_texts")
    window = Window.partitionBy("split")
    total_error = F.sum(
        F.col("n_texts") * F.abs(accuracy - F.col("mean_confidence"))
    ).over(window)
    return bands.select(
        "split",
        "band_no",
        bounds[F.col("band_no")].alias("upper_bound"),
        "n_texts",
        "n_correct",
        accuracy.alias("accuracy"),
        "mean_confidence",
        (total_error / F.sum("n_texts").over(window)).alias("calibration_error"),
    )


def find_int8_disagreements(gold: DataFrame, scorer: Scorer) -> DataFrame:
    """Return texts whose fp64 and int8 predictions differ, flagging severity downgrades."""
    scored = scorer.score(gold.select("doc_key", "urgency", "text"))
    comparison = scored.select(
        "model_id",
        "doc_key",
        "urgency",
        *(
            F.col(backend)[field].alias(f"{field}_{backend}")
            for field in ("predicted", "confidence")
            for backend in ("fp64", "int8")
        ),
    )
    return comparison.filter(
        F.col("predicted_fp64") != F.col("predicted_int8")
    ).withColumn(
        "downgraded", severity_of("predicted_int8") < severity_of("predicted_fp64")
    )
