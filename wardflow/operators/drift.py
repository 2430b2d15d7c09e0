"""Detect the onset of a sustained drop in each instance's confidence, using Page's CUSUM test.

The recurrence ``max(0, score + step)`` looks sequential, but a block of rows maps any score ``s``
to ``max(s + total, total - lowest)``, where ``total`` is the sum of its steps and ``lowest`` is
their minimum running sum. Blocks are therefore scanned in parallel, and only these two values per
block are propagated through an instance's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators import logs
from wardflow.operators.joins import lookup_join
from wardflow.operators.ranges import assign_range_buckets
from wardflow.sources.storage import ScratchSpace

# CUSUM parameters: the confidence drop tolerated per prediction, and the alarm threshold.
SLACK = 0.05
ALARM_SCORE = 5.0
_ORDER_COLUMNS = ["ts", "request_id", "pos"]
_BLOCK_KEYS = ["instance_name", "block"]


def detect_confidence_drift(
    prediction_log: DataFrame, slack: float = SLACK, alarm_score: float = ALARM_SCORE
) -> DataFrame:
    """Run CUSUM over successful predictions in time order and return one row per instance.

    Each prediction adds ``baseline - confidence - slack`` to the score, where the baseline is its
    model version's fleet-wide mean confidence. ``alarm_at`` is when the score first exceeded
    ``alarm_score``, and ``onset_at`` is when it last rose from 0 before that. Both are null if no
    alarm fired.
    """
    predictions = logs.get_successful_predictions(
        prediction_log.filter(F.col("confidence").isNotNull())
    )
    predictions = predictions.select(
        "instance_name", *_ORDER_COLUMNS, "model_version", "confidence"
    )
    with ScratchSpace(predictions.sparkSession, "drift") as scratch:
        predictions = scratch.store(predictions, "rows")
        baselines = predictions.groupBy("model_version").agg(
            F.avg("confidence").alias("baseline")
        )
        step = (F.col("baseline") - F.col("confidence") - slack).alias("step")
        steps = lookup_join(
            predictions, scratch.store(baselines, "baselines"), ["model_version"]
        )
        steps = steps.select("instance_name", *_ORDER_COLUMNS, step)
        scored = _with_cusum_scores(
            assign_range_buckets(steps, ["instance_name", *_ORDER_COLUMNS], "block")
        )

    window = Window.partitionBy(*_BLOCK_KEYS).orderBy(*_ORDER_COLUMNS)
    is_onset = (F.col("score") > 0) & (
        F.coalesce(F.lag("score").over(window), "opening") == 0
    )
    alarm = F.when(F.col("score") > alarm_score, F.struct(*_ORDER_COLUMNS, "rose_at"))
    block_stats = (
        scored.withColumn("rises", is_onset)
        .withColumn("rose_at", F.max(F.when(F.col("rises"), F.col("ts"))).over(window))
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.min(alarm).alias("alarm"),
            F.max("rose_at").alias("rose_at"),
            F.max("score").alias("peak"),
            F.max_by("score", F.struct(*_ORDER_COLUMNS)).alias("closing"),
        )
    )
    onset = F.coalesce(
        "alarm.rose_at", F.max("rose_at").over(_preceding_blocks_window())
    )
    return (
        block_stats.withColumn("onset", F.when(F.col("alarm").isNotNull(), onset))
        .groupBy("instance_name")
        .agg(
            F.sum("n").alias("n_predictions"),
            F.min("onset").alias("onset_at"),
            F.min("alarm.ts").alias("alarm_at"),
            F.max("peak").alias("peak_score"),
            F.max_by("closing", "block").alias("final_score"),
        )
    )


def _with_cusum_scores(steps: DataFrame) -> DataFrame:
    """Add each row's CUSUM ``score`` and its block's initial score (``opening``)."""
    window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy(*_ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = steps.withColumn("total", F.sum("step").over(window))
    block_offset = F.coalesce(
        F.sum("total").over(_preceding_blocks_window()), F.lit(0.0)
    )
    running_min = F.least(
        F.min(F.col("level") + F.col("lowest")).over(_preceding_blocks_window()),
        F.lit(0.0),
    )
    initial_scores = (
        running_sums.groupBy(*_BLOCK_KEYS)
        .agg(
            F.max_by("total", F.struct(*_ORDER_COLUMNS)).alias("total"),
            F.min("total").alias("lowest"),
        )
        .withColumn("level", block_offset)
        .select(*_BLOCK_KEYS, (F.col("level") - running_min).alias("opening"))
    )
    local_score = F.col("total") - F.min("total").over(window)
    return (
        running_sums.withColumn("score", local_score)
        .join(initial_scores, _BLOCK_KEYS)
        .withColumn("score", F.greatest(F.col("opening") + F.col("total"), "score"))
    )


def _preceding_blocks_window():
    window = Window.partitionBy("instance_name").orderBy("block")
    return window.rowsBetween(Window.unboundedPreceding, -1)
