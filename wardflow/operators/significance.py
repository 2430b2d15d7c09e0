"""Significance tests for differences in model quality and backend latency."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.evaluation import class_scores
from wardflow.operators.joins import lookup_join
from wardflow.operators.running import running_totals
from wardflow.sources.storage import materialize

N_RESAMPLES = 2_000
# Per-tail probability and critical z-score for a two-sided 95% confidence level.
TAIL_PROBABILITY = 0.025
Z_CRITICAL = 1.96
_CELL_KEYS = ["model_id", "split", "urgency", "predicted"]
_DRAW_BATCH_SIZE = 1 << 17
# The Poisson(1) CDF at k = 0, 1, 2, ..., scaled to the uint32 range.
_POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**32 / math.e / math.factorial(k) for k in range(12)]
).astype("u4")


def resample_weights(seeds: np.ndarray, n_resamples: int) -> np.ndarray:
    """Draw Poisson bootstrap weights per text and resample, with one SplitMix64 stream per text."""
    increments = np.arange(1, n_resamples + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = seeds.astype(np.uint64)[:, None] + increments
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    draws = (bits >> np.uint64(32)).astype(np.uint32)
    weights = np.zeros(bits.shape, np.uint8)
    for threshold in _POISSON_CDF_THRESHOLDS:
        weights += draws >= threshold
    return weights


def paired_bootstrap(
    predictions: DataFrame,
    current_model_id: int,
    n_resamples: int = N_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's macro-F1 minus the current model's.

    ``predictions`` holds each model's ``predicted`` class and the true ``urgency`` per ``split``
    and ``doc_key``. For a given seed, a text's weights depend only on its key, so all models share
    the same resamples regardless of partitioning. Resamples are counted in one pass without
    duplicating rows, and an empty resample has a difference of 0.

    Returns one row per candidate model and split. The ``verdict`` is ``better`` or ``worse`` if
    the interval excludes 0.
    """
    seeded = predictions.select(
        *_CELL_KEYS, F.xxhash64(F.lit(seed), "doc_key").alias("seed")
    )
    schema = f"{seeded.drop('seed').schema.toDDL()}, counts array<long>"
    confusion_counts = materialize(
        seeded.mapInArrow(partial(_count_confusion_cells, n_resamples), schema)
        .select(*_CELL_KEYS, F.posexplode("counts").alias("resample", "n"))
        .filter("n > 0")
        .groupBy(*_CELL_KEYS, "resample")
        .agg(F.sum("n").alias("n"))
    )
    keys = ["model_id", "split", "resample"]
    # Sum in sorted order so that equal counts give bit-identical floating-point scores.
    f1_sum = F.aggregate(
        F.sort_array(F.collect_list("f1")), F.lit(0.0), lambda acc, x: acc + x
    )
    scores = class_scores(confusion_counts, keys).groupBy(*keys)
    scores = scores.agg(
        F.sum("support").alias("n"), (f1_sum / F.count("*")).alias("score")
    )
    is_current = F.col("model_id") == current_model_id
    current_scores = scores.filter(is_current).select(
        "split", "resample", F.col("score").alias("current")
    )

    def observed_value(column: Column | str) -> Column:
        return F.min_by(column, "resample")

    difference = F.col("score") - F.col("current")
    tail_index = int(TAIL_PROBABILITY * (n_resamples - 1))
    diffs = F.collect_list(F.when(F.col("resample") > 0, difference))
    diffs = F.sort_array(
        F.concat(diffs, F.array_repeat(F.lit(0.0), n_resamples - F.size(diffs)))
    )
    verdict = F.when(F.col("ci_low") > 0, "better").when(F.col("ci_high") < 0, "worse")
    return (
        scores.filter(~is_current)
        .join(current_scores, ["split", "resample"])
        .groupBy("model_id", "split")
        .agg(
            observed_value("n").alias("n_texts"),
            observed_value("score").alias("macro_f1_staged"),
            observed_value("current").alias("macro_f1_current"),
            observed_value(difference).alias("difference"),
            diffs[tail_index].alias("ci_low"),
            diffs[n_resamples - 1 - tail_index].alias("ci_high"),
        )
        .withColumn("verdict", verdict.otherwise("undecided"))
    )


def _count_confusion_cells(
    n_resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's confusion matrix cells: the observed count, then one per resample."""
    counts = defaultdict(lambda: np.zeros(n_resamples + 1, np.int64))
    for batch in batches:
        schema = batch.select(_CELL_KEYS).schema.append(
            pa.field("counts", pa.list_(pa.int64()))
        )
        cells = (
            pa.table(batch)
            .group_by(_CELL_KEYS, use_threads=False)
            .aggregate([("seed", "list")])
        )
        for cell, seeds in zip(
            cells.select(_CELL_KEYS).to_pylist(), cells["seed_list"]
        ):
            cell_counts, seeds = counts[tuple(cell.values())], seeds.values.to_numpy()
            cell_counts[0] += len(seeds)
            for seed_chunk in np.array_split(
                seeds, len(seeds) * n_resamples // _DRAW_BATCH_SIZE + 1
            ):
                cell_counts[1:] += resample_weights(seed_chunk, n_resamples).sum(
                    axis=0, dtype=np.int64
                )
    if counts:
        rows = [
            dict(zip(schema.names, (*cell, cell_counts)))
            for cell, cell_counts in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def rank_sum_tests(
    samples: DataFrame, keys: Sequence[str], group_col: str, value_col: str
) -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test for each pair of groups with the same ``keys``.

    ``u_statistic`` counts the sample pairs in which the ``group_a`` value is larger, plus half the
    ties. It avoids a cross join by using running totals over the distinct values, which stay
    parallel within a large group. ``z_score`` is null if all values are equal. Assumes few groups
    per key (backends, for example) and no null keys, groups or values.
    """
    counts = materialize(
        samples.groupBy(*keys, group_col, value_col).agg(F.count("*").alias("n"))
    )
    groups_by_key = materialize(
        counts.groupBy(*keys).agg(F.collect_set(group_col).alias("rivals"))
    )
    pair_keys = [*keys, "group_a", "group_b"]
    n = F.col("n")
    is_a = F.col(group_col) < F.col("rival")
    value_counts = (
        lookup_join(counts, groups_by_key, keys)
        .withColumn("rival", F.explode(F.array_remove("rivals", F.col(group_col))))
        .withColumns(
            {
                "group_a": F.least(group_col, "rival"),
                "group_b": F.greatest(group_col, "rival"),
            }
        )
        .groupBy(*pair_keys, value_col)
        .agg(F.sum(F.when(is_a, n).otherwise(0)).alias("a"), F.sum(n).alias("t"))
        .withColumn("b_so_far", F.col("t") - F.col("a"))
    )

    def cubed(count: Column) -> Column:
        decimal_count = count.cast("decimal(12, 0)")
        return decimal_count * decimal_count * decimal_count

    count_a = F.col("a")
    count_b = F.col("t") - F.col("a")
    n_a = F.sum(count_a)
    n_b = F.sum(count_b)
    n_total = F.sum("t")
    u = (
        F.sum(count_a.cast("decimal(12, 0)") * (2 * F.col("b_so_far") - count_b)).cast(
            "double"
        )
        / 2
    )
    n_pairs = n_a.cast("double") * n_b
    tie_corrected_term = cubed(n_total) - F.sum(cubed(F.col("t")))
    variance = (
        n_pairs / 12 * tie_corrected_term.cast("double") / n_total / (n_total - 1)
    )
    return (
        running_totals(value_counts, pair_keys, value_col, ["b_so_far"])
        .groupBy(*pair_keys)
        .agg(
            n_a.alias("n_a"),
            n_b.alias("n_b"),
            u.alias("u_statistic"),
            (u / n_pairs).alias("share_a_larger"),
            F.try_divide(u - n_pairs / 2, F.sqrt(variance)).alias("z_score"),
        )
    )
