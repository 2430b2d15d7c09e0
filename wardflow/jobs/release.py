"""Model release: gates, variant export, promotion and weekly retraining.

The gates run in order: quality, equivalence, degradation. If one fails, the rest are skipped
and the served model is left unchanged.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardflow.jobs.concurrency import run_concurrently
from wardflow.jobs.evaluation import evaluate, measure_throughput
from wardflow.jobs.training import run_corpus, stage_models, stage_run
from wardflow.operators import evaluation, gates
from wardflow.operators.models import BACKENDS, LinearModels
from wardflow.operators.scoring import Scorer
from wardflow.operators.split import filter_splits
from wardflow.operators.taxonomy import Taxonomy
from wardflow.sources.registry import ModelRegistry, StagedModel, GateResult, load_model
from wardflow.sources.storage import materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReleaseGate:
    """Converts a gate's output rows, one per model, into ``GateResult`` objects."""

    name: str
    measure: str
    threshold: float

    def verdicts(self, df: DataFrame) -> dict[int, GateResult]:
        return {row.model_id: self._verdict(row) for row in df.collect()}

    def skipped(self, n_texts: int) -> GateResult:
        return GateResult(self.name, n_texts, self.threshold, None, "skipped")

    def _verdict(self, row: Row) -> GateResult:
        outcome = "passed" if row.passed else "failed"
        metric_value = row[self.measure]
        return GateResult(
            self.name, row.n_texts, self.threshold, metric_value, outcome, row.asDict()
        )


EQUIVALENCE_GATE = ReleaseGate("equivalence", "max_diff", gates.MAX_PROBABILITY_DIFF)
DEGRADATION_GATE = ReleaseGate("degradation", "macro_f1_drop", gates.MAX_MACRO_F1_DROP)
VARIANT_BY_GATE = {EQUIVALENCE_GATE.name: "fp32", DEGRADATION_GATE.name: "int8"}


def release_delivery(
    files: DataFrame,
    taxonomy: Taxonomy,
    registry: ModelRegistry,
    run_id: str,
    min_macro_f1: float = gates.DEFAULT_FLOOR,
    strict: bool = False,
) -> StagedModel:
    """Run the weekly pipeline: validate files, build gold once, train, gate, promote, benchmark.

    Rerunning with the same ``run_id`` resumes after the last completed step and never
    promotes twice. ``strict`` fails on invalid files and unknown labels.
    """
    layers = run_corpus(registry, run_id)
    if not layers.has_gold():
        layers.prepare(files, taxonomy, strict)
    stage_models(registry, run_id)
    staged = release_run(registry, run_id, min_macro_f1)
    if registry.was_released(staged):
        benchmark_run(registry, run_id)
    return staged


def benchmark_run(registry: ModelRegistry, run_id: str) -> DataFrame:
    """Benchmark each backend once on the run's test split and store the results with the model."""
    staged = registry.staged(run_id)
    if not staged.throughput.exists():
        test = filter_splits(run_corpus(registry, run_id).gold(), "test").select(
            "doc_key", "text"
        )
        variants = [load_model(model_dir) for model_dir in staged.backends().values()]
        staged.throughput.replace(measure_throughput(variants, test))
    return staged.throughput.read()


def retrain(
    labelled_df: DataFrame,
    taxonomy: Taxonomy,
    registry: ModelRegistry,
    run_id: str,
    min_macro_f1: float = gates.DEFAULT_FLOOR,
    strict: bool = False,
) -> StagedModel:
    """Prepare the corpus, train, evaluate, gate and, if every gate passes, promote.

    Rerunning with the same ``run_id`` resumes after the last completed step and never
    promotes twice. ``strict`` fails on unknown labels.
    """
    stage_run(labelled_df, taxonomy, registry, run_id, strict)
    return release_run(registry, run_id, min_macro_f1)


def release_run(
    registry: ModelRegistry, run_id: str, min_macro_f1: float = gates.DEFAULT_FLOOR
) -> StagedModel:
    """Evaluate a run's staged model and promote it if every gate passes."""
    staged = registry.staged(run_id)
    if not registry.was_released(staged):
        gold = run_corpus(registry, run_id).gold()
        report = evaluate(Scorer(staged.model), gold, staged.report, staged.record)
        _release_latest_candidate(registry, [staged], report, gold, min_macro_f1)
    return staged


def promote(
    registry: ModelRegistry,
    candidates: Sequence[StagedModel],
    gold: DataFrame,
    min_macro_f1: float = gates.DEFAULT_FLOOR,
) -> StagedModel | None:
    """Publish the most recently trained candidate that passes every gate, if there is one."""
    if not candidates:
        _log.warning("nothing was promoted: no model is staged")
        return None
    pair_counts = evaluation.score_and_count_pairs(
        filter_splits(gold, "val"), Scorer(_combine_models(candidates))
    )
    return _release_latest_candidate(
        registry, candidates, evaluation.summary(pair_counts), gold, min_macro_f1
    )


def export_variants(
    candidates: Sequence[StagedModel],
    texts: DataFrame,
    quality_results: Mapping[int, GateResult] | None = None,
) -> None:
    """Validate the fp32 and int8 variants on labelled ``texts`` and export those that pass.

    All candidates are scored in one pass. Gate results are stored regardless of outcome,
    after the model's entry in ``quality_results`` if provided.
    """
    if not candidates:
        return
    models = _combine_models(candidates)
    comparison = materialize(
        gates.compare_backends(texts, Scorer(models.at(*BACKENDS)))
    )
    equivalence_results, degradation_results = run_concurrently(
        texts.sparkSession,
        lambda: EQUIVALENCE_GATE.verdicts(gates.equivalence_gate(comparison, models)),
        lambda: DEGRADATION_GATE.verdicts(gates.degradation_gate(comparison, models)),
    )

    def export(staged: StagedModel) -> None:
        fp32 = equivalence_results[staged.model_id]
        int8 = (
            degradation_results[staged.model_id]
            if fp32.passed
            else DEGRADATION_GATE.skipped(fp32.n_texts)
        )
        prior_results = [quality_results[staged.model_id]] if quality_results else []
        variants = [
            VARIANT_BY_GATE[result.gate] for result in (fp32, int8) if result.passed
        ]
        staged.export(variants, [*prior_results, fp32, int8])

    run_concurrently(
        texts.sparkSession, *(partial(export, staged) for staged in candidates)
    )


def _release_latest_candidate(
    registry: ModelRegistry,
    candidates: Sequence[StagedModel],
    summary: DataFrame,
    gold: DataFrame,
    min_macro_f1: float,
) -> StagedModel | None:
    split_sizes = Counter(dict(gold.groupBy("split").count().collect()))
    scores = gates.quality_gate(
        summary, _combine_models(candidates), {"run": min_macro_f1}
    )
    quality_gate = ReleaseGate("quality", "macro_f1_val", min_macro_f1)
    quality_results = quality_gate.verdicts(
        scores.withColumn("n_texts", F.lit(split_sizes["val"]))
    )

    skipped_results = [
        gate.skipped(split_sizes["test"])
        for gate in (EQUIVALENCE_GATE, DEGRADATION_GATE)
    ]
    passed_quality = []
    for staged in candidates:
        if quality_results[staged.model_id].passed:
            passed_quality.append(staged)
        else:
            staged.export([], [quality_results[staged.model_id], *skipped_results])
    export_variants(passed_quality, filter_splits(gold, "test"), quality_results)

    eligible = [
        staged
        for staged in passed_quality
        if all(result.passed for result in staged.verdicts())
    ]
    if not eligible:
        _log.warning("nothing was promoted: no staged model passed every gate")
        return None
    latest = max(
        eligible,
        key=lambda candidate: (
            candidate.model.head.trained_at_micros,
            candidate.model_id,
        ),
    )
    registry.publish(latest, latest.verdicts())
    return latest


def _combine_models(candidates: Sequence[StagedModel]) -> LinearModels:
    return LinearModels.combine([staged.model for staged in candidates])
