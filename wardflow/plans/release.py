"""Queries for releasing models and reading run history."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.jobs import release
from wardflow.jobs.concurrency import run_concurrently
from wardflow.jobs.evaluation import report_table
from wardflow.jobs.training import new_run_id, run_corpus, update_run_history
from wardflow.operators import gates, history
from wardflow.operators.frames import create_local_df, union_all
from wardflow.operators.split import HELD_OUT_SPLITS, filter_splits
from wardflow.plans import inputs
from wardflow.sources.model_store import current_model, stored_models
from wardflow.sources.registry import ModelRegistry, StagedModel, load_model
from wardflow.sources.storage import materialize, new_scratch_dir
from wardflow.sources.tables import read_table


def export_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reduced-precision variants of each staged model, keeping those that pass their gate.

    Returns one row per model and backend, with the ``verdict`` and the number of terms written.
    """
    candidates, test_df = run_concurrently(
        spark,
        lambda: _candidates(ModelRegistry(new_scratch_dir(spark, "models")), data_dir),
        lambda: inputs.load_gold_for_scoring(spark, data_dir, ["test"]),
    )
    release.export_variants(candidates, test_df)

    def summarize_variants(staged: StagedModel) -> list[dict]:
        stored_backends, rows = staged.backends(), []
        for verdict in staged.verdicts():
            backend = release.VARIANT_BY_GATE[verdict.gate]
            n_terms = (
                load_model(stored_backends[backend]).terms.count()
                if backend in stored_backends
                else 0
            )
            key_fields = {"model_id": staged.model_id, "backend": backend}
            rows.append({**key_fields, **asdict(verdict), "n_terms_written": n_terms})
        return rows

    summaries = run_concurrently(
        spark, *(partial(summarize_variants, staged) for staged in candidates)
    )
    schema = """
        model_id bigint, backend string, n_texts bigint, verdict string, n_terms_written bigint"""
    return create_local_df(spark, (row for rows in summaries for row in rows), schema)


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest staged model that passes every gate.

    Returns one row per backend of the model served afterwards. If no candidate qualifies, the
    previous model stays in service and ``promoted`` is false.
    """
    registry = ModelRegistry(new_scratch_dir(spark, "models"))
    _, candidates, gold_df = run_concurrently(
        spark,
        lambda: _publish_current_model(registry, data_dir),
        lambda: _candidates(registry, data_dir),
        lambda: materialize(
            inputs.load_gold_for_scoring(spark, data_dir, HELD_OUT_SPLITS)
        ),
    )
    promoted = release.promote(registry, candidates, gold_df) is not None

    def summarize_backend(backend: str) -> DataFrame:
        model = registry.served(backend)
        return model.terms.agg(
            F.lit(backend).alias("backend"),
            F.lit(model.head.model_id).cast("bigint").alias("model_id"),
            F.lit(model.head.model_version).alias("model_version"),
            F.lit(",".join(model.classes)).alias("classes"),
            F.count("*").alias("n_terms"),
            F.lit(promoted).alias("promoted"),
        )

    return union_all(map(summarize_backend, registry.current_release()["backends"]))


def retrain_release(
    spark: SparkSession, data_dir: str, floor: float = gates.DEFAULT_FLOOR
) -> DataFrame:
    """Run the weekly retraining pipeline, from the labelled corpus to a released model.

    Returns one row per gate, with the ``measured`` value, its ``threshold``, and whether the
    model was ``promoted``.
    """
    registry, staged = _retrain(spark, data_dir, floor)
    schema = (
        "gate string, n_texts bigint, threshold double, measured double, verdict string"
    )
    verdicts_df = create_local_df(spark, map(asdict, staged.verdicts()), schema)
    return verdicts_df.withColumn("promoted", F.lit(registry.was_released(staged)))


def retrain_gate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise the quality gate by retraining with a minimum macro F1 of 0.99.

    Returns one row with the gate that blocked the release and the version served afterwards.
    """
    registry, staged = _retrain(spark, data_dir, gates.RAISED_FLOOR)
    quality_verdict, *_ = staged.verdicts()
    return staged.record.read().select(
        "n_train",
        F.lit(quality_verdict.n_texts).cast("bigint").alias("n_val"),
        F.lit(quality_verdict.threshold).alias("min_macro_f1"),
        "macro_f1_val",
        _first_failed_gate(staged),
        F.lit(registry.was_released(staged)).alias("promoted"),
        F.lit(registry.served().head.model_version).alias("current_version"),
    )


def delivery_to_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline end to end, from CSV ingestion to model release and benchmarking.

    Returns one row with the delivery summary, the new model's scores, the first failed gate (if
    any), the model served afterwards, and the number of backends benchmarked.
    """
    registry = ModelRegistry(new_scratch_dir(spark, "models"))
    run_id = new_run_id()
    _publish_current_model(registry, data_dir)
    files_df = read_table(spark, data_dir, "corpus_files")
    taxonomy = inputs.read_taxonomy(spark, data_dir)
    staged = release.release_delivery(files_df, taxonomy, registry, run_id)
    served_model = registry.served()
    report_df = report_table(staged.report).read()
    n_benchmarked = (
        staged.throughput.read().count() if staged.throughput.exists() else 0
    )
    return (
        run_corpus(registry, run_id)
        .summary()
        .drop("n_files_ok", "n_classes", "classes")
        .select(
            "*",
            staged.record.read().select("n_terms").scalar().alias("n_terms"),
            *(
                filter_splits(report_df, s)
                .select("macro_f1")
                .scalar()
                .alias(f"macro_f1_{s}")
                for s in HELD_OUT_SPLITS
            ),
            _first_failed_gate(staged),
            F.lit(registry.was_released(staged)).alias("promoted"),
            F.lit(served_model.head.model_version).alias("served_version"),
            served_model.terms.agg(F.count("*")).scalar().alias("served_terms"),
            F.lit(n_benchmarked).alias("n_benchmarked"),
        )
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the runs table from the event log: one row per run and model.

    Each row describes the latest training attempt, and has a validation score only if that
    attempt was evaluated.
    """
    return update_run_history(
        read_table(spark, data_dir, "run_events"), new_scratch_dir(spark, "runs")
    )


def release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release timeline: one row per past run that met its minimum score.

    Shows which model and ``backends`` were in service at any given time.
    """
    return history.releases(read_table(spark, data_dir, "run_events"))


def _first_failed_gate(staged: StagedModel) -> Column:
    failed_gate = next(
        (verdict.gate for verdict in staged.verdicts() if not verdict.passed), None
    )
    return F.lit(failed_gate).cast("string").alias("failed_gate")


def _publish_current_model(registry: ModelRegistry, data_dir: str) -> None:
    registry.publish(registry.adopt(current_model(registry.root.spark, data_dir)), [])


def _candidates(registry: ModelRegistry, data_dir: str) -> tuple[StagedModel, ...]:
    spark = registry.root.spark
    models = stored_models(spark, data_dir, "staged")
    return run_concurrently(
        spark, *(partial(registry.adopt, models.only([id_])) for id_ in models.ids)
    )


def _retrain(
    spark: SparkSession, data_dir: str, floor: float
) -> tuple[ModelRegistry, StagedModel]:
    registry = ModelRegistry(new_scratch_dir(spark, "models"))
    _publish_current_model(registry, data_dir)
    corpus_df, taxonomy = inputs.read_labelled_corpus(spark, data_dir)
    return registry, release.retrain(corpus_df, taxonomy, registry, new_run_id(), floor)
