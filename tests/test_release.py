import pytest

from tests.builders import make_keyword_weights, model
from tests.support import (
    assert_rows_equal,
    at,
    records,
    read_parquet_rows,
    to_sorted_tuples,
)
from wardflow.plans import corpus, evaluation
from wardflow.plans import release as queries

OUTLIER_WEIGHTS = make_keyword_weights(runaway=[5000.0, 0.0, 0.0])
PRECISION_SENSITIVE_WEIGHTS = {
    term: [1e8 + weight for weight in weights]
    for term, weights in make_keyword_weights().items()
}
UNINFORMATIVE_WEIGHTS = {"unseen": [1.0, 0.0, 0.0]}


def get_gate_outcomes(staged):
    return [result.verdict for result in staged.verdicts()]


def test_retrained_model_passes_default_f1_threshold_but_fails_strict_one(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    verdicts = queries.retrain_release(spark, data_dir).select(
        "gate", "threshold", "verdict", "promoted"
    )
    thresholds = {"quality": 0.5, "equivalence": 0.0001, "degradation": 0.02}
    assert_rows_equal(
        verdicts, [(*item, "passed", True) for item in thresholds.items()]
    )

    (blocked,) = records(queries.retrain_gate_blocks(spark, data_dir))
    (current,) = (
        row
        for row in read_parquet_rows(data_dir, "model_store")
        if row["slot"] == "current"
    )
    assert 0.5 < blocked["macro_f1_val"] < blocked["min_macro_f1"] == 0.99
    assert (blocked["failed_gate"], blocked["promoted"]) == ("quality", False)
    assert blocked["current_version"] == current["model_version"]


def test_exports_and_promotion_match_gate_results(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    staged = {
        row["model_id"]: row
        for row in read_parquet_rows(data_dir, "model_store")
        if row["slot"] == "staged"
    }
    model_ids = [row["model_id"] for row in read_parquet_rows(data_dir, "model_terms")]
    quality_passed = dict(
        to_sorted_tuples(
            evaluation.quality_gate(spark, data_dir).filter("min_macro_f1 = 0.5"),
            "model_id",
            "passed",
        )
    )
    int8_passed = dict(
        to_sorted_tuples(
            evaluation.degradation_gate(spark, data_dir), "model_id", "passed"
        )
    )

    expected = [(i, "fp32", "passed", model_ids.count(i)) for i in staged]
    expected += [
        (
            i,
            "int8",
            *(("passed", model_ids.count(i)) if int8_passed[i] else ("failed", 0)),
        )
        for i in staged
    ]
    assert_rows_equal(
        queries.export_variants(spark, data_dir).drop("n_texts"), expected
    )

    promoted_id = max(
        (i for i in staged if quality_passed[i] and int8_passed[i]),
        key=lambda i: staged[i]["trained_at"],
    )
    served = (
        promoted_id,
        staged[promoted_id]["model_version"],
        "attention,normal,urgent",
        model_ids.count(promoted_id),
        True,
    )
    assert_rows_equal(
        queries.promote_model(spark, data_dir),
        [(b, *served) for b in ("fp64", "fp32", "int8")],
    )


def run_events(table, *events):
    rows = (
        dict(event_id=i, run_id=run_id, ts=at(second), event_type=event_type, **fields)
        for i, (run_id, second, event_type, fields) in enumerate(events)
    )
    return table("run_events", rows)


def test_sample_delivery_produces_release_end_to_end(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    (row,) = records(queries.delivery_to_release(spark, data_dir))
    (prepared,) = records(corpus.corpus_prepare(spark, data_dir))
    shared_columns = [
        "n_files_failed",
        "n_bronze",
        "n_train",
        "n_val",
        "n_test",
        "split_hash",
    ]
    assert list(row.items())[:6] == [(name, prepared[name]) for name in shared_columns]
    assert min(row["macro_f1_val"], row["macro_f1_test"]) > 0.5
    assert (row["failed_gate"], row["promoted"], row["n_benchmarked"]) == (
        None,
        True,
        3,
    )
    assert row["served_terms"] == row["n_terms"]
