import pytest

from tests.brute_force import CLASSES
from tests.builders import make_keyword_weights, make_keyword_gold_df, model
from tests.support import assert_rows_equal, records, to_sorted_tuples
from wardflow.errors import GateFailedError, MissingModelError
from wardflow.jobs.evaluation import evaluate
from wardflow.operators import evaluation, gates
from wardflow.operators.models import BACKENDS, LinearModels
from wardflow.operators.scoring import Scorer
from wardflow.plans import evaluation as queries
from wardflow.sources.versions import Table

PAIRS_SCHEMA = (
    "model_id bigint, split string, urgency string, predicted string, n bigint"
)


def make_pairs_df(table, counts):
    rows = (
        dict(model_id=1, split="val", urgency=u, predicted=p, n=n)
        for (u, p), n in counts.items()
    )
    return table(PAIRS_SCHEMA, rows)


def test_metrics_for_known_confusion_matrix(table):
    matrix = [[315, 73, 20], [54, 249, 57], [62, 88, 767]]
    counts_df = make_pairs_df(
        table,
        {
            (u, p): matrix[i][j]
            for i, u in enumerate(CLASSES)
            for j, p in enumerate(CLASSES)
        },
    )
    assert to_sorted_tuples(evaluation.summary(counts_df)) == [
        (1, "val", 1685, 1331, 0.7899, 0.7562)
    ]
    f1 = dict(to_sorted_tuples(evaluation.class_report(counts_df), "class_name", "f1"))
    expected = {"attention": 0.7509, "normal": 0.6468, "urgent": 0.8711}
    assert f1 == pytest.approx(
        expected | {"macro avg": 0.7562, "weighted avg": 0.7941}, abs=5e-5
    )


def test_predicted_only_class_counts_in_macro_f1_but_not_confusion_matrix(table):
    counts_df = make_pairs_df(table, {("urgent", "urgent"): 1, ("urgent", "normal"): 1})
    assert to_sorted_tuples(evaluation.summary(counts_df), "macro_f1") == [(0.3333,)]
    assert to_sorted_tuples(evaluation.confusion_matrix(counts_df)) == [
        (1, "val", "urgent", "urgent", 1)
    ]


def test_metrics_round_half_to_even(table):
    counts_df = make_pairs_df(
        table, {("urgent", "urgent"): 1, ("urgent", "normal"): 31}
    )
    assert to_sorted_tuples(evaluation.summary(counts_df), "accuracy") == [(0.0312,)]


@pytest.mark.parametrize(
    ("val", "test", "floor", "passed"),
    [
        (0.6, 0.1, 0.5, True),
        (0.4, 0.9, 0.5, False),
        (0.49996, 0, 0.5, True),
        (0.6, 1, 0.99, False),
        (None, 1, 0, False),
    ],
)
def test_quality_gate_uses_only_rounded_validation_score(
    table, val, test, floor, passed
):
    scores = [
        dict(model_id=1, split=s, macro_f1=f1)
        for s, f1 in (("val", val), ("test", test))
        if f1 is not None
    ]
    summary_df = table("model_id bigint, split string, macro_f1 double", scores)
    gate_results_df = gates.quality_gate(
        summary_df, model(table, make_keyword_weights()), {"run": floor}
    )
    assert to_sorted_tuples(gate_results_df, "passed") == [(passed,)]


@pytest.fixture
def candidates(table):
    """Build a baseline model, one that int8 quantization degrades, and one that loses its margins in fp32."""
    shifted_weights = {
        keyword: [1e8 + w for w in weights]
        for keyword, weights in make_keyword_weights().items()
    }
    all_weights = [
        make_keyword_weights(),
        make_keyword_weights(runaway=[5000.0, 0.0, 0.0]),
        shifted_weights,
    ]
    return LinearModels.combine(
        [model(table, w, model_id=i) for i, w in enumerate(all_weights, 1)]
    )


def test_precision_gates_reject_degraded_variants(table, candidates):
    comparison = gates.compare_backends(
        make_keyword_gold_df(table), Scorer(candidates.at(*BACKENDS))
    )
    equivalence_df = gates.equivalence_gate(comparison, candidates)
    assert_rows_equal(
        equivalence_df.drop("max_diff"),
        [(1, 24, 0, True), (2, 24, 0, True), (3, 24, 16, False)],
    )
    degradation_df = gates.degradation_gate(comparison, candidates.only([1, 2]))
    assert_rows_equal(
        degradation_df,
        [(1, 24, 0, 1.0, 1.0, 0.0, True), (2, 24, 16, 1.0, 0.1667, 5 / 6, False)],
    )

    gates.require_passed(degradation_df, [1])
    for failing_id in (2, 3):
        with pytest.raises(GateFailedError):
            gates.require_passed(degradation_df, [1, failing_id])


def test_precision_gates_fail_on_empty_input(table, candidates):
    baseline = candidates.only([1])
    comparison = gates.compare_backends(
        make_keyword_gold_df(table, []), Scorer(baseline.at(*BACKENDS))
    )
    assert to_sorted_tuples(gates.equivalence_gate(comparison, baseline)) == [
        (1, 0, None, 0, False)
    ]
    assert to_sorted_tuples(gates.degradation_gate(comparison, baseline)) == [
        (1, 0, 0, None, None, None, False)
    ]


def test_evaluate_updates_only_scores_of_existing_records(table, candidates, root):
    schema = "model_id bigint, owner string, macro_f1_val double"
    metadata_table = Table(root / "records", schema)
    evaluate(
        Scorer(candidates), make_keyword_gold_df(table), root / "report", metadata_table
    )
    assert not metadata_table.exists()

    metadata_table.replace(
        table(
            schema, [dict(model_id=i, owner="ward", macro_f1_val=0.1) for i in (1, 9)]
        )
    )
    report_df = evaluate(
        Scorer(candidates),
        make_keyword_gold_df(table, ["train", "val", "test"]),
        root / "report",
        metadata_table,
    )
    assert to_sorted_tuples(metadata_table.read()) == [
        (1, "ward", 1.0),
        (9, "ward", 0.1),
    ]
    sizes_df = report_df.filter("model_id = 1").selectExpr(
        "split", "size(classes)", "size(confusion)"
    )
    assert to_sorted_tuples(sizes_df) == [("test", 5, 9), ("val", 5, 9)]
    with pytest.raises(MissingModelError):
        evaluate(
            Scorer(candidates.only([])),
            make_keyword_gold_df(table),
            root / "report",
            metadata_table,
        )


def test_stored_models_match_fp32_variants_within_rounding_error(spark, data_root):
    gate_results = records(
        queries.equivalence_gate(spark, str(data_root / "sf0.001"), required=[1])
    )
    assert len(gate_results) == 4
    assert all(0 < row["max_diff"] < 1e-4 and row["passed"] for row in gate_results)


def test_strict_quality_gate_fails_at_raised_threshold(spark, data_root):
    with pytest.raises(GateFailedError):
        queries.quality_gate(
            spark, str(data_root / "sf0.001"), required=[1], floor_name="raised"
        )


def test_throughput_is_measured_for_every_backend(spark, data_root):
    rows = records(queries.scoring_throughput(spark, str(data_root / "sf0.001")))
    assert [row["backend"] for row in rows] == ["fp64", "fp32", "int8"]
    for row in rows:
        assert row["total_texts_per_s"] == pytest.approx(
            row["n_texts"] / row["total_s"]
        )
        assert min(row["n_texts"], row["vectorize_s"], row["classify_s"]) > 0
