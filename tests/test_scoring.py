import random

import pytest

from tests import brute_force
from tests.builders import model
from tests.support import assert_rows_equal, records
from wardflow.errors import MissingModelError, UnknownBackendError
from wardflow.operators.models import BACKENDS, LinearModels
from wardflow.operators.scoring import Scorer
from wardflow.plans import scoring

TEXTS_SCHEMA = "id int, text string"


@pytest.mark.parametrize("broadcast_limit", [1_000, 0], ids=["broadcast", "joined"])
def test_scores_match_dense_reference_for_all_models_and_backends(
    table, broadcast_limit
):
    rng = random.Random(3)
    words = ["aa", "bb", "cc", "dd", "éé", "unknown"]
    raw_texts = ["", "?", "unknown words", "aa " * 30_000 + "bb"]
    raw_texts += [
        " ".join(rng.choices(words, k=rng.randrange(1, 12))) for _ in range(60)
    ]
    specs = {}
    for model_id, terms in {
        1: ["aa", "bb", "ee", "aa bb"],
        2**40: ["bb", "cc", "dd dd"],
    }.items():
        idf = {term: rng.uniform(1, 5) for term in terms}
        weights = {term: [rng.gauss(0, 2) for _ in range(3)] for term in terms}
        specs[model_id] = dict(
            idf=idf, weights=weights, intercepts=[rng.random() for _ in range(3)]
        )

    models = LinearModels.combine(
        [model(table, **spec, model_id=id_) for id_, spec in specs.items()]
    )
    texts = table(
        TEXTS_SCHEMA, (dict(id=i, text=text) for i, text in enumerate(raw_texts))
    )
    scored = records(Scorer(models.at(*BACKENDS), broadcast_limit).score(texts))

    assert len(scored) == 2 * len(raw_texts)
    for row in scored:
        text, spec = raw_texts[row["id"]], specs[row["model_id"]]
        assert row["n_known"] == len(brute_force.features(text, spec["idf"]))
        for backend in BACKENDS:
            expected = brute_force.predict_probabilities(text, **spec, backend=backend)
            tolerance = 1e-6 if backend == "fp32" else 1e-12
            assert row[backend]["probabilities"] == pytest.approx(
                expected, abs=tolerance
            )
            assert (
                row[backend]["predicted"]
                == brute_force.CLASSES[expected.index(max(expected))]
            )
            assert row[backend]["confidence"] == max(row[backend]["probabilities"])


@pytest.mark.parametrize("backend", BACKENDS)
def test_ties_resolve_to_first_class_and_large_logits_do_not_overflow(table, backend):
    scorer = Scorer(model(table, {"boom": [-1e30, 1e30, 1e30]}).at(backend))
    scored = scorer.predict(
        table(TEXTS_SCHEMA, [dict(id=1, text="nothing"), dict(id=2, text="boom")])
    )
    third = 1 / 3
    assert_rows_equal(
        scored,
        [
            (1, "attention", third, third, third, third, backend, "v1"),
            (2, "normal", 0.5, 0.0, 0.5, 0.5, backend, "v1"),
        ],
    )


def test_quantization_rounds_half_to_even_and_handles_all_zero_weights(table):
    nonzero_model = model(table, {"aa": [-127.0, 0.5, 1.5], "bb": [2.5, -0.5, 0.2]})
    zero_model = model(table, {"aa": [0.0, 0.0, 0.0]}, model_id=2)
    terms = (
        LinearModels.combine([nonzero_model, zero_model]).at("int8").terms.drop("idf")
    )
    assert_rows_equal(
        terms,
        [
            (1, "aa", [-127, 0, 2], 1.0),
            (1, "bb", [2, 0, 0], 1.0),
            (2, "aa", [0, 0, 0], 1.0),
        ],
    )


def test_unknown_backend_or_model_raises(table):
    models = model(table, {"aa": [1.0, 0.0, 0.0]})
    with pytest.raises(UnknownBackendError, match="fp16"):
        models.at("fp16")
    with pytest.raises(MissingModelError):
        models.only([9])


def test_fp32_corpus_scores_match_fp64_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    fp64_by_id = {
        row["row_id"]: row for row in records(scoring.score_corpus(spark, data_dir))
    }
    fp32_rows = records(scoring.score_fp32(spark, data_dir))
    assert len(fp32_rows) == len(fp64_by_id)
    assert any(
        row["confidence"] != fp64_by_id[row["row_id"]]["confidence"]
        for row in fp32_rows
    )
    for row in fp32_rows:
        assert (row["predicted"], row["backend"]) == (
            fp64_by_id[row["row_id"]]["predicted"],
            "fp32",
        )
        for name in ("confidence", "p_attention", "p_normal", "p_urgent"):
            assert row[name] == pytest.approx(fp64_by_id[row["row_id"]][name], rel=1e-5)
