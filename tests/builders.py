"""Builders for small test inputs. All texts, models and log rows are synthetic."""

from __future__ import annotations

import random
from itertools import count

from tests.brute_force import CLASSES
from tests.support import at
from wardflow.operators.models import LinearModels, ModelMetadata

LABELLED_ROWS_SCHEMA = """
    row_id bigint, origin string, loaded_at timestamp, condition_label bigint, text string"""
GOLD_ROWS_SCHEMA = (
    "doc_key string, split string, text string, category string, urgency string"
)
CLASS_KEYWORDS = {"attention": "ache", "normal": "fine", "urgent": "bleeding"}
_ids = count()


def long_text(name) -> str:
    return f"{name} ".ljust(60, "x")


def make_labelled_df(table, *rows: tuple):
    """Build a labelled DataFrame from (label, text) or (label, text, origin) tuples."""
    return table(
        LABELLED_ROWS_SCHEMA,
        (
            dict(
                row_id=i,
                condition_label=row[0],
                text=row[1],
                origin=row[2] if len(row) > 2 else "train",
                loaded_at=at(0),
            )
            for i, row in enumerate(rows)
        ),
    )


def make_training_rows(n_rows: int, noise_rate: float = 0.1) -> list[tuple[int, str]]:
    """Generate labelled texts with a class keyword, randomised with probability ``noise_rate``."""
    rng = random.Random(1)
    filler_words = [f"word{i}" for i in range(25)]
    rows = []
    for i in range(n_rows):
        label, urgency = rng.choice(
            [(1, "urgent"), (1, "urgent"), (2, "attention"), (5, "normal")]
        )
        keyword = CLASS_KEYWORDS[
            rng.choice(CLASSES) if rng.random() < noise_rate else urgency
        ]
        rows.append(
            (
                label,
                " ".join(
                    [keyword, *rng.choices(filler_words, k=9), keyword, f"case{i}"]
                ),
            )
        )
    return rows


def model(
    table, weights, intercepts=(0.0, 0.0, 0.0), idf=None, model_id=1, trained_at=0
):
    terms_df = table(
        "model_id bigint, term string, idf double, fp64 array<double>",
        (
            dict(
                model_id=model_id,
                term=term,
                idf=(idf or {}).get(term, 1.0),
                fp64=list(values),
            )
            for term, values in weights.items()
        ),
    )
    return LinearModels(
        CLASSES,
        [ModelMetadata(model_id, f"v{model_id}", trained_at, intercepts)],
        terms_df,
    )


def make_keyword_weights(**overrides) -> dict:
    """Build model weights that predict each class from its keyword."""
    return {
        CLASS_KEYWORDS[label]: [3.0 * (label == other) for other in CLASSES]
        for label in CLASSES
    } | overrides


def make_keyword_gold_df(table, splits=("val", "test")):
    return table(
        GOLD_ROWS_SCHEMA,
        (
            dict(
                doc_key=f"{split}-{urgency}-{i}",
                split=split,
                text=f"{keyword} {i}",
                urgency=urgency,
            )
            for split in splits
            for urgency, keyword in CLASS_KEYWORDS.items()
            for i in range(4)
        ),
    )


def make_request(offset_s: float, delay_s: float = 0, **overrides) -> dict:
    defaults = dict(
        instance_name="a", endpoint="/predict", http_method="POST", status_code=200
    )
    time_fields = dict(
        ts=at(offset_s), logged_at=at(offset_s + delay_s), duration_s=0.01
    )
    return {"request_id": next(_ids), **time_fields, **defaults, **overrides}


def make_prediction(offset_s: float, delay_s: float = 0, **overrides) -> dict:
    result_fields = dict(
        outcome="success", predicted="urgent", confidence=0.8, inference_s=0.002
    )
    serving_fields = dict(pos=0, backend="fp64", model_version="v1")
    return {
        **make_request(offset_s, delay_s),
        **result_fields,
        **serving_fields,
        **overrides,
    }


def make_probe(
    offset_s: float,
    is_up: bool = True,
    requests_total: int | None = None,
    instance: str = "a",
) -> dict:
    return dict(
        instance_name=instance,
        ts=at(offset_s),
        is_up=is_up,
        requests_total=requests_total,
    )
