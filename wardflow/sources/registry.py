"""Model registry for staged models and release history.

Under the root, ``staging/models/RUN`` holds a run's training attempts, each in an immutable
directory with its run record, report and variants. ``staging/baselines/RUN`` holds random forest
baselines, which cannot be published. ``releases`` holds one manifest per promotion, and the latest
points to the served directories. A promotion is therefore a single commit that copies no data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame

from wardflow.errors import GateFailedError, MissingModelError
from wardflow.operators.features import Vocabulary
from wardflow.operators.frames import union_all
from wardflow.operators.models import (
    WEIGHT_COLUMNS,
    LinearModels,
    ModelMetadata,
    validate_backend,
)
from wardflow.sources.storage import Location
from wardflow.sources.versions import Table, VersionedOutput

RUN_RECORD_SCHEMA = """
    run_id string, model_id bigint, model_name string, trained_at timestamp, fit_s double,
    size_kb double, n_train bigint, n_terms bigint, macro_f1_val double,
    n_fitted bigint, c_value double"""
THROUGHPUT_SCHEMA = """
    backend string, model_version string, n_texts bigint,
    vectorize_s double, classify_s double, total_s double,
    vectorize_texts_per_s double, classify_texts_per_s double, total_texts_per_s double"""
CALIBRATION_REPORT_SCHEMA = """
    model_version string, is_calibrated boolean, split string, band_no int, upper_bound double,
    n_texts bigint, n_correct bigint, accuracy double, mean_confidence double,
    calibration_error double"""
TUNING_SCHEMA = "c_value double, n_texts bigint, cv_macro_f1 double, chosen boolean"


@dataclass(frozen=True)
class GateResult:
    """Result of one quality gate for one model: ``passed``, ``failed`` or ``skipped``."""

    gate: str
    n_texts: int
    threshold: float
    measured: float | None
    verdict: str
    evidence: dict | None = None

    @property
    def passed(self) -> bool:
        return self.verdict == "passed"


def record_table(attempt_dir: Location) -> Table:
    return Table(attempt_dir / "record", RUN_RECORD_SCHEMA)


def validate_run_id(run_id: str) -> str:
    """Validate that a run ID is a safe directory name, to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_id):
        raise ValueError(
            f"a run id may hold only letters, digits, '_', '.' and '-': {run_id!r}"
        )
    return run_id


def save_model(model_dir: Location, model: LinearModels) -> None:
    """Save one model at one precision, with the terms and metadata needed for scoring."""
    (backend,) = model.backends
    (model_dir / "terms").write(model.terms.coalesce(1))
    metadata = {
        "backend": backend,
        "classes": list(model.classes),
        "head": asdict(model.head),
    }
    (model_dir / "model.json").write_note(metadata)


def load_model(model_dir: Location) -> LinearModels:
    metadata = (model_dir / "model.json").read_note()
    weights = ", ".join(
        " ".join(column) for column in WEIGHT_COLUMNS[metadata["backend"]].items()
    )
    terms_df = (model_dir / "terms").read(
        f"model_id bigint, term string, idf double, {weights}"
    )
    return LinearModels(
        metadata["classes"], [ModelMetadata(**metadata["head"])], terms_df
    )
