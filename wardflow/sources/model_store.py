"""Load classifiers from the ``model_store`` and ``model_terms`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.errors import MissingModelError, SizeLimitError
from wardflow.operators.models import LinearModels, ModelMetadata
from wardflow.operators.taxonomy import URGENCY_SCALE
from wardflow.sources.tables import read_table

CLASSES = tuple(sorted(URGENCY_SCALE))
MAX_MODELS = 1_000


def read_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the terms of all models, packing coefficients into an array ordered by ``CLASSES``."""
    weights = F.array(*(f"w_{name}" for name in CLASSES)).alias("fp64")
    return read_table(spark, data_dir, "model_terms").select(
        "model_id", "term", "idf", weights
    )


def stored_models(
    spark: SparkSession, data_dir: str, slot: str | None = None
) -> LinearModels:
    """Load the models in ``slot`` (``current`` or ``staged``), or in all slots if it is None."""
    store_df = read_table(spark, data_dir, "model_store")
    if slot is not None:
        store_df = store_df.filter(F.col("slot") == slot)
    intercepts = F.array(*(f"b_{name}" for name in CLASSES))
    meta_df = store_df.select(
        "model_id", "model_version", F.unix_micros("trained_at"), intercepts
    )
    rows = sorted(meta_df.take(MAX_MODELS + 1))
    if len(rows) > MAX_MODELS:
        raise SizeLimitError(f"at most {MAX_MODELS} models can be loaded at once")
    models = LinearModels(
        CLASSES,
        [ModelMetadata(*row) for row in rows],
        read_model_terms(spark, data_dir),
    )
    return models.only(models.ids)


def current_model(spark: SparkSession, data_dir: str) -> LinearModels:
    """Load the currently served model."""
    model = stored_models(spark, data_dir, "current")
    if len(model.heads) != 1:
        raise MissingModelError(
            f"expected one model in slot 'current', found {len(model.heads)}"
        )
    return model
