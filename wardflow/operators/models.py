"""Linear text classifiers stored as tables, and their reduced-precision variants."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.errors import MissingModelError, UnknownBackendError
from wardflow.operators.frames import union_all

# Weight columns and their types for each serving precision.
WEIGHT_COLUMNS = {
    "fp64": {"fp64": "array<double>"},
    "fp32": {"fp32": "array<float>"},
    "int8": {"int8": "array<tinyint>", "weight_scale": "double"},
}
BACKENDS = tuple(WEIGHT_COLUMNS)
INT8_MAX = 127


@dataclass(frozen=True)
class ModelMetadata:
    """Model-level values that are not stored per term."""

    model_id: int
    model_version: str
    trained_at_micros: int
    intercepts: Sequence[float]


@dataclass(frozen=True)
class LinearModels:
    """One or more classifiers over the same classes, which are in alphabetical order.

    ``terms`` has a row per ``model_id`` and ``term``, with its ``idf`` and, for each backend that
    is present, an array of one coefficient per class.
    """

    classes: Sequence[str]
    heads: Sequence[ModelMetadata]
    terms: DataFrame

    @classmethod
    def combine(cls, model_sets: Sequence[LinearModels]) -> LinearModels:
        if len({tuple(models.classes) for models in model_sets}) != 1:
            raise ValueError("only models over the same classes can be scored together")
        heads = [metadata for models in model_sets for metadata in models.heads]
        return cls(
            model_sets[0].classes,
            heads,
            union_all(models.terms for models in model_sets),
        )

    @property
    def ids(self) -> list[int]:
        return [metadata.model_id for metadata in self.heads]

    @property
    def head(self) -> ModelMetadata:
        """The model's metadata. The set must contain exactly one model."""
        (metadata,) = self.heads
        return metadata

    @property
    def backends(self) -> list[str]:
        return [backend for backend in BACKENDS if backend in self.terms.columns]

    def only(self, model_ids: Iterable[int]) -> LinearModels:
        requested_ids = set(model_ids)
        if missing := requested_ids - set(self.ids):
            raise MissingModelError(f"no model has the id {sorted(missing)}")
        heads = [
            metadata for metadata in self.heads if metadata.model_id in requested_ids
        ]
        return replace(
            self,
            heads=heads,
            terms=self.terms.filter(F.col("model_id").isin(requested_ids)),
        )

    def at(self, *backends: str) -> LinearModels:
        """Convert the full-precision models to the given backends."""
        return replace(self, terms=convert_term_weights(self.terms, backends))


def convert_term_weights(terms: DataFrame, backends: Sequence[str]) -> DataFrame:
    """Derive the weights of the given backends from the column ``fp64``.

    ``int8`` quantization uses one symmetric scale per model, set by its largest absolute
    coefficient. There is no clipping, so one outlier can round all other coefficients to zero;
    the release gates catch that.
    """
    weight_cols = [
        column
        for backend in backends
        for column in WEIGHT_COLUMNS[validate_backend(backend)]
    ]
    if "fp32" in backends:
        terms = terms.withColumn("fp32", F.col("fp64").cast("array<float>"))
    if "int8" in backends:
        max_abs = F.max(F.greatest(F.array_max("fp64"), -F.array_min("fp64")))
        scale = F.when(max_abs > 0, max_abs / INT8_MAX).otherwise(1.0)
        scales = terms.groupBy("model_id").agg(scale.alias("weight_scale"))
        quantized = F.transform(
            "fp64", lambda w: F.rint(w / F.col("weight_scale")).cast("tinyint")
        )
        # A left join lets Spark eliminate the join when only the vocabulary is read.
        terms = terms.join(scales, "model_id", "left").withColumn("int8", quantized)
    return terms.select("model_id", "term", "idf", *weight_cols)


def validate_backend(backend: str) -> str:
    if backend not in WEIGHT_COLUMNS:
        raise UnknownBackendError(
            f"unknown backend {backend!r}; choose one of {BACKENDS}"
        )
    return backend


def coefficient_rows(model: LinearModels, class_col: str = "urgency") -> DataFrame:
    """Explode one model into (term, class, coefficient) rows. Intercepts use the empty term."""
    intercepts = model.terms.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias("term"), F.lit(list(model.head.intercepts)).alias("fp64")
    )
    by_class = F.map_from_arrays(F.lit(list(model.classes)), "fp64")
    return (
        model.terms.select("term", "fp64")
        .unionByName(intercepts)
        .select("term", F.explode(by_class).alias(class_col, "coefficient"))
    )
