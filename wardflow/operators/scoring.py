"""Scoring texts with linear models: join features to weights, sum per text, apply softmax."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.features import ModelVectorizer, explode_features
from wardflow.operators.frames import MAX_BROADCAST_ROWS
from wardflow.operators.joins import salted_join
from wardflow.operators.models import LinearModels

UINT8_MAX = 255


class Scorer:
    """Loads models once and reuses them to score any number of DataFrames.

    All models and backends share one pass over the texts. Feature rows are aggregated map-side,
    so the only shuffle carries one row per text and model.
    """

    def __init__(self, models: LinearModels, broadcast_limit: int = MAX_BROADCAST_ROWS):
        self.models = models
        # Numeric join keys are much faster than strings. With 50,000 terms, the probability of a
        # hash collision is about 1 in 10**10 per model.
        term_key = F.xxhash64("model_id", "term")
        self.vectorizer = ModelVectorizer(models, term_key, broadcast_limit)
        keyed_terms = models.terms.withColumn("term_key", term_key)
        self._weights = keyed_terms.drop("model_id", "idf")

    def score(self, texts: DataFrame) -> DataFrame:
        """Return a row per text and ``model_id``, with ``n_known`` terms and a column per backend.

        Each backend's column is a struct of ``predicted``, ``confidence`` and ``probabilities``.
        The columns other than ``text`` must uniquely identify a text, and are preserved. A text
        with no in-vocabulary terms is scored from the intercepts alone.
        """
        return self.classify(self.vectorizer.vectorize(texts))

    def predict(self, texts: DataFrame) -> DataFrame:
        """Score with one model and backend, returning flat columns with ``p_CLASS`` probabilities."""
        (backend,) = self.models.backends
        return self.score(texts).select(
            *texts.drop("text").columns,
            *flatten_prediction(F.col(backend), self.models.classes),
            F.lit(backend).alias("backend"),
            F.lit(self.models.head.model_version).alias("model_version"),
        )

    def classify(self, vectors: DataFrame) -> DataFrame:
        """Classify the output of ``vectorizer.vectorize``, returning the same rows as ``score``."""
        backends = self.models.backends
        classes = self.models.classes
        scored = self.logits(vectors)
        scored = scored.withColumns({name: _softmax(F.col(name)) for name in backends})
        return scored.withColumns(
            {name: build_prediction(F.col(name), classes) for name in backends}
        )

    def logits(self, vectors: DataFrame) -> DataFrame:
        """Like ``classify``, with each backend's column as an array of one logit per class."""
        logits = [
            self._logits(backend).alias(backend) for backend in self.models.backends
        ]
        max_weight = F.array_max("vector.weights")
        features = explode_features(
            vectors.withColumn("peak", max_weight), keep_empty=True
        )
        by_text = self.with_weights(features).groupBy(*vectors.drop("vector").columns)
        return by_text.agg(F.count("weight").alias("n_known"), *logits)

    def with_weights(self, features: DataFrame) -> DataFrame:
        """Join rows from ``explode_features`` to their ``term`` and each backend's coefficients."""
        if self.vectorizer.is_broadcast:
            return features.join(F.broadcast(self._weights), "term_key", "left")
        # Null keys cannot be salted, so texts with no in-vocabulary terms get a placeholder key.
        return salted_join(
            features.fillna(0, "term_key"), self._weights, ["term_key"], "left"
        )

    def _logits(self, backend: str) -> Column:
        """Aggregate the feature rows of one text into an array of one logit per class."""
        feature, scale, intercepts = F.col("weight"), F.lit(1.0), self._intercepts()
        if backend == "fp32":
            feature, intercepts = feature.cast("float"), intercepts.cast("array<float>")
        elif backend == "int8":
            # Quantize with a per-text scale, so a score never depends on other texts in the batch.
            feature_scale = F.col("peak") / UINT8_MAX
            feature = F.rint(feature / feature_scale).cast("int")
            scale = F.max(feature_scale) * F.max("weight_scale")
        return F.array(
            *(
                F.coalesce(F.sum(feature * F.col(backend)[k]) * scale, F.lit(0.0))
                + intercepts[k]
                for k in range(len(self.models.classes))
            )
        )

    def _intercepts(self) -> Column:
        intercepts = F.lit(
            [list(metadata.intercepts) for metadata in self.models.heads]
        )
        by_model = F.map_from_arrays(F.lit(self.models.ids), intercepts)
        return by_model.cast("map<bigint, array<double>>")[F.col("model_id")]


def build_prediction(probabilities: Column, classes: Sequence[str]) -> Column:
    """Build a struct of the most probable class, its probability and the full distribution.

    Ties resolve to the first class.
    """
    confidence = F.array_max(probabilities)
    class_position = F.array_position(probabilities, confidence).cast("int")
    return F.struct(
        F.element_at(F.lit(list(classes)), class_position).alias("predicted"),
        confidence.alias("confidence"),
        probabilities.alias("probabilities"),
    )


def flatten_prediction(prediction: Column, classes: Sequence[str]) -> list[Column]:
    """Flatten a ``build_prediction`` struct into ``predicted``, ``confidence`` and ``p_CLASS``."""
    return [
        prediction["predicted"].alias("predicted"),
        prediction["confidence"].alias("confidence"),
        *(
            prediction["probabilities"][k].alias(f"p_{name}")
            for k, name in enumerate(classes)
        ),
    ]


def _softmax(logits: Column) -> Column:
    """Compute a numerically stable softmax by subtracting the maximum logit first."""
    max_logit = F.array_max(logits)
    exp_logits = F.transform(
        logits, lambda x: F.when(x == max_logit, 1.0).otherwise(F.exp(x - max_logit))
    )
    return F.aggregate(
        exp_logits,
        F.lit(0.0),
        merge=lambda acc, x: acc + x,
        finish=lambda total: F.transform(exp_logits, lambda x: x / total),
    )
