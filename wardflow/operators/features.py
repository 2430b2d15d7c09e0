"""TF-IDF: fit a vocabulary and convert texts to sparse, L2-normalized vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.numeric import sum_if
from wardflow.functions.text import (
    ALL_TEXTS_TERM,
    TERM_TOTALS_SCHEMA,
    partial_term_totals,
    term_counts,
    tfidf_vectors,
)
from wardflow.operators.frames import MAX_BROADCAST_ROWS
from wardflow.operators.joins import salted_join
from wardflow.operators.models import LinearModels
from wardflow.sources.storage import materialize

# Minimum document frequency in the training set, and maximum vocabulary size per model.
MIN_DF = 3
MAX_TERMS = 50_000


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary: ``size`` rows of ``term``, ``term_id``, ``df``, ``cf`` and ``idf``."""

    terms: DataFrame
    size: int

    def vectorize(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``vector``, keyed by ascending term id, without a shuffle."""
        vector = tfidf_vectors("text", self._lookup, "int")[0]
        vector = vector.dropFields("n_tokens", "n_known_tokens")
        return texts.withColumn("vector", vector).drop("text")

    @cached_property
    def table(self) -> pa.Table:
        """The terms collected to the driver in id order. Their count is capped during fitting."""
        terms = self.terms.selectExpr("term", "idf", "term_id AS term_key")
        return terms.toArrow().sort_by("term_key")

    @cached_property
    def _lookup(self) -> Broadcast:
        return self.terms.sparkSession.sparkContext.broadcast([self.table])


def fit_vocabulary(
    texts: DataFrame, min_df: int = MIN_DF, max_terms: int = MAX_TERMS
) -> Vocabulary:
    """Select the ``max_terms`` most frequent terms that occur in at least ``min_df`` texts.

    Ties are broken by ascending term, and ids follow term order. The cap bounds model size
    regardless of corpus size.
    """
    if max_terms > MAX_BROADCAST_ROWS:
        raise ValueError(f"max_terms may be at most {MAX_BROADCAST_ROWS}")
    is_total = F.col("term") == ALL_TEXTS_TERM
    totals = materialize(
        texts.select("text")
        .mapInArrow(partial_term_totals, TERM_TOTALS_SCHEMA)
        .groupBy("term")
        .agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))
        .filter(is_total | (F.col("df") >= min_df))
    )
    candidates = totals.filter(~is_total)
    min_cf, size = _find_frequency_cutoff(candidates, max_terms)
    top_terms = (
        candidates.filter(F.col("cf") >= min_cf)
        .orderBy(F.desc("cf"), "term")
        .limit(size)
    )
    n_texts = totals.filter(is_total).select("df").scalar()
    terms = top_terms.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_id"),
        "df",
        "cf",
        (F.log((1 + n_texts) / (1 + F.col("df"))) + 1).alias("idf"),
    )
    return Vocabulary(materialize(terms), size)


class ModelVectorizer:
    """Vectorizes texts using the stored vocabularies of the given models.

    Vocabularies with up to ``broadcast_limit`` terms in total are broadcast, and texts are
    vectorized without a shuffle. Larger ones are joined with the texts' terms instead.
    ``term_key`` is the expression that identifies a term in the output.
    """

    def __init__(
        self,
        models: LinearModels,
        term_key: Column,
        broadcast_limit: int = MAX_BROADCAST_ROWS,
    ):
        self._model_ids = models.ids
        self._terms = models.terms.select(
            "model_id", "term", "idf", term_key.alias("term_key")
        )
        self.is_broadcast = 0 < self._terms.count() <= broadcast_limit
        if self.is_broadcast:
            sc = self._terms.sparkSession.sparkContext
            table = self._terms.toArrow()
            by_model = [
                table.filter(pc.field("model_id") == model_id)
                for model_id in models.ids
            ]
            self._lookups = sc.broadcast(by_model)

    def vectorize(self, texts: DataFrame) -> DataFrame:
        """Return one row per text and ``model_id``, replacing ``text`` with its ``vector``.

        The columns other than ``text`` must uniquely identify a text.
        """
        keys = [*texts.drop("text").columns, "model_id"]
        vectors = (
            self._by_lookup(texts) if self.is_broadcast else self._by_join(texts, keys)
        )
        return vectors.select(*keys, "vector")

    def _by_lookup(self, texts: DataFrame) -> DataFrame:
        key_type = self._terms.schema["term_key"].dataType.simpleString()
        vectors = F.posexplode_outer(tfidf_vectors("text", self._lookups, key_type))
        model_id = F.lit(self._model_ids).cast("array<bigint>")[F.col("nth")]
        return texts.select("*", vectors.alias("nth", "vector")).withColumn(
            "model_id", model_id
        )

    def _by_join(self, texts: DataFrame, keys: list[str]) -> DataFrame:
        entry = F.struct(
            "term_key", "tf", ((1 + F.log("tf")) * F.col("idf")).alias("raw")
        )
        known_entries = F.collect_list(F.when(F.col("idf").isNotNull(), entry))
        vector = F.struct(
            F.col("known.term_key").alias("keys"),
            F.col("known.tf").cast("array<int>").alias("tf"),
            F.transform("known.raw", lambda weight: weight / F.col("length")).alias(
                "weights"
            ),
            "n_tokens",
            "n_known_tokens",
        )
        model_id = F.explode(F.lit(self._model_ids).cast("array<bigint>")).alias(
            "model_id"
        )
        terms = texts.select("*", F.inline_outer(term_counts("text"))).drop("text")
        is_unigram = ~F.col("term").contains(" ")
        return (
            salted_join(
                terms.select("*", model_id), self._terms, ["model_id", "term"], "left"
            )
            .groupBy(*keys)
            .agg(
                F.sort_array(known_entries).alias("known"),
                sum_if(is_unigram, "tf").alias("n_tokens"),
                sum_if(is_unigram & F.col("idf").isNotNull(), "tf").alias(
                    "n_known_tokens"
                ),
            )
            .withColumn(
                "length",
                F.expr("sqrt(aggregate(known.raw, 0D, (sum, x) -> sum + x * x))"),
            )
            .withColumn("vector", vector)
        )


def explode_features(
    vectors: DataFrame, keep_empty: bool = False, with_tf: bool = False
) -> DataFrame:
    """Explode ``vector`` into a row per entry, with ``term_key``, ``weight`` and optionally ``tf``.

    With ``keep_empty``, an empty vector produces one row with nulls in those columns.
    """
    inline_fn = F.inline_outer if keep_empty else F.inline
    arrays = {"term_key": "vector.keys", "weight": "vector.weights"}
    if with_tf:
        arrays["tf"] = "vector.tf"
    entries = inline_fn(F.arrays_zip(*arrays.values())).alias(*arrays)
    return vectors.select("*", entries).drop("vector")


def _find_frequency_cutoff(candidates: DataFrame, max_terms: int) -> tuple[int, int]:
    """Return the minimum ``cf`` included in the vocabulary, and the vocabulary size.

    Filtering on this cutoff first keeps the final top-k from merging ``max_terms`` rows per
    partition, which on a large cluster would far exceed the vocabulary size.
    """
    cf_counts = candidates.groupBy("cf").count().orderBy(F.desc("cf")).take(max_terms)
    min_cf, size = 0, 0
    for min_cf, n_terms in cf_counts:
        size += n_terms
        if size >= max_terms:
            return min_cf, max_terms
    return min_cf, size
