"""Linear model feature attribution: the terms that most favour a prediction over the runner-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.features import explode_features
from wardflow.operators.frames import with_columns_computed_once
from wardflow.operators.joins import lookup_join
from wardflow.operators.scoring import Scorer
from wardflow.sources.storage import ScratchSpace, store

N_TERMS = 5


def explain(texts: DataFrame, scorer: Scorer, n_terms: int = N_TERMS) -> DataFrame:
    """Replace ``text`` with one row for each of its top ``n_terms`` positive contributions.

    ``margin`` is the logit of the ``predicted`` class minus that of the ``runner_up``. A term's
    ``contribution`` is its feature value times the difference between its two coefficients, so all
    contributions plus the intercept difference sum to the margin. Ties are broken by class order
    and by ascending term. Texts with no positive contribution produce no rows. ``scorer`` must hold
    a single full-precision model.

    Each distinct text is explained once, so duplicates get identical results without recomputation.
    """
    model = scorer.models
    hashed = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    with ScratchSpace(texts.sparkSession, "explanations") as scratch:
        hashed = scratch.store(hashed, "texts")
        vectors = scorer.vectorizer.vectorize(
            hashed.select("digest", "text").distinct()
        )
        vectors = scratch.store(vectors, "vectors")
        ranking = F.expr(
            "transform(fp64, (logit, k) -> struct(0 - logit AS cost, k AS k))"
        )
        predicted = F.col("ranking")[0]
        runner_up = F.col("ranking")[1]
        top_classes = with_columns_computed_once(
            scorer.logits(vectors), ranking=F.sort_array(ranking)
        ).select(
            "digest",
            predicted["k"].alias("first"),
            runner_up["k"].alias("second"),
            (runner_up["cost"] - predicted["cost"]).alias("margin"),
        )

        terms = scorer.with_weights(
            explode_features(vectors.join(top_classes, "digest"))
        )
        coef_diff = F.col("fp64")[F.col("first")] - F.col("fp64")[F.col("second")]
        rank_window = Window.partitionBy("digest").orderBy(
            F.desc("contribution"), "term"
        )
        top_terms = (
            terms.withColumn("contribution", F.col("weight") * coef_diff)
            .filter("contribution > 0")
            .select(
                "digest",
                F.row_number().over(rank_window).alias("term_rank"),
                F.lit(list(model.classes))[F.col("first")].alias("predicted"),
                F.lit(list(model.classes))[F.col("second")].alias("runner_up"),
                "margin",
                "term",
                "contribution",
            )
            .filter(F.col("term_rank") <= n_terms)
        )
        explained = lookup_join(
            hashed.drop("text"), scratch.store(top_terms, "reasons"), ["digest"]
        )
        return store(explained.drop("digest"), "explanations")
