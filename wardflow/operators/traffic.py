"""Model agreement and vocabulary coverage on unlabelled production traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.text import term_counts
from wardflow.operators.joins import lookup_join
from wardflow.operators.models import LinearModels
from wardflow.operators.scoring import Scorer


def compare_to_current_model(
    texts: DataFrame, models: LinearModels, current_model_id: int
) -> DataFrame:
    """Compare each candidate model's predicted classes and confidence with the current model's."""
    text_window = Window.partitionBy(*texts.drop("text").columns)
    is_current = F.col("model_id") == current_model_id
    current_prediction = F.first(
        F.when(is_current, F.col("fp64")), ignorenulls=True
    ).over(text_window)
    return (
        Scorer(models)
        .score(texts)
        .withColumn("served", current_prediction)
        .filter(~is_current)
        .groupBy(
            "model_id",
            F.col("served.predicted").alias("current_class"),
            F.col("fp64.predicted").alias("candidate_class"),
        )
        .agg(
            F.count("*").alias("n_texts"),
            F.avg(F.expr("fp64.confidence - served.confidence")).alias(
                "mean_confidence_change"
            ),
        )
    )


def compute_text_coverage(texts: DataFrame, model: LinearModels) -> DataFrame:
    """Compute the fraction of each text's distinct terms that are in the model's vocabulary.

    ``prior_only`` flags texts with no known terms, whose prediction depends only on the intercepts.
    """
    vocabulary = model.terms.select("term", F.lit(True).alias("is_known"))
    terms = texts.select("*", F.inline_outer(term_counts("text"))).drop("text")
    counts = (
        lookup_join(terms, vocabulary, ["term"], "left")
        .groupBy(*texts.drop("text").columns)
        .agg(F.count("term").alias("n_terms"), F.count("is_known").alias("n_known"))
    )
    return counts.withColumns(
        {
            "coverage": F.try_divide("n_known", "n_terms"),
            "prior_only": F.col("n_known") == 0,
        }
    )


def compute_group_coverage(
    texts: DataFrame, model: LinearModels, group_col: str
) -> DataFrame:
    """Aggregate in-vocabulary token counts and mean prediction confidence by ``group_col``."""
    scorer = Scorer(model)
    vectors = scorer.vectorizer.vectorize(texts)
    return (
        scorer.classify(vectors.select("*", "vector.n_tokens", "vector.n_known_tokens"))
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known_tokens").alias("n_known_tokens"),
            F.count_if(F.col("n_known") == 0).alias("n_prior_only"),
            F.avg("fp64.confidence").alias("mean_confidence"),
        )
    )
