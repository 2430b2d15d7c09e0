"""Queries that extract terms and TF-IDF features from texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.text import normalized, term_counts
from wardflow.operators.features import (
    ModelVectorizer,
    explode_features,
    fit_vocabulary,
)
from wardflow.operators.split import filter_splits
from wardflow.plans import inputs
from wardflow.sources.model_store import current_model


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each corpus text for tokenization by lowercasing it and stripping accents."""
    texts_df = inputs.read_raw_texts(spark, data_dir)
    return texts_df.select("row_id", normalized("text").alias("normalized"))


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequency ``tf`` per corpus row and distinct term.

    ``n_words`` is 1 for unigrams and 2 for bigrams.
    """
    terms_df = inputs.read_raw_texts(spark, data_dir).select(
        "row_id", F.inline(term_counts("text"))
    )
    n_words = F.when(F.col("term").contains(" "), 2).otherwise(1)
    return terms_df.select("row_id", "term", n_words.alias("n_words"), "tf")


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary and return its terms with their counts and ``idf``.

    Only the train split is read, to avoid leaking held-out data into the features.
    """
    return fit_vocabulary(inputs.gold(spark, data_dir, ["train"])).terms


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold as a sparse TF-IDF matrix, one row per text and vocabulary term it contains.

    The vocabulary is fitted on the train split. Vectors are L2-normalized so that long texts do
    not outweigh short ones.
    """
    gold_df = inputs.materialize_gold(spark, data_dir)
    vectors_df = fit_vocabulary(filter_splits(gold_df, "train")).vectorize(gold_df)
    return explode_features(vectors_df).selectExpr(
        "doc_key", "term_key AS term_id", "split", "weight"
    )


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's TF-IDF features, one row per corpus row and in-vocabulary term."""
    vectorizer = ModelVectorizer(current_model(spark, data_dir), F.col("term"))
    features_df = explode_features(
        vectorizer.vectorize(inputs.read_raw_texts(spark, data_dir)), with_tf=True
    )
    return features_df.selectExpr(
        "row_id", "term_key AS term", "bigint(tf) AS tf", "weight"
    )
