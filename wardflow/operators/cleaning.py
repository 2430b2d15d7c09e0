"""Clean labelled rows (``text``, ``condition_label``) into silver, one row per distinct text.

The same text often appears under several categories. Ambiguous cases must be escalated in triage,
so conflicts resolve to the most severe label regardless of row order. Texts are matched exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.errors import UnknownLabelError
from wardflow.functions.digest import doc_key
from wardflow.functions.numeric import sum_if
from wardflow.operators.taxonomy import Taxonomy

# Minimum text length in code points. Shorter texts carry too little signal for training.
MIN_CHARS = 50


def select_known_rows(
    df: DataFrame, taxonomy: Taxonomy, min_chars: int = 0
) -> DataFrame:
    """Return rows with a non-null text and a known label, adding the label's ``precedence``."""
    ranked = df.withColumn("precedence", taxonomy.precedence(F.col("condition_label")))
    known_df = ranked.filter(
        F.col("text").isNotNull() & F.col("precedence").isNotNull()
    )
    return known_df.filter(F.length("text") >= min_chars) if min_chars else known_df


def select_unknown_rows(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return complete rows whose label is not in the taxonomy, regardless of text length."""
    return df.filter(
        _is_complete() & taxonomy.precedence(F.col("condition_label")).isNull()
    )


def resolve_labels(
    known_df: DataFrame, taxonomy: Taxonomy, *keys: Column | str
) -> DataFrame:
    """Return the ``precedence``, ``category`` and ``urgency`` of each text's most severe label.

    ``keys`` is the text column, or its hashes if the text is not needed downstream.
    """
    resolved = known_df.groupBy(*keys).agg(F.min("precedence").alias("precedence"))
    precedence = F.col("precedence")
    return resolved.withColumns(
        {"category": taxonomy.name(precedence), "urgency": taxonomy.urgency(precedence)}
    )


def build_silver_texts(
    df: DataFrame, taxonomy: Taxonomy, min_chars: int = MIN_CHARS
) -> DataFrame:
    resolved = resolve_labels(
        select_known_rows(df, taxonomy, min_chars), taxonomy, "text"
    )
    return resolved.select(
        "text", "category", "urgency", F.length("text").alias("n_chars")
    )


def summarize_unknown_labels(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the row count, distinct text count and first ``row_id`` for each unknown label."""
    return (
        select_unknown_rows(df, taxonomy)
        .select("condition_label", "row_id", doc_key())
        .groupBy("condition_label")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("doc_key").alias("n_texts"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def require_known_labels(df: DataFrame, taxonomy: Taxonomy) -> None:
    examples = (
        select_unknown_rows(df, taxonomy).select("condition_label").distinct().take(10)
    )
    if examples:
        labels = sorted(row.condition_label for row in examples)
        raise UnknownLabelError(f"labels missing from the taxonomy include {labels}")


def funnel(df: DataFrame, taxonomy: Taxonomy, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return one row counting the input, the rows dropped by each cleaning step, and the output."""
    row_status = (
        F.when(~_is_complete(), "null")
        .when(taxonomy.precedence(F.col("condition_label")).isNull(), "unknown")
        .when(F.length("text") < min_chars, "short")
        .otherwise("kept")
    )
    is_labelled = F.col("fate").isin("short", "kept")
    counts = (
        df.withColumn("fate", row_status)
        .groupBy("fate", F.when(is_labelled, doc_key()))
        .agg(F.count("*").alias("n"))
    )
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_input"),
        sum_if(F.col("fate") == "null", "n").alias("n_null"),
        sum_if(F.col("fate") == "unknown", "n").alias("n_unknown"),
        sum_if(is_labelled, F.col("n") - 1).alias("n_collapsed"),
        F.count_if(F.col("fate") == "short").alias("n_short"),
        F.count_if(F.col("fate") == "kept").alias("n_output"),
    )


def _is_complete() -> Column:
    return F.col("text").isNotNull() & F.col("condition_label").isNotNull()
