"""Audit the labelled corpus for label conflicts, class imbalance and data leakage.

The audits group by text hash, so the full text is scanned but never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.digest import doc_key
from wardflow.operators.cleaning import select_known_rows
from wardflow.operators.frames import explode_records
from wardflow.operators.taxonomy import Taxonomy


def find_label_conflicts(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return texts with more than one distinct label, along with the label that takes precedence."""
    texts = _aggregate_by_text(
        df,
        taxonomy,
        F.array_sort(F.collect_set("condition_label")).alias("labels"),
        F.count("*").alias("n_rows"),
    )
    return texts.filter(F.size("labels") > 1).select(
        "doc_key",
        F.array_join(F.col("labels").cast("array<string>"), ",").alias("labels"),
        "n_rows",
        taxonomy.label(F.col("winner")).alias("winning_label"),
        taxonomy.urgency(F.col("winner")).alias("urgency"),
    )


def rank_label_combinations(conflicts: DataFrame) -> DataFrame:
    """Rank the label sets from ``find_label_conflicts`` by number of texts.

    The unpartitioned window is safe because the taxonomy bounds the number of label sets.
    """
    label_sets = conflicts.groupBy("labels").agg(
        F.count("*").alias("n_texts"), F.sum("n_rows").alias("n_rows")
    )
    return label_sets.withColumns(
        {
            "n_surplus": F.col("n_rows") - F.col("n_texts"),
            "place": F.row_number().over(Window.orderBy(F.desc("n_texts"), "labels")),
        }
    )


def find_undertriaged_texts(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return texts whose first row (ordering train before test) is not their most severe."""
    return (
        _aggregate_by_text(df, taxonomy, _first_row())
        .filter(_is_undertriaged(taxonomy))
        .select(
            "doc_key",
            F.col("first.row_id").alias("first_row_id"),
            taxonomy.urgency(F.col("first.precedence")).alias("first_urgency"),
            taxonomy.urgency(F.col("winner")).alias("resolved_urgency"),
        )
    )


def compare_dedup_policies(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count rows per urgency in the raw data and after keep-first or keep-most-severe deduplication."""
    row_urgency = taxonomy.urgency(F.col("precedence"))
    raw_counts = F.array(
        *(F.count_if(row_urgency == urgency) for urgency in taxonomy.urgencies)
    )
    texts = _aggregate_by_text(
        df, taxonomy, _first_row(), raw_counts.alias("raw")
    ).select(
        "raw",
        taxonomy.urgency(F.col("first.precedence")).alias("first"),
        taxonomy.urgency(F.col("winner")).alias("resolved"),
        _is_undertriaged(taxonomy).alias("undertriaged"),
    )
    totals = (
        F.struct(
            F.lit(urgency).alias("urgency"),
            F.coalesce(F.sum(F.get("raw", index)), F.lit(0)).alias("n_raw"),
            F.count_if(F.col("first") == urgency).alias("n_keep_first"),
            F.count_if(F.col("resolved") == urgency).alias("n_resolved"),
            F.count_if((F.col("resolved") == urgency) & F.col("undertriaged")).alias(
                "n_undertriaged"
            ),
        )
        for index, urgency in enumerate(taxonomy.urgencies)
    )
    return texts.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def class_distribution(gold: DataFrame) -> DataFrame:
    """Compute urgency counts, shares and the imbalance ratio per split and overall (``all``)."""
    counts = (
        gold.groupBy("split", "urgency")
        .count()
        .withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .groupBy("split", "urgency")
        .agg(F.sum("count").alias("n_texts"))
    )
    split_window = Window.partitionBy("split")
    return counts.withColumns(
        {
            "share": F.col("n_texts") / F.sum("n_texts").over(split_window),
            "imbalance": F.max("n_texts").over(split_window)
            / F.min("n_texts").over(split_window),
        }
    )


def count_key_overlap(
    doc_keys: DataFrame, group_col: str, groups: Sequence[str]
) -> DataFrame:
    """For each pair of ``groups`` in ``group_col``, count distinct ``doc_key`` in each and in both."""
    membership = doc_keys.groupBy("doc_key").agg(
        *(F.bool_or(F.col(group_col) == group).alias(group) for group in groups)
    )
    pairs = list(combinations(groups, 2))
    totals = membership.agg(
        *(F.count_if(group).alias(group) for group in groups),
        *(F.count_if(F.col(a) & F.col(b)).alias(f"{a}_{b}") for a, b in pairs),
    )
    return totals.select(
        explode_records(
            dict(
                side_a=a,
                side_b=b,
                n_a=F.col(a),
                n_b=F.col(b),
                n_shared=F.col(f"{a}_{b}"),
            )
            for a, b in pairs
        )
    )


def _aggregate_by_text(
    df: DataFrame, taxonomy: Taxonomy, *agg_exprs: Column
) -> DataFrame:
    min_precedence = F.min("precedence").alias("winner")
    return (
        select_known_rows(df, taxonomy)
        .groupBy(doc_key())
        .agg(min_precedence, *agg_exprs)
    )


def _first_row() -> Column:
    return F.min(F.struct(F.col("origin") != "train", "row_id", "precedence")).alias(
        "first"
    )


def _is_undertriaged(taxonomy: Taxonomy) -> Column:
    return taxonomy.severity(F.col("first.precedence")) < taxonomy.severity(
        F.col("winner")
    )
