"""Input loaders shared across queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.split import SPLITS, build_gold_texts
from wardflow.operators.taxonomy import Taxonomy
from wardflow.sources.storage import new_scratch_dir
from wardflow.sources.tables import read_corpus, read_table, repartition_across_cores


def read_taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    return Taxonomy.from_table(read_table(spark, data_dir, "taxonomy"))


def read_labelled_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Taxonomy]:
    return read_corpus(spark, data_dir), read_taxonomy(spark, data_dir)


def read_raw_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``row_id`` and ``text`` for every corpus row, without filtering on label or length."""
    return repartition_across_cores(
        read_corpus(spark, data_dir).select("row_id", "text"), "row_id"
    )


def gold(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Build the gold splits for queries that read them only once."""
    return build_gold_texts(*read_labelled_corpus(spark, data_dir), splits)


def load_gold_for_scoring(
    spark: SparkSession, data_dir: str, splits: Sequence[str]
) -> DataFrame:
    """Load ``gold`` repartitioned across all cores, since Spark would coalesce small splits."""
    return repartition_across_cores(gold(spark, data_dir, splits), "doc_key")


def materialize_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize gold in a scratch directory for queries that read it multiple times."""
    return new_scratch_dir(spark, "gold").write(
        gold(spark, data_dir), partition_by=["split"]
    )
