"""Five-stage pipeline that turns raw documents into tokenised training data.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Null text is treated as empty for scoring and
grouping, but remains null in the output. Long texts are not truncated. Duplicate rows are
deduplicated. Empty input produces empty output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import pieces, queries
from wardflow.llm.corpus import named
from wardflow.llm.decontamination import decontaminate
from wardflow.llm.quality import score_quality
from wardflow.llm.sanitization import sanitize
from wardflow.llm.simhash import drop_near_duplicates
from wardflow.sources.storage import ScratchSpace, store

_log = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Training requires ``labels`` to mark at least one input document as good and one as bad.
    Otherwise, log a warning and return the input unfiltered.
    """
    model = queries.get_quality_model(docs, sf_dir)
    if not model.can_judge:
        _log.warning(
            "no document is judged for quality: labels lacks good or bad examples"
        )
        return docs
    scored_df = score_quality(
        _pack_rows(docs, *model.metadata_cols), model, threshold=0.7
    )
    return scored_df.filter("predicted = 1").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly benchmark text."""
    decontaminated_df = decontaminate(
        _pack_rows(docs), queries.read(spark, sf_dir, "benchmark"), window=10
    )
    return _unpack_rows(decontaminated_df.filter("NOT discard"), "clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that could reveal them."""
    return _unpack_rows(sanitize(_pack_rows(docs)), "sanitized_text")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text, adding sampled ``piece_ids``, ``n_pieces`` and a ``lossless`` flag.

    Input columns with these names are overwritten. All other columns are preserved.
    """
    return pieces.encode(docs, pieces.PieceModel.load())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("pii_sanitization", mask_personal_data),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materialising each as Parquet, and return the tokenised documents."""
    docs = queries.read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark, "corpus-pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), "documents")
        return store(final_stage(spark, docs, sf_dir), "training-corpus")


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select operator inputs and copy all columns into a ``row`` struct to prevent overwrites."""
    return docs.select(
        "doc_id", "text", *input_cols, F.struct(*map(named, docs.columns)).alias("row")
    )


def _unpack_rows(packed_df: DataFrame, new_text_col: str) -> DataFrame:
    """Unpack ``row`` with the new text, updating ``n_chars`` (if present) where it changed."""
    row = F.col("row").withField("text", F.col(new_text_col))
    if "n_chars" in packed_df.schema["row"].dataType.names:
        new_length = F.when(
            F.col(new_text_col) != F.col("text"), F.length(new_text_col)
        )
        row = row.withField("n_chars", F.coalesce(new_length, "row.n_chars"))
    return packed_df.select(row.alias("row")).select("row.*")
