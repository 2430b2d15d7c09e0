"""Queries that prepare and audit the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.digest import doc_key
from wardflow.jobs.corpus import CorpusLayers
from wardflow.operators import audits, cleaning, ingest, manifest, split
from wardflow.plans import inputs
from wardflow.sources.storage import materialize, new_scratch_dir
from wardflow.sources.tables import read_table


def bronze_ingest(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the source files and ingest the valid ones into bronze.

    Returns one row per file with its ``verdict`` and record count. A truncated or mislabelled
    file is rejected entirely, because a partial load would silently skew the corpus.
    """
    layers = CorpusLayers(new_scratch_dir(spark, "corpus"))
    layers.build_bronze(read_table(spark, data_dir, "corpus_files"), strict)
    return layers.file_verdicts()


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze records without writing them.

    One row per ``file_id`` and ``record_no`` of a valid train or test file. Labels that are not
    plain numbers and empty texts become null; all other text is preserved exactly.
    """
    return ingest.build_bronze_records(
        ingest.validate_files(read_table(spark, data_dir, "corpus_files"))
    )


def silver_build(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Clean and deduplicate the corpus into silver, and return the stored table.

    One row per distinct text of at least 50 characters, with its most severe label. Rows with an
    unknown label and the cleaning counts are written alongside it.
    """
    layers = CorpusLayers(new_scratch_dir(spark, "corpus"))
    layers.build_silver(*inputs.read_labelled_corpus(spark, data_dir), strict)
    return layers.silver()


def gold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver into train, val and test, and write the splits with a manifest.

    Returns one row per text, keyed by its SHA-256 as ``doc_key``. The 70/15/15 split is stratified
    by urgency, so held-out metrics use the same class distribution as training.
    """
    layers = CorpusLayers(new_scratch_dir(spark, "corpus"))
    layers.build_gold(
        materialize(
            cleaning.build_silver_texts(*inputs.read_labelled_corpus(spark, data_dir))
        )
    )
    return layers.gold().drop("text")


def corpus_prepare(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build bronze, silver and gold end to end from the source files.

    Returns one row with the valid and rejected file counts, the bronze size and the gold manifest.
    """
    taxonomy = inputs.read_taxonomy(spark, data_dir)
    files = read_table(spark, data_dir, "corpus_files")
    return CorpusLayers(new_scratch_dir(spark, "corpus")).prepare(
        files, taxonomy, strict
    )


def unknown_categories(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per corpus label that is missing from the taxonomy.

    These labels cannot be mapped to an urgency. ``first_row_id`` identifies the first affected row.
    """
    corpus, taxonomy = inputs.read_labelled_corpus(spark, data_dir)
    if strict:
        cleaning.require_known_labels(corpus, taxonomy)
    return cleaning.summarize_unknown_labels(corpus, taxonomy)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the number of corpus rows dropped at each silver cleaning step.

    The incomplete, unknown-label, duplicate, short and output counts sum to ``n_input``, so an
    unexpected drop can be traced to its step.
    """
    return cleaning.funnel(*inputs.read_labelled_corpus(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per text that has more than one distinct label.

    Includes the conflicting ``labels`` and the resolved label for manual review.
    """
    return audits.find_label_conflicts(*inputs.read_labelled_corpus(spark, data_dir))


def label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per set of co-occurring labels, with its frequency rank in ``place``.

    ``n_surplus`` is the number of rows removed by deduplicating those texts.
    """
    return audits.rank_label_combinations(label_conflicts(spark, data_dir))


def undertriage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per text that keep-first deduplication would assign too low an urgency.

    Keeping the most severe label prevents this undertriage.
    """
    return audits.find_undertriaged_texts(*inputs.read_labelled_corpus(spark, data_dir))


def label_policy_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class sizes across deduplication policies.

    Returns one row per urgency, with counts for no deduplication, keep-first and keep-most-severe.
    """
    return audits.compare_dedup_policies(*inputs.read_labelled_corpus(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold class distribution per split and urgency, with ``all`` for the totals.

    ``imbalance`` is the ratio of the largest class to the smallest, which class weights correct.
    """
    return audits.class_distribution(
        split.build_gold_keys(*inputs.read_labelled_corpus(spark, data_dir))
    )


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for data leakage by counting the texts shared by each pair of splits.

    The source train and test sets overlap, which is why gold is re-split. Every pair of gold
    splits must have an overlap of 0.
    """
    corpus, taxonomy = inputs.read_labelled_corpus(spark, data_dir)
    source_keys = corpus.filter(F.col("text").isNotNull()).select("origin", doc_key())
    source_overlap = audits.count_key_overlap(source_keys, "origin", ("train", "test"))
    gold_overlap = audits.count_key_overlap(
        split.build_gold_keys(corpus, taxonomy), "split", split.SPLITS
    )
    return source_overlap.select(F.lit("source").alias("layer"), "*").unionByName(
        gold_overlap.withColumn("layer", F.lit("gold"))
    )


def split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold manifest (classes, split sizes and ``split_hash``) without writing gold.

    Two runs with the same hash had the same texts, labels and splits.
    """
    return manifest.manifest(inputs.gold(spark, data_dir))


def split_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single SHA-256 over all gold lines in sorted order.

    Slower than ``split_manifest``, but comparable with a digest computed on a single machine.
    """
    return manifest.compute_fingerprint(inputs.gold(spark, data_dir))


def split_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per gold text that the latest load adds, relabels or moves to another split.

    Moves matter because a former training text in test inflates the previous model's scores.
    """
    return split.diff_latest_load(*inputs.read_labelled_corpus(spark, data_dir))
