"""Queries that run each operator with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import pieces
from wardflow.llm.clustering import cluster_vectors
from wardflow.llm.decontamination import decontaminate
from wardflow.llm.graph_search import search
from wardflow.llm.identifiers import KINDS
from wardflow.llm.language_id import fit_language_filters, identify_language
from wardflow.llm.line_dedup import remove_repeated_units
from wardflow.llm.neighbour_graph import build_graph
from wardflow.llm.quality import QualityModel, fit_quality_model, score_quality
from wardflow.llm.sanitization import sanitize
from wardflow.llm.simhash import near_duplicate_groups
from wardflow.llm.suffix_dedup import remove_repeated_substrings
from wardflow.llm.url_filter import RULES_SCHEMA, filter_urls
from wardflow.llm.warc import read_warc, resolve_revisits, write_warc
from wardflow.operators.frames import create_local_df
from wardflow.sources.storage import store, new_scratch_dir
from wardflow.sources.tables import repartition_across_cores, table_location

URL_RULES = [
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
]
# DuckDB SQL equivalent of ``url_verdicts``.
URL_VERDICTS_SQL = r"""
    WITH parsed AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT *,
        CASE
            WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/'
        END AS rule,
        if(rule IN ('net/', 'example.com/de/'), 'block', 'allow') AS verdict
    FROM parsed"""
# DuckDB SQL equivalent of ``warc_round_trip``.
ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', last_id, NULL) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload,
            max(page_id) OVER (PARTITION BY payload) AS last_id
        FROM pages
    )"""


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return table_location(spark, data_dir, table_name).read()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(read(spark, data_dir, "documents"), "doc_id")


def get_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on three quarters of the labels, holding out the rest."""
    labels = read(docs.sparkSession, data_dir, "labels").filter(~_in_fold(2, of=4))
    return fit_quality_model(
        docs, labels, [name for name in ["n_chars"] if name in docs.columns]
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and long passages, keeping first occurrences and listing removed spans."""
    docs = read_documents(spark, data_dir)
    return remove_repeated_units(docs, passage_words=50).select(
        "doc_id", "n_units", "n_removed", "removed_spans", "kept_text"
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as sampled piece ids and flag whether they decode to its text."""
    encoded = pieces.encode(read_documents(spark, data_dir), pieces.PieceModel.load())
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal identifiers, sensitive terms and redacted text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("private_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitize(read_documents(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("private_spans")).alias("spans"),
        "sanitized_text",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters fitted on four fifths of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predicted = identify_language(docs, fit_language_filters(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in earlier documents; return counts and checksums."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir), length=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    return search(
        build_graph(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is at least 0.7."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, get_quality_model(docs, data_dir), threshold=0.7)
    return scored.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    pages = filter_urls(
        read(spark, data_dir, "pages"), create_local_df(spark, URL_RULES, RULES_SCHEMA)
    )
    return pages.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 10-gram overlap."""
    items = read(spark, data_dir, "benchmark")
    return decontaminate(read_documents(spark, data_dir), items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into eight clusters and return assignments, distances and inertia."""
    result = cluster_vectors(
        read(spark, data_dir, "embeddings"), k=8, width=64, rounds=10, seed=3
    )
    clusters = result.centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(result.inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    joined = result.assignments.join(F.broadcast(clusters), "cluster")
    return joined.select("vec_id", *joined.drop("vec_id").columns)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with payload deduplication, then read back the record metadata."""
    archive_dir = new_scratch_dir(spark, "archives")
    write_warc(
        repartition_across_cores(read(spark, data_dir, "pages"), "page_id"),
        archive_dir,
        min_revisit_bytes=1000,
    )
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = read_warc(archive_dir).withColumns(payload_cols)
    metadata = records.select(
        "page_id", "record_type", "record_id", "refers_to", *payload_cols
    )
    index = store(metadata, "archive-index")
    return resolve_revisits(index, *payload_cols).select(
        "page_id",
        *payload_cols,
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test if ``doc_id`` hashes to ``fold``. Null ids pass neither this filter nor its negation."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
