"""Near-duplicate detection using SimHash fingerprints (Charikar 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import map_text_chunks
from wardflow.llm.byte_index import find_close_pairs
from wardflow.llm.components import connected_components
from wardflow.llm.corpus import DOC_KEY_COLUMNS, NULL_ID, Corpus
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import ScratchSpace, store

SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest id in the group).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half of the text's shingles. A text shorter than a shingle is
    treated as one shingle, and a text that is null or has no words gets fingerprint zero. Groups
    are the connected components formed by fingerprints within Hamming distance ``max_distance``.

    ``component_id`` is null if all ids in the group are null. See ``wardflow.llm`` for duplicate
    rows and column name conflicts.
    """
    corpus = Corpus(docs, id_col, text_col)
    return corpus.annotate_from(
        _assign_duplicate_groups(corpus, shingle_words, max_distance),
        lambda row: F.struct(
            F.lower(F.lpad(F.hex(row["fingerprint"]), 16, "0")).alias("fingerprint"),
            F.nullif(row["head"]["doc_no"], F.lit(NULL_ID)).alias("component_id"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to a single row with the smallest id."""
    corpus = Corpus(docs, id_col, text_col)
    canonical = _assign_duplicate_groups(corpus, shingle_words, max_distance).filter(
        F.struct(*DOC_KEY_COLUMNS) == F.col("head")
    )
    unique, duplicated = (
        canonical.filter(condition).select(*DOC_KEY_COLUMNS)
        for condition in ("n_rows = 1", "n_rows > 1")
    )
    if duplicated.isEmpty():
        return corpus.only(unique)
    return corpus.only(unique).union(
        corpus.only(duplicated).dropDuplicates([id_col, text_col])
    )


def _assign_duplicate_groups(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``fingerprint``, ``n_rows`` and canonical document key (``head``).

    The graph is built on distinct fingerprints, so exact duplicates share a single node.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    result = map_text_chunks(
        partial(_compute_fingerprints, shingle_words), "fingerprint long", F.col("text")
    )
    with ScratchSpace(corpus.rows.sparkSession, "simhash") as scratch:
        hashed = corpus.keyed().select(
            *DOC_KEY_COLUMNS, result["fingerprint"].alias("fingerprint")
        )
        documents = scratch.store(
            hashed.groupBy(*DOC_KEY_COLUMNS, "fingerprint").agg(
                F.count("*").alias("n_rows")
            ),
            "documents",
        )
        nodes = scratch.store(documents.select("fingerprint").distinct(), "nodes")
        labels = connected_components(find_close_pairs(nodes, max_distance))
        members = lookup_join(
            documents, labels.toDF("fingerprint", "linked"), ["fingerprint"], "left"
        )
        members = members.withColumn("component", F.coalesce("linked", "fingerprint"))
        doc_key = F.struct(*DOC_KEY_COLUMNS)
        groups = members.groupBy("component").agg(F.min(doc_key), F.count("*"))
        groups = groups.toDF("component", "head", "n")
        canonical_docs = scratch.store(groups.filter("n > 1").drop("n"), "heads")
        joined = lookup_join(members, canonical_docs, ["component"], "left")
        canonical_key = F.coalesce("head", doc_key).alias("head")
        return store(joined.select(*documents.columns, canonical_key), "simhash-groups")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    packed = [
        _compute_simhash(t or b"", shingle_words)
        for t in texts.cast(pa.binary()).to_pylist()
    ]
    return {"fingerprint": np.concatenate(packed).view(np.int64)}


def _compute_simhash(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (islice(words, i, None) for i in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles)
