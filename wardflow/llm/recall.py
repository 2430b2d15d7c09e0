"""Measure the recall of a nearest-neighbour search against brute-force results."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.graph_search import top_k
from wardflow.llm.vector_blocks import to_matrix, select_valid_vectors


def measure_recall(
    results: DataFrame,
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    max_queries: int = 1_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return recall@k of ``results`` over ``embeddings``, or 1 if there are no true neighbours.

    Uses at most ``max_queries`` queries, sampled by a hash of the id. The sample is sent to every
    task and compared with all embeddings in one pass.
    """
    sample = select_valid_vectors(queries, id_col, vector_col).distinct()
    sample = sample.sort(F.xxhash64("id")).limit(max_queries).toArrow()
    dim = pc.max(pc.list_value_length(sample["vector"])).as_py() or 1
    query_arrays = sample["id"].to_numpy(), to_matrix(sample["vector"], dim)
    search_batches = partial(_top_k_per_batch, *query_arrays, k + 1)
    candidates = select_valid_vectors(embeddings, id_col, vector_col).distinct()
    exact = top_k(
        candidates.mapInArrow(
            search_batches, "query_id long, vec_id long, score double"
        ),
        k,
    )
    retrieved = results.select("query_id", "vec_id", F.lit(True).alias("is_listed"))
    joined = exact.join(retrieved, ["query_id", "vec_id"], "left")
    n_true, n_hits = joined.agg(F.count("*"), F.count("is_listed")).first()
    return n_hits / n_true if n_true else 1.0


def _top_k_per_batch(
    query_ids, queries, most: int, batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("id")
        vectors = to_matrix(batch["vector"], queries.shape[1]).astype(np.float64)
        for query_id, query in zip(query_ids, queries.astype(np.float64)):
            scores = np.einsum("ij,j", vectors, query)
            top_idx = np.argsort(-scores, kind="stable")[:most]
            columns = (
                np.full(len(top_idx), query_id),
                batch["id"].take(top_idx),
                scores[top_idx],
            )
            yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"])
