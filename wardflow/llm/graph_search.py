"""Run batched greedy beam search over a distributed neighbour graph without collecting it.

Each query maintains a beam of its best nodes so far. On each hop, it requests scores for the
neighbours of newly added nodes, and their blocks return those that exceed the beam's lowest score.
A query converges when its beam stops changing, and the search ends once all queries have converged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.batches import run_starts, find_runs
from wardflow.llm.neighbour_graph import BlockLayout, NeighbourGraph
from wardflow.llm.vector_blocks import (
    STATE_ADDRESS,
    MAX_TASK_BYTES,
    NO_NODE,
    PACKET_SCHEMA,
    SLOT_BITS,
    SLOT_MASK,
    Arrays,
    Outbox,
    process_messages,
    iter_block_slices,
    concat_messages,
    merge_candidates,
    join_blocks,
    select_block_state,
    to_matrix,
    serialize_packets,
    deserialize_packets,
    select_valid_vectors,
)
from wardflow.operators.frames import create_local_df, union_all
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import ScratchSpace, store

QUERIES_PER_BLOCK = 200
N_ENTRY_POINTS = 8
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Sentinel address for converged beams, which are written once and skipped by later hops.
_RETIRED = -2


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 200,
    max_task_bytes: int = MAX_TASK_BYTES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours by double-precision inner product.

    The output follows ``RESULT_SCHEMA``. Rows with the query's own ID are excluded, and ties are
    broken by ascending ID. Queries with a null ID or a vector that cannot be indexed return no rows.
    Queries with the same ID share one result list. A wider ``beam`` improves recall. Blocks that
    receive more than ``max_task_bytes`` in one hop are replicated across multiple tasks.
    """
    if not 0 < k <= graph.max_results:
        raise ValueError(
            f"k must be from 1 to the graph's max_results, {graph.max_results}"
        )
    spark = queries.sparkSession
    with ScratchSpace(spark, "graph-search") as scratch:
        queries = scratch.store(
            select_valid_vectors(queries, id_col, vector_col).distinct(), "queries"
        )
        n_queries = queries.count()
        if not n_queries or not graph.layout.min_slots:
            return create_local_df(spark, [], RESULT_SCHEMA)
        hops = [
            scratch.store(
                _initialize_search(graph, queries, n_queries, max(beam, 2 * k)), "hop 0"
            )
        ]
        while replies := process_messages(
            graph.blocks, hops[-1], _score_visits, max_task_bytes
        ):
            next_hop_df = join_blocks(
                select_block_state(hops[-1]), replies, _advance_beams
            )
            hops.append(scratch.store(next_hop_df, f"hop {len(hops)}"))
        candidates_df = union_all(hops).filter(F.col("block") == _RETIRED)
        candidates_df = candidates_df.mapInArrow(
            _beams_to_rows, "query_id long, node long, score double"
        )
        candidates_df = lookup_join(
            candidates_df, graph.nodes.select("node", "ids"), ["node"]
        )
        return store(
            top_k(candidates_df.withColumn("vec_id", F.explode("ids")), k), "neighbours"
        )


def top_k(scored_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` ``(query_id, vec_id, score)`` rows, excluding self-matches."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored_df.filter("vec_id <> query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _initialize_search(
    graph: NeighbourGraph, queries: DataFrame, n_queries: int, beam: int
) -> DataFrame:
    """Seed each query with random entry points, plus the node matching its vector if one exists."""
    block = F.pmod(
        F.xxhash64("id", "lot"), F.lit(math.ceil(n_queries / QUERIES_PER_BLOCK))
    )
    hashed_df = queries.withColumn(
        "lot", F.xxhash64(F.col("vector").cast("array<double>"))
    )
    joined_df = lookup_join(
        hashed_df, graph.nodes.select("lot", "node"), ["lot"], "left"
    )
    layout = graph.layout
    grouped = joined_df.withColumn("block", block).groupBy("block")
    return grouped.applyInArrow(
        lambda block_queries: _initialize_query_block(layout, beam, block_queries),
        PACKET_SCHEMA,
    )


def _initialize_query_block(
    layout: BlockLayout, beam: int, queries: pa.Table
) -> pa.Table:
    queries = queries.sort_by([("id", "ascending"), ("lot", "ascending")])
    block = queries["block"][0].as_py()
    n_queries = queries.num_rows
    state = {
        "ids": queries["id"].to_numpy(),
        "vectors": to_matrix(queries["vector"], layout.width),
        "nodes": np.full((n_queries, beam), NO_NODE),
        "scores": np.full((n_queries, beam), -np.inf),
    }
    entry_points = layout.random_nodes(
        np.random.default_rng(block), (n_queries, N_ENTRY_POINTS)
    )
    entry_points = np.column_stack(
        [entry_points, queries["node"].fill_null(NO_NODE).to_numpy()]
    )
    return serialize_packets(
        block, _request_scores(state, np.arange(n_queries), entry_points)
    )


def _request_scores(own: Arrays, rows: np.ndarray, links: np.ndarray) -> Outbox:
    """Emit the beam state and request scores for nodes in ``links[i]`` not in beam ``rows[i]``."""

    def pack_keys(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        keys = (
            nodes >> SLOT_BITS << SLOT_BITS | rows[:, None]
        ) << SLOT_BITS | nodes & SLOT_MASK
        return keys[nodes != NO_NODE] << 1

    # Set the lowest bit on links so they sort after the beam entry for the same node.
    beam_keys = pack_keys(np.arange(len(own["nodes"])), own["nodes"])
    visits = np.sort(np.concatenate([beam_keys, pack_keys(rows, links) | 1]))
    visits = visits[run_starts(visits >> 1)]
    visits = visits[visits & 1 == 1] >> 1
    yield STATE_ADDRESS if len(visits) else _RETIRED, own
    for target_block, block_slice in iter_block_slices(visits >> SLOT_BITS):
        starts, sizes = find_runs(visits[block_slice] >> SLOT_BITS)
        query_rows = visits[block_slice][starts] >> SLOT_BITS & SLOT_MASK
        request = {
            "rows": query_rows,
            "vectors": own["vectors"][query_rows],
            "floors": own["scores"][query_rows, -1],
            "sizes": sizes,
            "slots": visits[block_slice] & SLOT_MASK,
        }
        yield target_block, request


def _score_visits(block: int, own: Arrays, inbox) -> Outbox:
    vectors = own["vectors"].astype(np.float64)
    for sender, request in inbox:
        sizes, slots = request["sizes"], request["slots"]
        visits = zip(
            request["vectors"].astype(np.float64), np.split(slots, sizes.cumsum())
        )
        scores = np.concatenate(
            [
                np.einsum("ij,j", vectors[candidate_slots], query)
                for query, candidate_slots in visits
            ]
        )
        above_threshold = scores > np.repeat(request["floors"], sizes)
        unique_slots = np.unique(slots[above_threshold])
        reply = {
            "rows": np.repeat(request["rows"], sizes)[above_threshold],
            "nodes": block << SLOT_BITS | slots[above_threshold],
            "scores": scores[above_threshold],
            "sources": block << SLOT_BITS | unique_slots,
            "links": own["links"][unique_slots],
        }
        yield sender, reply


def _advance_beams(_: int, own: Arrays, replies) -> Outbox:
    own = merge_candidates(own, *concat_messages(replies, "rows", "nodes", "scores"))
    is_active = own["fresh"].any(axis=1)
    yield _RETIRED, {name: own[name][~is_active] for name in ("ids", "nodes", "scores")}
    if is_active.any():
        own = {name: values[is_active] for name, values in own.items()}
        rows, positions = np.nonzero(own.pop("fresh"))
        sources, links = concat_messages(replies, "sources", "links")
        links = links[np.searchsorted(sources, own["nodes"][rows, positions])]
        yield from _request_scores(own, rows, links)


def _beams_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, state in deserialize_packets(batch):
            valid_indices = np.nonzero(state["nodes"] != NO_NODE)
            columns = (
                state["ids"][valid_indices[0]],
                state["nodes"][valid_indices],
                state["scores"][valid_indices],
            )
            yield pa.record_batch(list(columns), ["query_id", "node", "score"])
