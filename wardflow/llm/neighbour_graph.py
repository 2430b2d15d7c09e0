"""Builds an inner-product nearest neighbour graph with NN-descent (Dong et al. 2011).

A neighbour of a neighbour is likely to be a neighbour. Every node starts with a random neighbour
list. Each iteration joins a node's forward and reverse neighbours to its block, compares them
pairwise, and sends the best candidates back to update their lists. Similar vectors are colocated,
so the nodes of a block share neighbours, which are shuffled to it only once. Neighbourhoods with
no new member are skipped, and the algorithm converges when few lists change.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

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
    top_k_per_row,
    iter_block_slices,
    concat_messages,
    merge_candidates,
    join_blocks,
    select_block_state,
    map_blocks,
    to_matrix,
    serialize_packets,
    select_messages,
    deserialize_packets,
    select_valid_vectors,
)
from wardflow.llm.vector_regions import assign_region
from wardflow.operators.running import running_totals
from wardflow.sources.storage import ScratchSpace, store

BLOCK_COMPONENTS = 1 << 18
N_LONG_LINKS = 3
_PROPOSALS_PER_MEMBER = 3
_PIVOT_BATCH_SIZE = 64
# Addresses of two projections of a block's state, so that a join shuffles only the data it reads.
_LISTS, _OFFERED = -2, -3


@dataclass(frozen=True)
class BlockLayout:
    """Layout of ``n_blocks`` blocks, each with at least ``min_slots`` vectors of dimension ``width``."""

    n_blocks: int
    min_slots: int
    width: int

    def random_nodes(
        self, rng: np.random.Generator, shape: tuple[int, int]
    ) -> np.ndarray:
        blocks = rng.integers(self.n_blocks, size=shape)
        return blocks << SLOT_BITS | rng.integers(self.min_slots, size=shape)


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest neighbour graph, partitioned into blocks.

    ``blocks`` contains ``vectors`` and ``links``. ``nodes`` has columns ``node``, ``ids`` and
    ``lot`` (the vector hash). Identical vectors share one node, which stores only their smallest
    ids: enough for a search that returns up to ``max_results``.
    """

    blocks: DataFrame
    nodes: DataFrame
    layout: BlockLayout
    max_results: int


def build_graph(
    rows: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.05,
    max_results: int = 100,
    block_rows: int = 4096,
    seed: int = 0,
    max_task_bytes: int = MAX_TASK_BYTES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourGraph:
    """Index every row that has an id and a finite, non-zero vector with no null elements.

    Rows are deduplicated, shorter vectors are zero-padded, and empty input gives an empty graph.
    Each node links to its top ``degree`` neighbours, up to as many reverse neighbours, and a few
    random nodes that connect clusters. NN-descent stops when the fraction of neighbour list entries
    replaced in an iteration is at most ``convergence_threshold``. Requests to a block that exceed
    ``max_task_bytes`` are split across tasks. Vectors are assigned to blocks using the bounded
    sample from ``vector_regions``.
    """
    with ScratchSpace(rows.sparkSession, "nn-descent") as scratch:
        indexed_vectors, layout = _assign_node_ids(
            select_valid_vectors(rows, id_col, vector_col),
            max_results + 1,
            block_rows,
            scratch,
        )
        packets = indexed_vectors.groupBy("block").applyInArrow(
            lambda members: _init_neighbour_lists(layout, degree, seed, members),
            PACKET_SCHEMA,
        )
        for iteration in count():
            packets = scratch.store(packets, "blocks")
            blocks, iteration_seed = select_block_state(packets), (seed, iteration)
            if _fresh_share(blocks) <= convergence_threshold:
                break
            neighbour_lists, quantized_vectors = select_block_state(
                packets, _LISTS
            ), select_block_state(packets, _OFFERED)
            neighbourhoods = join_blocks(
                neighbour_lists,
                select_messages(packets),
                partial(_request_vectors, iteration_seed),
            )
            neighbourhoods = scratch.store(neighbourhoods, "neighbourhoods")
            vectors = process_messages(
                quantized_vectors,
                neighbourhoods,
                _send_vectors,
                max_task_bytes // layout.width,
            )
            proposals = join_blocks(
                select_block_state(neighbourhoods), vectors, _compare_neighbours
            )
            packets = join_blocks(
                blocks, proposals, partial(_accept_proposals, layout, iteration_seed)
            )
        back_links = map_blocks(blocks, partial(_send_back_links, layout))
        linked_blocks = join_blocks(
            blocks, back_links, partial(_build_links, layout, seed)
        )
        nodes = store(indexed_vectors.select("node", "ids", "lot"), "graph-nodes")
        return NeighbourGraph(
            store(linked_blocks, "graph-blocks"), nodes, layout, max_results
        )


def _assign_node_ids(
    vectors: DataFrame, max_ids_per_node: int, block_rows: int, scratch: ScratchSpace
) -> tuple[DataFrame, BlockLayout]:
    # Spark also applies the rank limit before the shuffle, so duplicate vectors do not cause skew.
    rank = F.dense_rank().over(Window.partitionBy("lot", "vector").orderBy("id"))
    distinct_vectors = scratch.store(
        vectors.distinct()
        .withColumn("lot", F.xxhash64(F.col("vector").cast("array<double>")))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_ids_per_node)
        .groupBy("lot", "vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "vectors",
    )
    n_nodes, width = distinct_vectors.agg(
        F.count("*"), F.nvl(F.max(F.size("vector")), F.lit(1))
    ).first()
    nodes_per_block = max(
        128, min(block_rows, BLOCK_COMPONENTS // width, SLOT_MASK // 2)
    )
    n_blocks = max(1, math.ceil(n_nodes / nodes_per_block))
    sort_key = F.struct(
        assign_region(distinct_vectors, n_nodes, width, n_blocks), "lot", "ids"
    ).alias("place")
    positions = distinct_vectors.select(
        sort_key, F.lit(0).alias("all"), F.lit(1).alias("number")
    )
    positions = running_totals(
        scratch.store(positions, "places"), ["all"], "place", ["number"]
    )
    # Every block gets ``size`` vectors, and the first ``remainder`` blocks get one extra.
    size, remainder = divmod(n_nodes, n_blocks)
    large_block_sql = f"(number - 1) DIV {size + 1}"
    small_block_sql = f"(number - {remainder + 1}) DIV {size}"
    block = F.expr(f"greatest({large_block_sql}, {small_block_sql})")
    slot = F.col("number") - 1 - block * size - F.least(block, F.lit(remainder))
    node = (F.shiftleft(block, SLOT_BITS) + slot).alias("node")
    node_ids = positions.select("place.lot", "place.ids", block.alias("block"), node)
    indexed_vectors = scratch.store(
        distinct_vectors.join(node_ids, ["lot", "ids"]), "vectors"
    )
    return indexed_vectors, BlockLayout(n_blocks, size, width)


def _init_neighbour_lists(
    layout: BlockLayout, degree: int, seed: int, members: pa.Table
) -> pa.Table:
    """Initialize random neighbour lists, drawing half of each from the node's own block.

    Scores start at ``-inf``, so any candidate replaces an initial entry.
    """
    block = members["block"][0].as_py()
    shape = (members.num_rows, degree)
    nodes = layout.random_nodes(np.random.default_rng([seed, block]), shape)
    nodes[:, 1::2] = block << SLOT_BITS | nodes[:, 1::2] & SLOT_MASK
    state = {
        "vectors": to_matrix(members.sort_by("node")["vector"], layout.width),
        "nodes": nodes,
        "scores": np.full(shape, -np.inf),
        "fresh": np.ones(shape, bool),
    }
    return serialize_packets(
        block, _store_and_send_reverse_edges(layout, (seed,), block, state)
    )


def _store_and_send_reverse_edges(
    layout: BlockLayout, lot: tuple, block: int, own: Arrays
) -> Outbox:
    """Store the block state ``own`` and send each node a sample of its reverse neighbours.

    Sampling is seeded by ``lot`` and prefers new edges. Half precision is enough to select
    neighbours, since searches score the original vectors.
    """
    scales = np.abs(own["vectors"]).max(axis=1, keepdims=True)
    quantized_vectors = (own["vectors"] / scales).astype(np.float16)
    yield STATE_ADDRESS, own
    yield _LISTS, {"nodes": own["nodes"], "fresh": own["fresh"]}
    yield _OFFERED, {
        "shapes": quantized_vectors,
        "scales": scales,
        "floors": own["scores"][:, -1],
    }
    priorities = (
        np.random.default_rng([*lot, block]).random(own["nodes"].shape) + own["fresh"]
    )
    pivots, slots, positions = _sample_reverse_edges(layout, own, priorities)
    for target, block_slice in iter_block_slices(pivots):
        sources = block << SLOT_BITS | slots[block_slice]
        is_new = own["fresh"][slots[block_slice], positions[block_slice]]
        yield target, {
            "pivots": pivots[block_slice] & SLOT_MASK,
            "listers": sources,
            "fresh": is_new,
        }


def _fresh_share(blocks: DataFrame) -> float:
    def compute_update_rates(batches):
        for _, state in (
            block for batch in batches for block in deserialize_packets(batch)
        ):
            n_edges = np.count_nonzero(state["nodes"] != NO_NODE)
            yield pa.record_batch({"share": [state["fresh"].sum() / max(n_edges, 1)]})

    return (
        blocks.mapInArrow(compute_update_rates, "share double")
        .agg(F.avg("share"))
        .first()[0]
        or 0
    )


def _request_vectors(lot: tuple, block: int, own: Arrays, inbox) -> Outbox:
    """Store the neighbourhoods that have a new member and request their vectors."""
    members, is_new = _build_neighbourhoods(lot, block, own, inbox)
    has_new_member = (is_new & (members != NO_NODE)).any(axis=1)
    if has_new_member.any():
        yield STATE_ADDRESS, {
            "members": members[has_new_member],
            "fresh": is_new[has_new_member],
        }
        requested_nodes = np.setdiff1d(members[has_new_member], [NO_NODE])
        for target, block_slice in iter_block_slices(requested_nodes):
            yield target, {"slots": requested_nodes[block_slice] & SLOT_MASK}


def _send_vectors(_: int, offered: Arrays, requests) -> Outbox:
    for sender, request in requests:
        yield sender, {
            name: values[request["slots"]] for name, values in offered.items()
        }


def _sample_reverse_edges(
    layout: BlockLayout, own: Arrays, priorities: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the target, source slot and list position of each sampled edge, sorted by target.

    Each block sends a limited number of edges per target, to avoid skew on hub nodes.
    """
    slots, positions = np.nonzero(own["nodes"] != NO_NODE)
    targets = own["nodes"][slots, positions]
    max_per_target = math.ceil(2 * own["nodes"].shape[1] / layout.n_blocks)
    selected, _ = top_k_per_row(targets, priorities[slots, positions], max_per_target)
    return targets[selected], slots[selected], positions[selected]


def _compare_neighbours(_: int, around: Arrays, inbox) -> Outbox:
    """Run the local join: propose the top candidates to each member of each neighbourhood.

    Pairs of old members are skipped, as they have already been compared in that neighbourhood.
    """
    nodes = np.setdiff1d(around["members"], [NO_NODE])
    quantized_vectors, scales, min_scores = concat_messages(
        inbox, "shapes", "scales", "floors"
    )
    members = np.searchsorted(nodes, around["members"])
    is_new = around["fresh"]
    is_padding = around["members"] == NO_NODE
    vectors = quantized_vectors * scales
    diagonal = np.arange(members.shape[1])
    proposals = []
    for start in range(0, len(members), _PIVOT_BATCH_SIZE):
        batch = slice(start, start + _PIVOT_BATCH_SIZE)
        batch_vectors = vectors[members[batch]].astype(np.float64)
        is_old = ~is_new[batch]
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        np.putmask(
            scores,
            is_old[:, :, None] & is_old[:, None] | is_padding[batch, None],
            -np.inf,
        )
        scores[:, diagonal, diagonal] = -np.inf
        thresholds = np.where(is_padding[batch], np.inf, min_scores[members[batch]])
        for _ in range(_PROPOSALS_PER_MEMBER):
            best_indices = scores.argmax(axis=2, keepdims=True)
            best_scores = np.take_along_axis(scores, best_indices, 2)[:, :, 0]
            np.put_along_axis(scores, best_indices, -np.inf, 2)
            pairs = members[batch] << 32 | np.take_along_axis(
                members[batch], best_indices[:, :, 0], 1
            )
            proposals.append(
                (pairs[best_scores > thresholds], best_scores[best_scores > thresholds])
            )
    pairs, scores = map(np.concatenate, zip(*proposals))
    pairs, first_indices = np.unique(pairs, return_index=True)
    targets = nodes[pairs >> 32]
    candidates = nodes[pairs & 0xFFFFFFFF]
    scores = scores[first_indices]
    for target, block_slice in iter_block_slices(targets):
        slots = targets[block_slice] & SLOT_MASK
        yield target, {
            "slots": slots,
            "nodes": candidates[block_slice],
            "scores": scores[block_slice],
        }


def _build_neighbourhoods(
    lot: tuple, block: int, own: Arrays, inbox
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's neighbourhood and a mask of its new members.

    A neighbourhood is the node itself, its neighbours and a sample of its reverse neighbours.
    """
    pivots, sources, is_new = concat_messages(inbox, "pivots", "listers", "fresh")
    priorities = np.random.default_rng([*lot, block]).random(len(pivots)) + is_new
    selected, ranks = top_k_per_row(pivots, priorities, own["nodes"].shape[1])
    # The lowest bit flags old entries, so the new entry sorts first when a node appears twice.
    reverse_entries = np.full(own["nodes"].shape, NO_NODE)
    reverse_entries[pivots[selected], ranks] = (
        sources[selected] << 1 | ~is_new[selected]
    )
    self_entries = _block_node_ids(block, own)[:, None] << 1 | 1
    entries = np.sort(
        np.hstack([self_entries, own["nodes"] << 1 | ~own["fresh"], reverse_entries])
    )
    members = entries >> 1
    members[:, 1:][members[:, 1:] == members[:, :-1]] = NO_NODE
    return members, entries & 1 == 0


def _accept_proposals(
    layout: BlockLayout, lot: tuple, block: int, own: Arrays, inbox
) -> Outbox:
    updated_state = merge_candidates(
        own, *concat_messages(inbox, "slots", "nodes", "scores")
    )
    return _store_and_send_reverse_edges(layout, lot, block, updated_state)


def _send_back_links(layout: BlockLayout, block: int, own: Arrays) -> Outbox:
    """Send back links, prioritizing each node's nearest neighbours so outliers stay reachable."""
    priorities = -np.indices(own["nodes"].shape)[1]
    targets, slots, positions = _sample_reverse_edges(layout, own, priorities)
    for target, block_slice in iter_block_slices(targets):
        sources = block << SLOT_BITS | slots[block_slice]
        yield target, {
            "slots": targets[block_slice] & SLOT_MASK,
            "nodes": sources,
            "places": positions[block_slice],
        }


def _build_links(
    layout: BlockLayout, seed: int, block: int, own: Arrays, inbox
) -> Outbox:
    slots, sources, positions = concat_messages(inbox, "slots", "nodes", "places")
    is_one_way = ~(own["nodes"][slots] == sources[:, None]).any(axis=1)
    slots = slots[is_one_way]
    sources = sources[is_one_way]
    selected, ranks = top_k_per_row(
        slots, -positions[is_one_way], own["nodes"].shape[1]
    )
    back_links = np.full(own["nodes"].shape, NO_NODE)
    back_links[slots[selected], ranks] = sources[selected]
    long_links = layout.random_nodes(
        np.random.default_rng([seed, block, 1]), (len(back_links), N_LONG_LINKS)
    )
    ring_links = np.roll(_block_node_ids(block, own), 1)[:, None]
    yield block, {
        "vectors": own["vectors"],
        "links": np.hstack([own["nodes"], back_links, long_links, ring_links]),
    }


def _block_node_ids(block: int, own: Arrays) -> np.ndarray:
    return block << SLOT_BITS | np.arange(len(own["nodes"]))
