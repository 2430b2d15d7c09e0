"""Vectors partitioned into blocks of a few thousand, with join-based message passing between them.

Joining a graph edge by edge would copy a vector for every edge. Instead, one row holds all the data
that one block sends to another, so a vector is shuffled at most once to each block that needs it.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import concat_ranges, find_runs
from wardflow.llm.corpus import named
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import materialize

# A node id packs its block and its slot within that block: block << SLOT_BITS | slot.
SLOT_BITS = 16
SLOT_MASK = (1 << SLOT_BITS) - 1
NO_NODE = -1
# Reserved address that a block uses to pass its state to the next step.
STATE_ADDRESS = -1
MAX_TASK_BYTES = 64 << 20
PACKET_SCHEMA = "block long, sender long, payload binary"
_ARROW_PACKET_SCHEMA = pa.schema(
    {"block": pa.int64(), "sender": pa.int64(), "payload": pa.binary()}
)

Arrays = dict[str, np.ndarray]
Outbox = Iterable[tuple[int, Arrays]]
Step = Callable[[int, Arrays, list[tuple[int, Arrays]]], Outbox]


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` for rows with an id and a finite, null-free, non-zero vector."""
    is_float32 = df.select(named(vector_col)).dtypes[0][1] == "array<float>"
    vector = named(vector_col).cast("array<float>" if is_float32 else "array<double>")
    return (
        df.select(named(id_col).cast("long").alias("id"), vector.alias("vector"))
        .filter("id IS NOT NULL")
        .filter(F.forall("vector", lambda x: F.abs(x) < float("inf")))
        .filter(F.exists("vector", lambda x: x != 0))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows. Short vectors are zero-padded, which preserves inner products."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), max(width, sizes.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]


def join_blocks(
    blocks: DataFrame, messages: DataFrame, step: Step, keys=("block",)
) -> DataFrame:
    """Cogroup blocks with their messages and return the output of ``step(block, state, inbox)``.

    The inbox is sorted so that the output is deterministic across task retries.
    """

    def run_step(block_table: pa.Table, inbox: pa.Table) -> pa.Table:
        block, [(_, state)] = block_table["block"][0].as_py(), deserialize_packets(
            block_table
        )
        sorted_inbox = inbox.sort_by(
            [("sender", "ascending"), ("payload", "ascending")]
        )
        return serialize_packets(
            block, step(block, state, deserialize_packets(sorted_inbox))
        )

    return (
        blocks.groupBy(*keys)
        .cogroup(messages.groupBy(*keys))
        .applyInArrow(run_step, PACKET_SCHEMA)
    )


def select_block_state(packets: DataFrame, address: int = STATE_ADDRESS) -> DataFrame:
    return packets.filter(F.col("block") == address).withColumn(
        "block", F.col("sender")
    )


def select_messages(packets: DataFrame) -> DataFrame:
    return packets.filter(F.col("block") >= 0)


def process_messages(
    blocks: DataFrame, packets: DataFrame, step: Step, max_bytes: int
) -> DataFrame | None:
    """Run ``join_blocks`` with a step that processes each message independently.

    To handle skew from hub nodes, a block that receives more than ``max_bytes`` is salted and
    replicated across several tasks. Returns None if there are no messages.
    """
    messages = select_messages(packets)
    n_salts = F.ceil(F.sum(F.octet_length("payload")) / max_bytes).alias("n_lanes")
    salt_counts = messages.groupBy("block").agg(n_salts)
    if (max_salts := salt_counts.agg(F.max("n_lanes")).first()[0]) is None:
        return None
    if max_salts == 1:
        return join_blocks(blocks, messages, step)
    salt_counts = materialize(salt_counts)
    salts = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    blocks = lookup_join(blocks, salt_counts, ["block"]).withColumn("lane", salts)
    messages = lookup_join(messages, salt_counts, ["block"]).selectExpr(
        "*", "sender % n_lanes AS lane"
    )
    return join_blocks(blocks, messages, step, ("block", "lane"))


def map_blocks(blocks: DataFrame, step: Callable[[int, Arrays], Outbox]) -> DataFrame:
    """Apply ``step(block, state)`` to each block and return the emitted packets."""

    def run_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, (_, state) in zip(
                batch["block"].to_pylist(), deserialize_packets(batch)
            ):
                yield from serialize_packets(block, step(block, state)).to_batches()

    return blocks.mapInArrow(run_step, PACKET_SCHEMA)


def serialize_packets(sender: int, outbox: Outbox) -> pa.Table:
    rows = []
    for block, arrays in outbox:
        np.savez(
            payload := io.BytesIO(),
            **{name: _downcast(a) for name, a in arrays.items()},
        )
        rows.append({"block": block, "sender": sender, "payload": payload.getvalue()})
    return pa.Table.from_pylist(rows, _ARROW_PACKET_SCHEMA)


def deserialize_packets(packets: pa.Table | pa.RecordBatch) -> list[tuple[int, Arrays]]:
    def load_arrays(payload: pa.Scalar) -> Arrays:
        entries = np.load(io.BytesIO(payload.as_py())).items()
        return {
            name: a.astype(np.int64) if a.dtype.kind == "i" else a
            for name, a in entries
        }

    return list(
        zip(packets["sender"].to_pylist(), map(load_arrays, packets["payload"]))
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast signed integers to the smallest dtype that fits, to reduce payload size."""
    if values.dtype.kind != "i":
        return values
    signed_bound = min(int(values.min(initial=0)), -int(values.max(initial=0)) - 1)
    return values.astype(np.min_scalar_type(signed_bound))


def concat_messages(inbox: list[tuple[int, Arrays]], *names: str) -> list[np.ndarray]:
    """Concatenate each named array across all messages."""
    empty = [np.empty(0, np.int64)]
    return [
        np.concatenate([arrays[name] for _, arrays in inbox] or empty) for name in names
    ]


def iter_block_slices(nodes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each block id with its slice of ``nodes``, which must be sorted in ascending order."""
    for start, size in zip(*find_runs(nodes >> SLOT_BITS)):
        yield int(nodes[start] >> SLOT_BITS), slice(start, start + size)


def top_k_per_row(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of each row's top ``k`` entries, best score first."""
    order = np.argsort(-scores)
    rows = rows.astype(
        np.min_scalar_type(rows.max(initial=0))
    )  # Small dtypes enable radix sort.
    order = order[np.argsort(rows[order], kind="stable")]
    starts, sizes = find_runs(rows[order])
    sizes = np.minimum(sizes, k)
    return order[concat_ranges(starts, sizes)], concat_ranges(
        np.zeros_like(sizes), sizes
    )


def merge_candidates(
    top_k: Arrays, rows: np.ndarray, nodes: np.ndarray, scores: np.ndarray
) -> Arrays:
    """Merge candidates into the top-k ``nodes`` and ``scores``, flagging new entries ``fresh``."""
    existing = np.nonzero(top_k["scores"] > -np.inf)
    rows = np.concatenate([existing[0], rows])
    nodes = np.concatenate([top_k["nodes"][existing], nodes])
    scores = np.concatenate([top_k["scores"][existing], scores])
    _, distinct = np.unique(nodes << SLOT_BITS | rows, return_index=True)
    shape = top_k["nodes"].shape
    best, ranks = top_k_per_row(rows[distinct], scores[distinct], shape[1])
    best = distinct[best]
    merged = {"nodes": np.full(shape, NO_NODE), "scores": np.full(shape, -np.inf)}
    merged["fresh"] = np.zeros(shape, bool)
    for name, values in zip(
        merged, (nodes[best], scores[best], best >= len(existing[0]))
    ):
        merged[name][rows[best], ranks] = values
    return top_k | merged
