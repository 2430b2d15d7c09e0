"""Finds all pairs of 64-bit fingerprints within a small Hamming distance, using an inverted index.

Fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` byte positions. The index
holds one posting list per position and byte value. The search counts the lists each pair co-occurs
in, selects pairs that meet that threshold as candidates, and verifies their Hamming distance.

A single posting list would hold 1/256 of the corpus, so the index is sharded into cells. The
``j``-th matching byte of a close pair is among the first ``d + j``, so cells are keyed by the bytes
at a few such positions, and those bytes count towards the pair's matches. An oversized cell is
split on one more byte. No pair is missed, and each is emitted by exactly one cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
    slices,
    rebatch_by_key,
)
from wardflow.operators.frames import union_all
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import ScratchSpace, store

MAX_CELL_ROWS = 512
_COUNT_BATCH_SIZE = 1 << 21
_CELL_KEYS = ["mask", "fixed_bytes"]


def find_close_pairs(
    fingerprints_df: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return the pairs ``(a, b)`` of distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be from 0 to 5")
    max_depth = 7 - max_distance
    entries_df = fingerprints_df.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    )
    entries_df = entries_df.withColumn("next_byte", F.lit(0))
    depth = 0
    n_fingerprints = fingerprints_df.count()
    while depth < 2 or (
        depth < max_depth and n_fingerprints > 256**depth * max_cell_rows / 2
    ):
        entries_df = _extend_byte_mask(entries_df, max_distance + depth)
        depth = depth + 1
    with ScratchSpace(fingerprints_df.sparkSession, "byte-index") as scratch:
        finalized_dfs = []
        while depth < max_depth:
            sizes_df = (
                entries_df.groupBy(*_CELL_KEYS)
                .count()
                .filter(F.col("count") > max_cell_rows)
            )
            oversized_df = scratch.store(
                sizes_df.select(*_CELL_KEYS), f"crowded {depth}"
            )
            if oversized_df.isEmpty():
                break
            finalized_dfs.append(
                lookup_join(entries_df, oversized_df, _CELL_KEYS, "left_anti")
            )
            entries_df = lookup_join(entries_df, oversized_df, _CELL_KEYS, "left_semi")
            entries_df, depth = (
                _extend_byte_mask(entries_df, max_distance + depth),
                depth + 1,
            )
        cells_df = (
            union_all([*finalized_dfs, entries_df])
            .repartition(*_CELL_KEYS)
            .sortWithinPartitions(*_CELL_KEYS)
        )
        return store(
            cells_df.mapInArrow(partial(_search_cells, max_distance), "a long, b long"),
            "pairs",
        )


def _extend_byte_mask(entries_df: DataFrame, last_position: int) -> DataFrame:
    position = F.explode(F.sequence("next_byte", F.lit(last_position))).alias(
        "position"
    )
    mask = F.expr("mask | shiftleft(255L, 8 * position)")
    return entries_df.select("fingerprint", "mask", position).select(
        "fingerprint",
        mask.alias("mask"),
        F.col("fingerprint").bitwiseAND(mask).alias("fixed_bytes"),
        (F.col("position") + 1).alias("next_byte"),
    )


def _search_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, *_CELL_KEYS):
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy()
        cell_ids = offsets_to_row_indices(
            sizes_to_offsets(find_runs(masks, batch["fixed_bytes"].to_numpy())[1])
        )
        byte_matrix = _to_byte_matrix(fingerprints)
        is_fixed = _to_byte_matrix(masks) > 0
        is_indexed = np.arange(8) >= batch["next_byte"].to_numpy()[:, None]

        # Build the inverted index: one posting per fingerprint and position, sorted into posting lists.
        rows, positions = np.nonzero(is_indexed)
        keys = cell_ids[rows] << 11 | positions << 8 | byte_matrix[rows, positions]
        order = np.argsort(keys, kind="stable")
        starts, sizes = find_runs(keys[order])
        postings = rows[order]
        posting_indices = np.argsort(order)
        n_following = (
            np.repeat(starts + sizes, sizes)[posting_indices] - posting_indices - 1
        )

        row_offsets = sizes_to_offsets(is_indexed.sum(axis=1))
        for chunk in slices(
            np.bincount(rows, n_following, len(fingerprints)), _COUNT_BATCH_SIZE
        ):
            posting_slice = slice(row_offsets[chunk.start], row_offsets[chunk.stop])
            matched_rows = postings[
                concat_ranges(
                    posting_indices[posting_slice] + 1, n_following[posting_slice]
                )
            ]
            pair_keys = (
                np.repeat(rows[posting_slice], n_following[posting_slice]) << 32
                | matched_rows
            )
            pairs, match_counts = np.unique(pair_keys, return_counts=True)
            a, b = pairs >> 32, pairs & 0xFFFFFFFF
            is_candidate = match_counts + is_fixed[a].sum(axis=1) >= 8 - max_distance
            a, b = a[is_candidate], b[is_candidate]
            is_close = (
                np.unpackbits(byte_matrix[a] ^ byte_matrix[b], axis=1).sum(axis=1)
                <= max_distance
            )
            # Avoid duplicates: a pair that also matches on a byte this cell skipped belongs to another cell.
            in_other_cell = (
                (byte_matrix[a] == byte_matrix[b]) & ~is_fixed[a] & ~is_indexed[a]
            ).any(axis=1)
            should_emit = is_close & ~in_other_cell
            yield pa.record_batch(
                {"a": fingerprints[a[should_emit]], "b": fingerprints[b[should_emit]]}
            )


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)
