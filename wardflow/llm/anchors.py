"""Splits texts into fragments so that identical byte windows always get the same anchor.

A window is a fixed-length byte string. Its anchor (minimizer) is the minimum hash of its substrings
of about two thirds of that length (Schleimer et al. 2003, "Winnowing"), so it depends only on the
window. Consecutive windows usually share an anchor, and each such run forms a fragment. Anchors are
only partition keys: they determine where windows are compared, never whether they are equal.

When an anchor is skewed, its fragments are split again at the next ``level`` using longer
substrings. These include context around the original anchor, which distinguishes its fragments.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardflow.llm.batches import (
    coalesce_batches,
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
    find_runs,
    splitmix64,
    text_chunks,
)

ANCHORS_PER_BUCKET = 1 << 20
_ANCHOR_BATCH_SIZE = 1 << 20
_CACHE_BYTES = 1 << 17


def find_shared_anchors(texts_df: DataFrame, length: int, n_bytes: int) -> DataFrame:
    """Return each ``text_hash`` with the ``tags`` (low 32 bits) of anchors shared with other texts.

    False positives are possible, but false negatives are not. Tags are shuffled as arrays, one row
    per source batch and bucket: first bucketed by anchor, then by text.
    """
    n_anchors = 2 * n_bytes / (windows_per_fragment(length) + 1)
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(n_anchors / ANCHORS_PER_BUCKET))
    bucket_schema = "bucket long, tags array<int>, holders array<long>"
    return (
        texts_df.select("text_hash", "text")
        .mapInArrow(partial(_partition_anchors, length, n_buckets), bucket_schema)
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _route_shared_tags(n_buckets, bucket), bucket_schema
        )
        .groupBy("bucket")
        .applyInArrow(_group_tags_by_text, "text_hash long, tags array<int>")
    )


def extract_tagged_fragments(texts_df: DataFrame, length: int) -> DataFrame:
    """Return each ``fragment`` whose anchor is in ``tags``, with its ``start`` and ``anchor``."""
    schema = "doc_no long, text_hash long, start long, anchor long, fragment binary"
    return texts_df.mapInArrow(partial(_select_tagged_fragments, length), schema)


def subdivide_fragments(fragments_df: DataFrame, length: int, level: int) -> DataFrame:
    """Split each ``fragment`` at a deeper level, adding each part's ``start`` and ``anchor``."""
    passthrough_schema = fragments_df.drop("fragment").schema
    schema = f"{passthrough_schema.toDDL()}, start long, anchor long, fragment binary"
    return fragments_df.mapInArrow(
        partial(_subdivide_fragment_batches, length, level), schema
    )


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, length: int, level=0
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, size and anchor of fragments covering each window exactly once."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    max_windows = windows_per_fragment(length, level)
    hashes = _sliding_reduce(
        data.astype(np.uint64), length - max_windows + 1, _combine_hashes
    )
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    min_hashes = _sliding_reduce(
        hashes, max_windows, lambda left, right, _: np.minimum(left, right)
    )
    is_start = np.ones(len(min_hashes), bool)
    np.not_equal(min_hashes[1:], min_hashes[:-1], out=is_start[1:])
    is_start[offsets[offsets < len(min_hashes)]] = True
    starts = np.flatnonzero(is_start)
    rows = offsets_to_row_indices(np.searchsorted(starts, offsets))
    ends = np.minimum(
        np.append(starts[1:], len(min_hashes)), offsets[rows + 1] - length + 1
    )
    # Periodic text produces long runs of the same anchor, so split those into multiple fragments.
    n_parts = np.maximum(ends - starts + max_windows - 1, 0) // max_windows
    run_indices = offsets_to_row_indices(sizes_to_offsets(n_parts))
    starts = starts[run_indices] + max_windows * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    sizes = np.minimum(ends[run_indices] - starts, max_windows) + length - 1
    return (
        rows[run_indices],
        starts,
        sizes,
        splitmix64(min_hashes[starts]).view(np.int64),
    )


def windows_per_fragment(length: int, level: int = 0) -> int:
    return max(1, math.ceil(length * 3 / 8) // 4**level)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    combined = left * (splitmix64(np.array([span])) | 1)
    combined += right
    return combined


def _partition_anchors(
    length: int, n_buckets: int, batches
) -> Iterator[pa.RecordBatch]:
    """Deduplicate anchors map-side and assign each one to its hash bucket.

    Anchors already known to be shared within the task are also sent, with all their texts, to a
    salted bucket. This prevents an anchor that occurs in every text from skewing its own bucket.
    """
    for batch in coalesce_batches(
        _ANCHOR_BATCH_SIZE, _extract_anchors(length, batches)
    ):
        anchors = batch["anchor"].to_numpy()
        text_hashes = batch["holder"].to_numpy()
        distinct_indices, shared_indices = _find_distinct_and_shared(
            anchors, text_hashes
        )
        indices = np.concatenate([distinct_indices, shared_indices])
        bucket_keys = np.concatenate(
            [anchors[distinct_indices], anchors[shared_indices] ^ text_hashes[0]]
        )
        yield _pack_buckets(
            anchors[indices], text_hashes[indices], bucket_keys, n_buckets
        )


def _pack_buckets(
    tags: np.ndarray, text_hashes: np.ndarray, bucket_keys: np.ndarray, n_buckets: int
):
    """Hash-partition entries by ``bucket_keys`` and return one row per non-empty bucket."""
    sort_keys = np.sort(
        (splitmix64(bucket_keys) % n_buckets).view(np.int64) << 32
        | np.arange(len(bucket_keys))
    )
    buckets = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    starts = run_starts(buckets)
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "tags": to_list_array(tags[order].astype(np.int32), offsets),
            "holders": to_list_array(text_hashes[order], offsets),
        }
    )


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(bucket[name]).to_numpy() for name in ("tags", "holders")]


def _extract_anchors(length: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"], _CACHE_BYTES):
            rows, _, _, anchors = split_into_fragments(
                *to_ragged_bytes(batch["text"][chunk]), length
            )
            text_hashes = batch["text_hash"][chunk].take(rows)
            yield pa.record_batch({"anchor": anchors, "holder": text_hashes})


def _find_distinct_and_shared(
    anchors: np.ndarray, text_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct anchor, and all indices of anchors found in multiple texts."""
    order = np.argsort(anchors)
    starts, sizes = find_runs(anchors[order])
    text_hashes = text_hashes[order]
    is_shared = np.minimum.reduceat(text_hashes, starts) != np.maximum.reduceat(
        text_hashes, starts
    )
    return order[starts], order[np.repeat(is_shared, sizes)]


def _route_shared_tags(n_buckets: int, bucket: pa.Table) -> pa.Table:
    tags, text_hashes = _unpack_bucket(bucket)
    _, shared_indices = _find_distinct_and_shared(tags, text_hashes)
    return pa.table(
        _pack_buckets(
            tags[shared_indices],
            text_hashes[shared_indices],
            text_hashes[shared_indices],
            n_buckets,
        )
    )


def _group_tags_by_text(bucket: pa.Table) -> pa.Table:
    tags, text_hashes = _unpack_bucket(bucket)
    order = np.argsort(text_hashes)
    starts = run_starts(text_hashes[order])
    tags_by_text = to_list_array(tags[order], np.append(starts, len(order)))
    return pa.table({"text_hash": text_hashes[order[starts]], "tags": tags_by_text})


def _select_tagged_fragments(length: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"], _CACHE_BYTES):
            texts = batch[chunk]
            data, offsets = to_ragged_bytes(texts["text"])
            rows, starts, sizes, anchors = split_into_fragments(data, offsets, length)
            tags = texts["tags"].flatten().to_numpy().view(np.uint32)
            row_tag_keys = (
                offsets_to_row_indices(
                    sizes_to_offsets(texts["tags"].value_lengths().to_numpy())
                )
                << 32
                | tags
            )
            is_tagged = pc.is_in(
                rows << 32 | anchors & 0xFFFFFFFF, pa.array(row_tag_keys)
            )
            tagged_indices = np.flatnonzero(is_tagged.to_numpy(zero_copy_only=False))
            rows = rows[tagged_indices]
            starts = starts[tagged_indices]
            sizes = sizes[tagged_indices]
            yield pa.record_batch(
                {
                    "doc_no": texts["doc_no"].take(rows),
                    "text_hash": texts["text_hash"].take(rows),
                    "start": starts - offsets[rows],
                    "anchor": anchors[tagged_indices],
                    "fragment": to_binary_array(
                        data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
                    ),
                }
            )


def _subdivide_fragment_batches(
    length: int, level: int, batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["fragment"], _CACHE_BYTES):
            data, offsets = to_ragged_bytes(batch["fragment"][chunk])
            rows, starts, sizes, anchors = split_into_fragments(
                data, offsets, length, level
            )
            yield (
                batch[chunk]
                .drop_columns("fragment")
                .take(rows)
                .append_column("start", pa.array(starts - offsets[rows]))
                .append_column("anchor", pa.array(anchors))
                .append_column(
                    "fragment",
                    to_binary_array(
                        data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
                    ),
                )
            )
