"""Removes byte substrings that also occur in an earlier document, using sharded suffix arrays.

A suffix array of the whole corpus would not fit on one machine, and sharding by document would miss
cross-shard matches, so suffixes are sharded by content (see ``anchors``):

1. Deduplicate identical texts, keeping the earliest document.
2. Skip fragments whose anchor occurs in no other text. They cannot match, so are not shuffled.
3. Deduplicate the remaining fragments, recording the earliest document that contains each one.
4. Build one suffix array per anchor. Identical windows are adjacent in it, which gives the
   earliest document containing each window. Hot anchors are first split into several suffix
   arrays using longer anchors.
5. Remove from each document the windows that first occur in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.anchors import (
    subdivide_fragments,
    find_shared_anchors,
    extract_tagged_fragments,
    windows_per_fragment,
)
from wardflow.llm.batches import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    coalesce_batches,
    to_ragged_bytes,
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    map_text_chunks,
    concat_ranges,
    find_runs,
    slices,
    rebatch_by_key,
    without,
)
from wardflow.llm.corpus import DOC_KEY_COLUMNS, Corpus
from wardflow.llm.suffix_array import build_suffix_arrays
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import ScratchSpace, store

_FRAGMENT_BATCH_SIZE = 100_000
_SORT_BATCH_BYTES = 1 << 18
_FRAGMENT_KEYS = ["anchor", "fragment_hash"]
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 50,
    max_shard_fragments: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged spans, as UTF-8 byte offsets) and
    ``kept_bytes``, which is binary because a span can end mid-character. Matches are computed on
    the original input, and repeats within a document are kept. Null text is treated as empty and
    yields empty ``kept_bytes``. Documents with the same id are never deduplicated against each
    other. See ``wardflow.llm`` for duplicate rows, null ids and column name conflicts.

    An anchor with more than ``max_shard_fragments`` distinct fragments is split into several suffix
    arrays. This bounds their size without affecting the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    corpus = Corpus(docs, id_col, text_col)
    with ScratchSpace(docs.sparkSession, "suffix-dedup") as scratch:
        eligible_docs = corpus.keyed().filter(F.octet_length("text") >= length)
        texts = eligible_docs.groupBy("text_hash", "text").agg(
            F.min("doc_no").alias("doc_no")
        )
        texts = scratch.store(
            texts.withColumn("n_bytes", F.octet_length("text")), "content"
        )
        originals = scratch.store(texts.select(*DOC_KEY_COLUMNS), "originals")
        n_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
        tags = scratch.store(find_shared_anchors(texts, length, n_bytes), "candidates")
        occurrences = scratch.store(
            extract_tagged_fragments(texts.join(tags, "text_hash"), length), "content"
        )
        fragments = occurrences.groupBy("anchor", "fragment").agg(
            F.min("doc_no").alias("first")
        )
        fragments = scratch.store(fragments, "candidates")
        earliest = _find_earliest_docs(fragments, length, max_shard_fragments, scratch)
        duplicates = _find_duplicate_spans(
            occurrences, scratch.store(earliest, "candidates"), length
        )
        spans_by_doc = store(
            originals.join(duplicates, DOC_KEY_COLUMNS, "left"), "repeated-substrings"
        )

    def build_result(row: Column) -> Column:
        # An eligible text with no matching row is an exact duplicate of an earlier document.
        is_duplicate = row.isNull() & (F.octet_length(corpus.text) >= length)
        full_span = F.struct(
            F.lit(0).alias("start"), F.octet_length(corpus.text).alias("end")
        )
        spans = F.when(is_duplicate, F.array(full_span).cast(SPANS_TYPE)).otherwise(
            row["spans"]
        )
        return map_text_chunks(_remove_spans, _RESULT_SCHEMA, corpus.text, spans)

    return corpus.annotate_from(spans_by_doc, build_result)


def _find_earliest_docs(
    fragments: DataFrame,
    length: int,
    max_fragments: int,
    scratch: ScratchSpace,
    level: int = 0,
) -> DataFrame:
    """Find the ``earliest`` document containing each window of every distinct fragment."""
    fragments = fragments.withColumn("fragment_hash", F.xxhash64("fragment"))
    if windows_per_fragment(length, level) == 1:
        return _find_earliest_with_suffix_arrays(fragments, length)
    counts = fragments.groupBy("anchor").count()
    hot_anchors = scratch.store(
        counts.filter(F.col("count") > max_fragments).select("anchor"),
        f"crowded {level}",
    )
    earliest = _find_earliest_with_suffix_arrays(
        lookup_join(fragments, hot_anchors, ["anchor"], "left_anti"), length
    )
    if hot_anchors.isEmpty():
        return earliest

    parents = lookup_join(fragments, hot_anchors, ["anchor"], "left_semi")
    parents = parents.select(
        F.struct(*_FRAGMENT_KEYS).alias("whole"), "first", "fragment"
    )
    parts = scratch.store(
        subdivide_fragments(parents, length, level + 1), f"parts {level}"
    )
    distinct_parts = parts.groupBy("anchor", "fragment").agg(
        F.min("first").alias("first")
    )
    distinct_parts = scratch.store(distinct_parts, f"below {level}")
    part_results = _find_earliest_docs(
        distinct_parts, length, max_fragments, scratch, level + 1
    )
    parts = parts.select(
        "whole", "start", "anchor", F.xxhash64("fragment").alias("fragment_hash")
    )
    ordered_results = F.sort_array(F.collect_list(F.struct("start", "earliest")))[
        "earliest"
    ]
    merged = (
        lookup_join(
            parts, scratch.store(part_results, f"below {level}"), _FRAGMENT_KEYS
        )
        .groupBy("whole")
        .agg(F.flatten(ordered_results).alias("earliest"))
    )
    return earliest.unionByName(merged.select("whole.*", "earliest"))


def _find_earliest_with_suffix_arrays(fragments: DataFrame, length: int) -> DataFrame:
    shards = fragments.repartition("anchor").sortWithinPartitions("anchor")
    schema = "anchor long, fragment_hash long, earliest array<long>"
    return shards.mapInArrow(partial(_sort_shards, length), schema)


def _find_duplicate_spans(
    occurrences: DataFrame, earliest: DataFrame, length: int
) -> DataFrame:
    """Return each document's ``spans`` to remove, one per fragment since its windows overlap."""
    hashed = occurrences.select(
        *DOC_KEY_COLUMNS,
        "start",
        "anchor",
        F.xxhash64("fragment").alias("fragment_hash"),
    )
    duplicate_offsets = F.transform(
        "earliest", lambda first_doc, i: F.when(first_doc < F.col("doc_no"), i)
    )
    span = F.struct(
        (F.col("start") + F.array_min("repeated")).alias("start"),
        (F.col("start") + F.array_max("repeated") + length).alias("end"),
    )
    return (
        lookup_join(hashed, earliest, _FRAGMENT_KEYS)
        .filter(F.array_min("earliest") < F.col("doc_no"))
        .select(*DOC_KEY_COLUMNS, "start", duplicate_offsets.alias("repeated"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list(span).alias("spans"))
    )


def _sort_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort similarly sized shards together, since sorting is vectorized across shards."""
    for batch in coalesce_batches(
        _FRAGMENT_BATCH_SIZE, rebatch_by_key(batches, "anchor")
    ):
        starts, counts = find_runs(batch["anchor"].to_numpy())
        offsets = to_ragged_bytes(batch["fragment"])[1]
        sizes = offsets[starts + counts] - offsets[starts]
        size_order = np.argsort(sizes)
        for chunk in slices(sizes[size_order], _SORT_BATCH_BYTES):
            shards = size_order[chunk]
            rows = batch.take(concat_ranges(starts[shards], counts[shards]))
            earliest = _earliest_by_window(
                rows, sizes_to_offsets(counts[shards]), length
            )
            yield rows.select(_FRAGMENT_KEYS).append_column("earliest", earliest)


def _earliest_by_window(
    rows: pa.RecordBatch, shard_offsets: np.ndarray, length: int
) -> pa.Array:
    data, offsets = to_ragged_bytes(rows["fragment"])
    n_windows = np.diff(offsets) - length + 1
    window_by_offset = np.full(len(data), -1)
    window_by_offset[concat_ranges(offsets[:-1], n_windows)] = np.arange(
        n_windows.sum()
    )

    suffixes = build_suffix_arrays(data, offsets[shard_offsets])
    suffixes = suffixes[window_by_offset[suffixes] >= 0]
    windows = window_by_offset[suffixes]
    prefixes = np.lib.stride_tricks.sliding_window_view(data, length)[suffixes]
    starts, sizes = find_runs(prefixes.view(f"S{length}").ravel())

    earliest = np.repeat(rows["first"].to_numpy(), n_windows)
    earliest[windows] = np.repeat(np.minimum.reduceat(earliest[windows], starts), sizes)
    return to_list_array(earliest, sizes_to_offsets(n_windows))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    bounds = list(
        zip(*(field.to_numpy().tolist() for field in spans.flatten().flatten()))
    )
    offsets = sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    removed_spans = [
        merge_spans(bounds[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    deduped = list(map(without, contents, removed_spans))
    n_bytes, n_kept = (
        np.fromiter(map(len, values), np.int64) for values in (contents, deduped)
    )
    return {
        "n_bytes": n_bytes,
        "n_removed": n_bytes - n_kept,
        "removed_spans": pa.array(removed_spans, ARROW_SPANS_TYPE),
        "kept_bytes": pa.array(deduped, pa.binary()),
    }
