"""Array utilities for processing Arrow batches in Spark tasks.

A ragged array is a pair of flat values and offsets: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Peak worker memory can reach 100x this size while processing a chunk.
CHUNK_BYTES = 512 << 10
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def map_text_chunks(
    func: Callable[..., dict], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Build a struct column from ``func(texts, *extra_cols)``, which returns one array per field.

    Each call receives about ``CHUNK_BYTES`` of whole texts, regardless of Spark's batch size.
    """

    @F.arrow_udf(schema)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in text_chunks(columns[0]):
                result = func(*(column[chunk] for column in columns))
                yield pa.StructArray.from_arrays(list(result.values()), list(result))
        release_memory()

    return apply_in_chunks(
        F.struct(
            *(column.alias(f"_{i}") for i, column in enumerate((text, *extra_cols)))
        )
    )


def release_memory() -> None:
    """Release unused memory to the OS. Spark's idle workers stay alive and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def coalesce_batches(
    min_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches to at least ``min_rows`` rows. The last may be smaller, but not empty."""
    buffered, n_buffered_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.concat_batches(buffered)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that rows with the same key are always in the same batch."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        if batch.num_rows:
            last_run_start = int(
                run_starts(*(batch[key].to_numpy() for key in keys))[-1]
            )
            remainder = [batch.slice(last_run_start)]
            if last_run_start:
                yield batch.slice(0, last_run_start)
    yield from remainder


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    shifts = np.repeat(starts - sizes.cumsum() + sizes, sizes)
    return shifts + np.arange(len(shifts))


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = run_starts(*columns)
    return starts, np.append(starts[1:], len(columns[0]))[: len(starts)] - starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def without(text, spans: list[tuple[int, int]]):
    """Remove ``spans`` from a string or bytes value. The spans must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return text[:0].join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: a ragged array of indices into ``distinct``, one row per text."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> EncodedWords:
        """Apply ``translation_table``, which may only change ASCII bytes, and split on whitespace."""
        data, offsets = to_ragged_bytes(texts)
        translated = to_binary_array(
            data.tobytes().translate(translation_table), offsets
        ).view(pa.string())
        tokens = pc.ascii_split_whitespace(translated)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(
            encoded.indices.to_numpy().astype(np.int64), offsets, encoded.dictionary
        )
