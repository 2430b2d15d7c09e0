"""Exact k-means on integer vectors stored as dictionary-encoded subvectors.

Vectors are materialized once, in pages. Within a page, each block of dimensions has a dictionary of
distinct subvectors, and a vector is losslessly encoded as one code per block. Each iteration
computes every subvector-to-centroid distance once, then sums these over each vector's codes.
Dictionaries are local to a page, so they do not grow with the table and vectors are never shuffled.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import coalesce_batches, to_list_array, sizes_to_offsets
from wardflow.llm.corpus import named
from wardflow.operators.frames import create_local_df
from wardflow.sources.storage import store

MAX_CENTROID_COMPONENTS = 1 << 20
# This bound keeps the sum of squared distances within 38 digits for any table.
MAX_COMPONENT = 1 << 40
PAGE_VALUES = 1 << 20
CENTROIDS_SCHEMA = "cluster int, centroid array<long>, n_vectors long, inertia long"
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class ClusteringResult:
    """K-means output. ``assignments`` maps each ``vec_id`` to its ``cluster`` and squared ``distance``.

    ``centroids`` is a small DataFrame with ``CENTROIDS_SCHEMA``. Inertia is the sum of squared
    distances: per cluster in ``centroids``, and overall in ``inertia``. Distances and inertias that
    overflow 64 bits are null.
    """

    assignments: DataFrame
    centroids: DataFrame
    inertia: int | None


def cluster_vectors(
    df: DataFrame,
    k: int,
    width: int,
    rounds: int = 10,
    scale: float = 1024,
    seed: int = 0,
    block_dims: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ClusteringResult:
    """Cluster the vectors that have ``width`` finite components, quantized as ``floor(scale * x)``.

    Centroids are initialized to the ``k`` vectors with the lowest SHA-256 of ``seed:id``, or to all
    vectors if there are fewer. Each iteration assigns vectors to their nearest centroid, breaking
    ties by lowest index, and updates each non-empty cluster's centroid to the floor of its mean.
    Integer arithmetic makes the result independent of partitioning, retries and ``block_dims``.

    Null vectors and vectors with a null component are dropped. During initialization, null ids sort
    last and duplicate ids are ordered by vector. Duplicate rows are counted and returned once per
    occurrence. Other columns are ignored, and empty input produces empty output. A scaled component
    whose magnitude exceeds ``MAX_COMPONENT`` raises an error.
    """
    if min(k, width, block_dims) < 1 or k * width > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"centroids must have 1 to {MAX_CENTROID_COMPONENTS} components in all"
        )
    vectors_df = (
        df.select(named(id_col).cast("long"), named(vector_col).cast("array<double>"))
        .toDF("id", "vector")
        .filter(F.size("vector") == width)
        .filter(F.forall("vector", lambda x: F.abs(x) < float("inf")))
    )
    sample_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sampled_vectors = [
        row["vector"]
        for row in vectors_df.sort(sample_key.asc_nulls_last(), "vector").take(k)
    ]
    centroids = _quantize(np.reshape(sampled_vectors, (-1, width)), scale, block_dims)

    page_rows = min(1 << 16, max(1, PAGE_VALUES // max(width, k)))
    encode = partial(_encode_pages, width, scale, block_dims, page_rows)
    pages_df = store(
        vectors_df.mapInArrow(encode, "ids array<long>, page binary"), "subvector-pages"
    )
    sums, counts, inertias = _totals(pages_df, centroids)
    for _ in range(rounds):
        means = (sums // np.maximum(counts, 1)[:, None]).astype(np.int64)
        new_centroids = np.where(counts[:, None] > 0, means, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
        sums, counts, inertias = _totals(pages_df, centroids)

    centroid_rows = (
        dict(
            cluster=i,
            centroid=centroid[:width],
            n_vectors=n,
            inertia=_long_or_none(inertia),
        )
        for i, (centroid, n, inertia) in enumerate(
            zip(centroids.tolist(), counts, inertias)
        )
    )
    return ClusteringResult(
        pages_df.mapInArrow(
            partial(_assign_clusters, centroids),
            "vec_id long, cluster int, distance long",
        ),
        create_local_df(df.sparkSession, centroid_rows, CENTROIDS_SCHEMA),
        _long_or_none(sum(inertias)),
    )


@dataclass(frozen=True)
class VectorPage:
    """Dictionary-encoded vectors. Block ``b`` of vector ``i`` is ``entries[offsets[b] + codes[b, i]]``."""

    entries: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, block_dims: int) -> VectorPage:
        vectors = vectors.astype(np.min_scalar_type(-np.abs(vectors).max() - 1))
        binary_type = pa.binary(block_dims * vectors.itemsize)
        entries, codes = [], []
        for block in np.hsplit(vectors, vectors.shape[1] // block_dims):
            buffers = [None, pa.py_buffer(block.tobytes())]
            encoded = pa.Array.from_buffers(
                binary_type, len(block), buffers
            ).dictionary_encode()
            codes.append(encoded.indices.to_numpy())
            entries.append(
                np.empty((len(encoded.dictionary), block_dims), vectors.dtype)
            )
            entries[-1][codes[-1]] = block
        offsets = sizes_to_offsets(list(map(len, entries)))
        return cls(np.concatenate(entries), offsets, np.array(codes, np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> VectorPage:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centroid and the squared distance to it."""
        max_diff = int(np.abs(self.entries).max()) + int(np.abs(centroids).max())
        fits_int64 = max_diff**2 * centroids.shape[1] * self.codes.shape[1] <= _MAX_LONG
        dtype = np.int64 if fits_int64 else object
        distances = np.zeros((self.codes.shape[1], len(centroids)), dtype)
        centroid_blocks = np.hsplit(centroids.astype(dtype), len(self.codes))
        for (entries, codes), centroid_block in zip(self._blocks(), centroid_blocks):
            dims = zip(entries.astype(dtype).T, centroid_block.T)
            distances += sum(
                (entry_dim[:, None] - centroid_dim) ** 2
                for entry_dim, centroid_dim in dims
            )[codes]
        return distances.argmin(axis=1), distances.min(axis=1)

    def sums(self, clusters: np.ndarray, k: int) -> np.ndarray:
        """Sum the vectors in each cluster using per-cluster subvector counts."""

        def sum_block(entries: np.ndarray, codes: np.ndarray) -> np.ndarray:
            counts = np.bincount(
                clusters * len(entries) + codes, minlength=k * len(entries)
            )
            return counts.reshape(k, -1) @ entries

        return np.hstack([sum_block(*block) for block in self._blocks()])

    def _blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            (self.entries[start:end] for start, end in pairwise(self.offsets)),
            self.codes,
        )


def _quantize(vectors: np.ndarray, scale: float, block_dims: int) -> np.ndarray:
    """Scale and floor vectors to integers, zero-padding the last block."""
    scaled = np.floor(vectors * scale)
    if np.abs(scaled).max(initial=0) > MAX_COMPONENT:
        raise ValueError(
            f"a component times {scale} exceeds {MAX_COMPONENT}: use a smaller scale"
        )
    return np.pad(
        scaled.astype(np.int64), ((0, 0), (0, -vectors.shape[1] % block_dims))
    )


def _encode_pages(
    width: int, scale: float, block_dims: int, page_rows: int, batches
) -> Iterator:
    for batch in coalesce_batches(page_rows // 2 + 1, batches):
        for start in range(0, batch.num_rows, page_rows):
            ids, vectors = batch.slice(start, page_rows).columns
            vectors = _quantize(
                vectors.flatten().to_numpy().reshape(-1, width), scale, block_dims
            )
            page = VectorPage.of(vectors, block_dims).to_bytes()
            yield pa.record_batch(
                {"ids": to_list_array(ids, [0, len(ids)]), "page": [page]}
            )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, VectorPage]]:
    for batch in batches:
        for ids, page in zip(batch["ids"], batch["page"]):
            yield ids.values, VectorPage.from_bytes(page.as_py())


def _totals(pages_df: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each cluster's vector sum, vector count and inertia as Python integers."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 2), object)
    partial_sums_df = pages_df.mapInArrow(
        partial(_compute_partial_sums, centroids), "slot long, total decimal(38, 0)"
    )
    for slot, total in partial_sums_df.groupBy("slot").agg(F.sum("total")).collect():
        totals.flat[slot] = int(total)
    return totals[:, :-2], totals[:, -2], totals[:, -1]


def _compute_partial_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    k = len(centroids)
    totals = np.zeros((k, centroids.shape[1] + 2), object)
    for _, page in _read(batches):
        clusters, distances = page.nearest(centroids)
        inertias = np.zeros(k, distances.dtype)
        np.add.at(inertias, clusters, distances)
        page_totals = [
            page.sums(clusters, k),
            np.bincount(clusters, minlength=k),
            inertias,
        ]
        totals += np.column_stack(page_totals).astype(object)
    slots = np.flatnonzero(totals)
    slot_totals = pa.array(totals.flat[slots].tolist(), pa.decimal128(38, 0))
    yield pa.record_batch({"slot": slots, "total": slot_totals})


def _assign_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, page in _read(batches):
        clusters, distances = page.nearest(centroids)
        is_overflow = distances > _MAX_LONG
        distances = pa.array(
            np.where(is_overflow, 0, distances).astype(np.int64), mask=is_overflow
        )
        clusters = clusters.astype(np.int32)
        yield pa.record_batch(
            {"vec_id": ids, "cluster": clusters, "distance": distances}
        )


def _long_or_none(value: int) -> int | None:
    return value if value <= _MAX_LONG else None
