"""Partition a vector space into numbered regions so that sorting by region co-locates nearby vectors.

Regions are the leaves of a binary tree that splits a sample at the median of its first principal
component. They only affect data locality, never which vectors are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.vector_blocks import to_matrix

# Sample size limits: number of vectors and total number of vector components.
MAX_SAMPLE_ROWS = 16_384
MAX_SAMPLE_COMPONENTS = 1 << 22
_MIN_ROWS_PER_REGION = 16


def assign_region(
    nodes: DataFrame, n_nodes: int, dim: int, target_regions: int
) -> Column:
    """Return the region ID of each node's ``vector``. The hash column ``lot`` is used for sampling."""
    sample_size = max(1, min(n_nodes, MAX_SAMPLE_ROWS, MAX_SAMPLE_COMPONENTS // dim))
    depth = int(
        math.log2(max(1, min(target_regions, sample_size // _MIN_ROWS_PER_REGION)))
    )
    if not depth:
        return F.lit(0)
    sample = (
        nodes.filter(F.col("lot") % (n_nodes // sample_size) == 0)
        .sort("lot")
        .limit(sample_size)
    )
    planes = _fit_split_planes(
        _normalize_vectors(sample.select("vector").toArrow()["vector"], dim), depth
    )

    @F.arrow_udf("long")
    def region(vectors: pa.Array) -> pa.Array:
        points = _normalize_vectors(vectors, dim)
        tree_nodes = np.ones(len(points), np.int64)
        for _ in range(depth):
            tree_nodes = _descend_tree(planes, points, tree_nodes)
        return pa.array(tree_nodes)

    return region("vector")


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize vectors, since a vector's inner-product neighbours depend only on its direction."""
    points = to_matrix(vectors, dim)
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def _fit_split_planes(points: np.ndarray, depth: int) -> np.ndarray:
    """Fit a splitting hyperplane for each internal tree node using power iteration.

    Row ``i`` holds the normal and offset of the plane that splits node ``i`` into ``2i, 2i + 1``.
    """
    planes = np.zeros((1 << depth, points.shape[1] + 1), np.float32)
    tree_nodes = np.ones(len(points), np.int64)
    rng = np.random.default_rng(0)
    for _ in range(depth):
        for tree_node in np.unique(tree_nodes):
            node_points = points[tree_nodes == tree_node]
            centred = node_points - node_points.mean(axis=0)
            normal = rng.normal(size=node_points.shape[1])
            for _ in range(8):
                normal = centred @ normal @ centred
                normal /= np.linalg.norm(normal) or 1
            planes[tree_node] = *normal, np.median(node_points @ normal)
        tree_nodes = _descend_tree(planes, points, tree_nodes)
    return planes


def _descend_tree(
    planes: np.ndarray, points: np.ndarray, tree_nodes: np.ndarray
) -> np.ndarray:
    return 2 * tree_nodes + (
        np.einsum("ij,ij->i", points, planes[tree_nodes, :-1]) > planes[tree_nodes, -1]
    )
