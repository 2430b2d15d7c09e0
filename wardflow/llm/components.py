"""Computes the connected components of an edge list by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import coalesce_batches, splitmix64
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import ScratchSpace, store

LINKS_AT_ONCE = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``links(a, b)`` to a representative node, its ``component``.

    In each pass, every task runs union-find on its local edges and picks a pseudorandom root for
    each local component. Each node is assigned to one of its roots, and edges from that root to its
    other roots form a much smaller graph for the next pass. A node's edges may be split across
    tasks, so no component or high-degree node has to fit in a single task. Self-loops are ignored.
    """
    with ScratchSpace(links.sparkSession, "components") as scratch:
        links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter(
            "a <> b"
        )
        level_dfs: list[DataFrame] = []
        while not level_dfs or not links.isEmpty():
            level_dfs.append(
                scratch.store(
                    _contract_edges(links, len(level_dfs)), f"level {len(level_dfs)}"
                )
            )
            links = level_dfs[-1].select(
                F.col("component").alias("a"), F.explode("others").alias("b")
            )
        labels_df = level_dfs.pop().drop("others")
        for level_df in reversed(level_dfs):
            roots_df = labels_df.toDF("component", "root")
            joined_df = lookup_join(
                level_df.drop("others"), roots_df, ["component"], "left"
            )
            labels_df = joined_df.select(
                "node", F.coalesce("root", "component").alias("component")
            )
            if level_df is not level_dfs[0]:
                labels_df = scratch.store(labels_df, "labels")
        return store(labels_df, "components")


def _contract_edges(links: DataFrame, pass_no: int) -> DataFrame:
    bidirectional_edges = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    # Sort the input so that local components are deterministic across task retries.
    return (
        links.select(F.inline(bidirectional_edges))
        .hint("rebalance", "a")
        .sortWithinPartitions("a", "b")
        .mapInArrow(partial(_find_local_roots, pass_no), "node long, root long")
        .groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
        .select("node", F.array_min("roots").alias("component"), "roots")
        .select(
            "node",
            "component",
            F.array_remove("roots", F.col("component")).alias("others"),
        )
    )


def _find_local_roots(
    pass_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(LINKS_AT_ONCE, batches):
        nodes, endpoints = np.unique(
            [batch["a"].to_numpy(), batch["b"].to_numpy()], return_inverse=True
        )
        hash_order = np.argsort(splitmix64(splitmix64(nodes) + pass_no))
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parents = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[parents]})
