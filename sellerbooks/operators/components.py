"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its local edges, and the remaining edges between
merged nodes are shuffled for the next iteration. Representatives are chosen by a hash that is reseeded each
time, so the number of iterations is logarithmic even for one long chain (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerbooks.operators.joins import Lookup
from sellerbooks.session import checkpoint

# Pickle this module's functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_IN_MEMORY = 1_000_000


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a batch of edges to the lowest-ranked node of its local component."""
    endpoints = pa.concat_arrays(
        [edges["node"], edges["neighbour"]]
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["node_rank"], edges["neighbour_rank"]]
    )
    rank_order = np.argsort(ranks, kind="stable")
    nodes = endpoints.dictionary.take(rank_order)
    sources, targets = np.argsort(rank_order)[endpoints.indices.to_numpy()].reshape(
        2, -1
    )

    roots = np.arange(len(nodes))
    while (roots[sources] != roots[targets]).any():
        low, high = np.sort([roots[sources], roots[targets]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_neighbour_only = np.bincount(sources, minlength=len(nodes)) == 0
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(roots),
            "only_a_neighbour": is_neighbour_only,
        }
    )


def _contract_graph(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Run one contraction, returning every local ``root`` of each node and the one selected as its ``parent``."""

    def find_components_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            pending = batch if pending is None else pa.concat_batches([pending, batch])
            while len(pending) >= edges_in_memory:
                yield _find_local_components(pending[:edges_in_memory])
                pending = pending[edges_in_memory:]
        if pending:
            yield _find_local_components(pending)

    # Every partition boundary leaves edges for another iteration, so use as few partitions as memory allows.
    n_partitions = 2 * edges.count() // edges_in_memory + 1
    roots = (
        edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, neighbour)"
        )
        .hint("rebalance", "node")
        .coalesce(n_partitions)
        .sortWithinPartitions("node", "neighbour")
        .selectExpr(
            "*",
            f"xxhash64(node, {seed}) AS node_rank",
            f"xxhash64(neighbour, {seed}) AS neighbour_rank",
        )
        .mapInArrow(
            find_components_in_chunks,
            "node string, root string, only_a_neighbour boolean",
        )
    )
    # Even a high-degree node has only one row per chunk of edges, which limits skew in this window.
    preferred_root = F.min(F.struct("only_a_neighbour", "root")).over(
        Window.partitionBy("node")
    )
    return checkpoint(
        roots.select("node", "root", preferred_root["root"].alias("parent"))
    )


def _relabel(df: DataFrame, parents: DataFrame) -> DataFrame:
    joined = Lookup(parents.withColumnRenamed("node", "component"), ["component"]).join(
        df
    )
    return joined.withColumn("component", F.coalesce("parent", "component")).drop(
        "parent"
    )


def with_component(
    df: DataFrame, edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Add a ``component`` label that two rows share if and only if ``edges`` connect their ``node`` strings.

    ``edges`` must have two string columns. Each task processes at most ``edges_in_memory`` edges at a time.
    """
    edges = edges.toDF("source", "target").filter("source != target")
    parent_mappings = []
    while True:
        contracted = _contract_graph(
            checkpoint(edges.distinct()), len(parent_mappings), edges_in_memory
        )
        parent_mappings.append(contracted.select("node", "parent").distinct())
        edges = contracted.filter("root != parent").selectExpr(
            "least(root, parent) AS source", "greatest(root, parent) AS target"
        )
        if edges.isEmpty():
            break

    root_mapping = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        relabelled = _relabel(
            parents.withColumnRenamed("parent", "component"), root_mapping
        )
        root_mapping = checkpoint(relabelled.withColumnRenamed("component", "parent"))
    return _relabel(df.withColumn("component", F.col("node")), root_mapping)
