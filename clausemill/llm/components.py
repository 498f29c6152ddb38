"""Distributed connected components for edge lists that may not fit in one machine's memory."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.llm.relational import salted_join, stage_narrow
from clausemill.runtime import stage

EDGES_PER_TASK = 1 << 18


def connected_components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest reachable node), given two columns of non-null ids.

    Nodes with only self-loops are excluded. Each iteration alternates the two steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014), so long chains take logarithmically many iterations.
    Each task also contracts its ``edges_per_task`` edges to stars before the shuffle, which leaves a high-degree
    node one edge per task and saves iterations. Every iteration is staged, so losing an executor only requires
    recomputing part of one iteration.
    """
    src, dst = (F.col(name).cast("long") for name in edge_list.columns)
    edges = edge_list.where(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = stage_narrow(edges, "links")
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    while True:
        stars = edges.coalesce(num_partitions).mapInArrow(
            _to_star_edges, "high long, low long"
        )
        if num_partitions > 1:
            stars = stars.repartition(num_partitions, "high").mapInArrow(
                _to_star_edges, "high long, low long"
            )
        edges = stage(stars, "links")
        parents = (
            edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(
                F.min("low").alias("component"),
                F.max("low").alias("rival"),
                F.count("*").alias("count"),
            )
        )
        parents = stage_narrow(parents, "components")
        if parents.where(F.col("component") != F.col("rival")).isEmpty():
            return parents.select("node", "component")
        low_parents = parents.withColumnRenamed("node", "low")
        edges = salted_join(
            edges,
            low_parents.select("low", "component"),
            "low",
            "high",
            counts=low_parents,
        )
        edges = edges.select("high", F.col("component").alias("low"))


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find in place over pairs of indices. ``roots`` maps each index to the smallest index in its set."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node to the smallest node reachable within the partition. Memory scales with nodes, not edges."""
    stars = np.empty((2, 0), np.int64)
    buffer = []
    num_buffered = 0
    for batch in batches:
        buffer.append(np.array([column.to_numpy() for column in batch.columns]))
        num_buffered += batch.num_rows
        if num_buffered >= max(EDGES_PER_TASK, stars.shape[1]):
            stars = _contract_edges(np.hstack([stars, *buffer]))
            buffer = []
            num_buffered = 0
    yield pa.record_batch(
        list(_contract_edges(np.hstack([stars, *buffer]))), names=["high", "low"]
    )


def _contract_edges(edges: np.ndarray) -> np.ndarray:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *node_indices.reshape(edges.shape))
    is_leaf = nodes != nodes[roots]
    return np.array([nodes[is_leaf], nodes[roots[is_leaf]]])
