"""K-means clustering of vectors into cells: flat for topic browsing, hierarchical for routing approximate searches.

Every fit uses all rows, with no sampling at any scale. Results depend only on the rows, not on their partitioning.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import batch_udf, from_rows, to_matrix
from clausemill.operators.blocks import Blocks
from clausemill.operators.neighbours import TopK
from clausemill.operators.splits import SEED
from clausemill.runtime import broadcast_if_small, collect_bounded, materialize
from clausemill.sources.store import StoredTable

MAX_CELLS = 1_024
FAN_OUT = 256
SLICE_ROWS = 8 * MAX_CELLS
ROOT = ""
_LOCAL_PASSES = 10
_VECTORS_PER_PRODUCT = 1_024

ScopedJoin = Callable[[TopK, DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Cells:
    """A flat k-means model. Vectors are assigned to the nearest of ``centres``; ``means`` holds each cell's mean."""

    centres: np.ndarray
    means: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        k: int,
        max_passes: int = 50,
        tolerance: float = 1e-4,
        seed: int = SEED,
    ) -> "Cells":
        """Run Lloyd's k-means on the ``vector`` column, initialised by ``_fit_centroids``. Empty cells are dropped."""
        if not 0 < k <= MAX_CELLS:
            raise ValueError(
                f"The number of cells must be between 1 and {MAX_CELLS:,}. For more, build a CellTree."
            )
        n_rows = vectors.count()
        distinct_df = vectors.groupBy("vector").agg(F.count("*").alias("weight"))
        columns = {
            "scope": F.lit(ROOT),
            "members": F.lit(n_rows),
            "wanted": F.lit(k),
            "item_id": F.xxhash64("vector"),
        }
        initial = collect_bounded(
            _fit_centroids(distinct_df.withColumns(columns), n_rows, k, seed),
            k,
            "centres",
        )
        centroids = means = (
            to_matrix(initial.sort_by("item_id")["vector"])
            if len(initial)
            else np.empty((0, 0))
        )
        if len(centroids):
            with Blocks(
                vectors.select("vector"), _to_vector_matrix, _VECTORS_PER_PRODUCT
            ) as blocks:
                for _ in range(max_passes):
                    sums, sizes, cost = blocks.total(_sum_members, means)
                    non_empty = sizes > 0
                    centroids, means = (
                        means[non_empty],
                        sums[non_empty] / sizes[non_empty, None],
                    )
                    if sizes[non_empty] @ ((means - centroids) ** 2).sum(
                        axis=1
                    ) <= tolerance * max(cost, 1e-9):
                        break
        return cls(centroids, means)

    def place(self, vector: Column | str) -> Column:
        """Return ``struct<cell, distance>``: the vector's assigned cell and its squared distance to the cell's mean."""
        centroids, means = self.centres, self.means

        def assign_cells(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            cells = (
                _shifted_squared_distances(matrix, centroids)
                .argmin(axis=1)
                .astype(np.int32)
            )
            return pa.StructArray.from_arrays(
                [cells, ((matrix - means[cells]) ** 2).sum(axis=1)],
                ["cell", "distance"],
            )

        return batch_udf(
            assign_cells, "struct<cell: int, distance: double>", _VECTORS_PER_PRODUCT
        )(vector)

    def save(self, table: StoredTable) -> None:
        columns = {
            "cell": np.arange(len(self.centres), dtype=np.int32),
            "centre": from_rows(self.centres, np.float64),
            "mean": from_rows(self.means, np.float64),
        }
        table.replace(table.spark.createDataFrame(pa.table(columns)).coalesce(1))


@dataclass(frozen=True)
class CellTree:
    """A hierarchical k-means tree, held in DataFrames so that cell count and size can scale beyond one machine.

    ``cells`` has each cell's ``level``, id (``item_id``), parent (``scope``), centroid (``vector``) and the
    ``source`` that all its members share, if any. ``items`` has each item's leaf cell as its ``scope``.
    """

    cells: DataFrame
    items: DataFrame
    depth: int

    @classmethod
    def build(
        cls, items: DataFrame, leaf_rows: int, fan_out: int = FAN_OUT, seed: int = SEED
    ) -> "CellTree":
        """Cluster ``(item_id, vector, source)`` with k-means, level by level, into leaves of about ``leaf_rows`` rows.

        The depth is the minimum at which a typical cell has at most ``fan_out`` children.
        """
        if leaf_rows < 1 or not 2 <= fan_out <= MAX_CELLS:
            raise ValueError(
                f"A leaf needs a row, and a cell between 2 and {MAX_CELLS:,} children."
            )
        items = materialize(items.withColumn("scope", F.lit(ROOT)))
        scope_counts = _count_by_scope(items)
        max_scope_rows = items.count()
        depth = max(math.ceil(math.log(max(max_scope_rows / leaf_rows, 1), fan_out)), 1)
        all_cells = None
        for level in range(depth):
            k = F.least(
                F.ceil(F.pow(F.col("members") / leaf_rows, 1 / (depth - level))),
                F.lit(MAX_CELLS),
            )
            split_params = broadcast_if_small(
                scope_counts.select("scope", "members", k.alias("wanted"))
            )
            max_scope_rows, max_k = split_params.agg(
                F.max("members"), F.max("wanted")
            ).first()
            points = items.join(split_params, "scope").withColumn("weight", F.lit(1))
            centroids = materialize(
                _fit_centroids(points, max_scope_rows or 0, max_k or 1, seed)
            )
            items = materialize(_assign_to_nearest_centroid(points, centroids, items))
            scope_counts = _count_by_scope(items)
            level_cells = centroids.join(
                scope_counts.selectExpr("scope AS item_id", "source"), "item_id"
            )
            level_cells = level_cells.select(
                F.lit(level).alias("level"), "item_id", "scope", "vector", "source"
            )
            all_cells = (
                level_cells if all_cells is None else all_cells.union(level_cells)
            )
        return cls(materialize(all_cells), items, depth)

    def route(
        self, queries: DataFrame, probes: int, join_fn: ScopedJoin = TopK.join_to_few
    ) -> DataFrame:
        """Add a ``scopes`` column with each query's ``probes`` nearest leaves.

        A pruned branch cannot be recovered at a lower level, so the beam width is doubled above the leaves. Cells
        that contain only the query's own ``source`` are skipped, so each leaf yields at least one candidate.
        """
        routed = materialize(queries.withColumn("scopes", F.array(F.lit(ROOT))))
        for level in range(self.depth):
            beam_width = probes if level == self.depth - 1 else 2 * probes
            nearest = join_fn(
                TopK(beam_width),
                routed,
                self.cells.where(F.col("level") == level).drop("level"),
            )
            scopes = nearest.groupBy("query_id").agg(
                F.collect_list("item_id").alias("scopes")
            )
            routed = materialize(routed.drop("scopes").join(scopes, "query_id"))
        return routed


def unique_source() -> Column:
    """Aggregate a group to its ``source`` if it has only one, and to null otherwise."""
    return F.expr("if(min(source) = max(source), min(source), NULL) AS source")


def _count_by_scope(items: DataFrame) -> DataFrame:
    return items.groupBy("scope").agg(unique_source(), F.count("*").alias("members"))


def _slice_id(rows: Column) -> Column:
    return F.pmod(F.xxhash64("item_id"), F.ceil(rows / SLICE_ROWS))


def _fit_centroids(
    points: DataFrame, max_scope_rows: int, max_k: int, seed: int
) -> DataFrame:
    """Fit up to ``wanted`` centroids per ``scope`` using divide-and-conquer clustering (Guha et al., 2003).

    Each scope is hash-partitioned into slices that fit in one task. Each slice is clustered in full, and its
    centroids, weighted by cluster size, become the points of the next iteration, until one slice remains.
    """

    def cluster_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("item_id")
        scope, slice_id, k = (
            table[name][0].as_py() for name in ("scope", "slice", "wanted")
        )
        centroids, weights = _k_means(
            to_matrix(table["vector"]), table["weight"].to_numpy(), k, seed
        )
        columns = {
            name: table[name][: len(centroids)].cast(pa.int64())
            for name in ("members", "wanted")
        }
        columns["item_id"] = [
            f"{scope}/{slice_id * k + child}" for child in range(len(centroids))
        ]
        columns |= {
            "scope": [scope] * len(centroids),
            "vector": from_rows(centroids, np.float32),
            "weight": weights,
        }
        return pa.table(columns)

    schema = "members bigint, wanted bigint, item_id string, scope string, vector array<float>, weight double"
    rows = F.col("members")
    while True:
        slices = points.withColumn("slice", _slice_id(rows)).groupBy("scope", "slice")
        points = slices.applyInArrow(cluster_slice, schema)
        if max_scope_rows <= SLICE_ROWS:
            return points
        rows = F.ceil(rows / SLICE_ROWS) * F.col("wanted")
        max_scope_rows = math.ceil(max_scope_rows / SLICE_ROWS) * max_k


def _assign_to_nearest_centroid(
    points: DataFrame, centroids: DataFrame, template_df: DataFrame
) -> DataFrame:
    """Set each point's ``scope`` to its nearest child centroid, returning the columns of ``template_df``."""
    columns = template_df.columns

    def assign_slice(items: pa.Table, children: pa.Table) -> pa.Table:
        if not len(items):
            return pa.table({})
        children = children.sort_by("item_id")
        nearest = _shifted_squared_distances(
            to_matrix(items["vector"]), to_matrix(children["vector"])
        ).argmin(axis=1)
        return (
            items.drop_columns("scope")
            .append_column("scope", children["item_id"].take(nearest))
            .select(columns)
        )

    slice_ids = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("members") / SLICE_ROWS) - 1)
    )
    point_groups = points.select(
        *columns, _slice_id(F.col("members")).alias("slice")
    ).groupBy("scope", "slice")
    centroid_groups = centroids.select(
        "item_id", "scope", "vector", slice_ids.alias("slice")
    ).groupBy("scope", "slice")
    return point_groups.cogroup(centroid_groups).applyInArrow(
        assign_slice, template_df.schema.toNullable()
    )


def _k_means(
    vectors: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted k-means++ and Lloyd's algorithm in one task. Return up to ``k`` centroids and cluster weights."""
    rng = np.random.default_rng(seed)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    chosen = []
    sq_dist = np.inf
    sampling_weights = weights
    while len(chosen) < k and sampling_weights.any():
        chosen.append(
            rng.choice(len(vectors), p=sampling_weights / sampling_weights.sum())
        )
        sq_dist = np.minimum(
            sq_dist,
            np.maximum(
                sq_norms + sq_norms[chosen[-1]] - 2 * (vectors @ vectors[chosen[-1]]), 0
            ),
        )
        sampling_weights = weights * sq_dist
    centroids = vectors[chosen]
    for _ in range(_LOCAL_PASSES):
        cells, labels = np.unique(
            _shifted_squared_distances(vectors, centroids).argmin(axis=1),
            return_inverse=True,
        )
        member_weights = (np.arange(len(cells))[:, None] == labels) * weights.astype(
            np.float64
        )
        centroids, previous = (
            member_weights @ vectors / member_weights.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, previous):
            break
    return centroids, member_weights.sum(axis=1)


def _to_vector_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return to_matrix(batch["vector"], np.float32)


def _shifted_squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each vector's squared norm, which preserves the ranking of the centroids."""
    return np.einsum("ij,ij->i", centres, centres) - 2 * (vectors @ centres.T)


def _sum_members(
    centres: np.ndarray, blocks: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, float]:
    sums = np.zeros_like(centres)
    sizes = np.zeros(len(centres))
    cost = 0.0
    for block in blocks:
        vectors = block.astype(np.float64)
        shifted_distances = _shifted_squared_distances(vectors, centres)
        cells, labels, counts = np.unique(
            shifted_distances.argmin(axis=1), return_inverse=True, return_counts=True
        )
        sums[cells] += (np.arange(len(cells))[:, None] == labels) @ vectors
        sizes[cells] += counts
        cost += shifted_distances.min(axis=1).sum() + np.vdot(vectors, vectors)
    return sums, sizes, cost
