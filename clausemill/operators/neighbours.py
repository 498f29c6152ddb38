"""Exact top-k nearest neighbour join used by all search operators.

The query-item cross join is never materialized as rows. Tasks compute distances by matrix multiplication
and emit only the top k items per query and batch, which Spark then merges. A small query set is broadcast,
so the items are scanned without a shuffle. For a large query set, both sides are partitioned into tiles,
so that every task processes a bounded block of each.

Input columns:

- queries: ``query_id`` and ``vector``. With ``scopes``, a query matches only the items whose ``scope`` it
  lists, or all items if the list is null. With ``source``, items from the same source are excluded.
- items: ``item_id`` and ``vector``, plus ``scope`` or ``source`` when those filters apply.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clausemill.functions.batches import to_matrix
from clausemill.operators.metrics import COMPARISON_DECIMALS
from clausemill.operators.skew import top_n_per_group
from clausemill.runtime import (
    MAX_LOOKUP_ROWS,
    broadcast_if_small,
    collect_if_small,
    materialize,
)

MAX_BROADCAST_QUERIES = 20_000
MAX_BROADCAST_ELEMENTS = 25 << 20
TILE_ROWS = 8_192
_QUERIES_PER_MATMUL = 256


def squared_distances(queries: pa.ChunkedArray, items: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between query and item vectors."""
    left, right = to_matrix(queries), to_matrix(items)
    distances = (-2 * left) @ right.T
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(distances, 0, out=distances)


@dataclass(frozen=True)
class TopK:
    """Find the ``k`` lowest-cost items per query, with at most one per source if ``one_per_source`` is set.

    Costs are compared after rounding to 9 decimals, and ties are broken by the lowest ``item_id``. With
    ``round_costs``, the returned costs are rounded too, so they are non-decreasing by rank.
    """

    k: int
    one_per_source: bool = False
    round_costs: bool = False
    max_broadcast: int = MAX_BROADCAST_QUERIES
    tile_rows: int = TILE_ROWS

    def __post_init__(self):
        if self.k < 1:
            raise ValueError("The number of hits must be at least 1.")

    def join(
        self, queries: DataFrame, items: DataFrame, details: DataFrame | None = None
    ) -> DataFrame:
        """Return ``(query_id, rank, item_id, cost)``, joining ``details`` to the top-k hits only."""
        query_table = collect_if_small(queries, self.max_broadcast)
        if query_table is None:
            hits = self.join_in_tiles(materialize(queries), items)
        else:
            hits = self._merge(
                self._scan(query_table, items, _candidate_schema(queries, items))
            )
        if details is None:
            return hits
        can_broadcast = (
            query_table is not None and query_table.num_rows * self.k <= MAX_LOOKUP_ROWS
        )
        return details.join(F.broadcast(hits) if can_broadcast else hits, "item_id")

    def join_in_tiles(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Run a tiled top-k join that scales to any number of queries. Both inputs are read several times."""
        if "scopes" in queries.columns:
            unscoped = queries.where("scopes IS NULL").drop("scopes")
            return self.join_in_scopes(queries, items).union(
                self.join_in_tiles(unscoped, items)
            )
        global_scope = F.lit(0)
        return self._merge(
            self._tile(
                queries.withColumn("scope", global_scope),
                items.withColumn("scope", global_scope),
            )
        )

    def join_in_scopes(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Run the tiled join for queries that all have non-null ``scopes``."""
        return self._merge(
            self._tile(
                queries.withColumn("scope", F.explode("scopes")).drop("scopes"), items
            )
        )

    def join_to_few(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Run the scoped join against an item set that is usually small, such as cell centroids.

        Items with at most ``MAX_BROADCAST_ELEMENTS`` vector elements in total are broadcast, which avoids
        shuffling the queries once per scope. Larger item sets fall back to ``join_in_scopes``.
        """
        if (
            items.agg(F.sum(F.size("vector"))).first()[0] or 0
        ) > MAX_BROADCAST_ELEMENTS:
            return self.join_in_scopes(queries, items)
        item_table = items.toArrow().combine_chunks()
        broadcast_items = items.sparkSession.sparkContext.broadcast(
            (
                item_table,
                _group_rows_by_value(item_table["scope"], np.arange(len(item_table))),
            )
        )

        def scan_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            all_items, rows_by_scope = broadcast_items.value
            for batch in batches:
                table = pa.Table.from_batches([batch])
                for scope, rows in _group_rows_by_scope(table)[1].items():
                    if scope in rows_by_scope:
                        yield from self._candidates(
                            table.take(rows), all_items.take(rows_by_scope[scope])
                        )

        return self._merge(
            queries.mapInArrow(scan_queries, _candidate_schema(queries, items))
        )

    def _scan(
        self, queries: pa.Table, items: DataFrame, schema: StructType
    ) -> DataFrame:
        broadcast_queries = items.sparkSession.sparkContext.broadcast(
            (queries, *_group_rows_by_scope(queries))
        )

        def scan_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            all_queries, unscoped_rows, rows_by_scope = broadcast_queries.value
            for batch in batches:
                table = pa.Table.from_batches([batch])
                yield from self._candidates(all_queries.take(unscoped_rows), table)
                if rows_by_scope:
                    for scope, rows in _group_rows_by_value(
                        table["scope"], np.arange(len(table))
                    ).items():
                        if scope in rows_by_scope:
                            yield from self._candidates(
                                all_queries.take(rows_by_scope[scope]), table.take(rows)
                            )

        return items.mapInArrow(scan_items, schema)

    def _tile(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Hash-partition each scope's queries and items into slices, and search every pair of slices (a tile)."""
        schema = _candidate_schema(queries, items)
        scope_rows = queries.selectExpr("scope", "true AS asks").union(
            items.selectExpr("scope", "false")
        )
        slice_counts = scope_rows.groupBy("scope").agg(
            F.expr(f"ceil(count_if(asks) / {self.tile_rows}) AS query_slices"),
            F.expr(f"ceil(count_if(NOT asks) / {self.tile_rows}) AS item_slices"),
        )
        slice_counts = broadcast_if_small(
            slice_counts.where("query_slices > 0 AND item_slices > 0")
        )

        def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
            replicated = (
                df.join(slice_counts, "scope")
                .withColumn(
                    f"{side}_slice", F.expr(f"pmod(xxhash64({side}_id), {side}_slices)")
                )
                .withColumn(
                    f"{other_side}_slice",
                    F.expr(f"explode(sequence(0, {other_side}_slices - 1))"),
                )
                .drop("query_slices", "item_slices")
            )
            # Re-alias the columns to avoid ambiguous references, since both sides may derive from the same table.
            return replicated.toDF(*replicated.columns).groupBy(
                "scope", "query_slice", "item_slice"
            )

        def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
            batches = list(self._candidates(tile_queries, tile_items))
            return pa.Table.from_batches(batches) if batches else pa.table({})

        return (
            group_by_tile(queries, "query", "item")
            .cogroup(group_by_tile(items, "item", "query"))
            .applyInArrow(search_tile, schema)
        )

    def _candidates(
        self, queries: pa.Table, items: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        if not len(queries) or not len(items):
            return
        items = items.sort_by("item_id")
        sources = (
            items["source"]
            if "source" in items.column_names
            else pa.nulls(len(items), pa.string())
        )
        distinct_sources = pc.unique(sources).drop_null()
        source_codes = pc.index_in(sources, distinct_sources).fill_null(-1).to_numpy()
        for start in range(0, len(queries), _QUERIES_PER_MATMUL):
            query_batch = queries.slice(start, _QUERIES_PER_MATMUL)
            costs = squared_distances(query_batch["vector"], items["vector"])
            sort_keys = costs.round(COMPARISON_DECIMALS)
            if "source" in query_batch.column_names:
                query_source_codes = (
                    pc.index_in(query_batch["source"], distinct_sources)
                    .fill_null(-2)
                    .to_numpy()
                )
                sort_keys[query_source_codes[:, None] == source_codes] = np.inf
            rows, columns = self._least(sort_keys, source_codes)
            candidates = {
                "query_id": query_batch["query_id"].take(rows),
                "item_id": items["item_id"].take(columns),
                "source": sources.take(columns),
                "order": costs[rows, columns].round(COMPARISON_DECIMALS),
                "cost": costs[rows, columns],
            }
            yield from pa.table(candidates).to_batches()

    def _least(self, sort_keys: np.ndarray, source_codes: np.ndarray) -> np.ndarray:
        """Return the row and column indices of the k smallest finite entries in each row.

        Ties are broken by the lowest column index. Modifies ``sort_keys`` in place.
        """
        rows, indices = np.arange(len(sort_keys)), []
        for _ in range(min(self.k, sort_keys.shape[1])):
            columns = sort_keys.argmin(axis=1)
            indices.append(
                np.stack([rows, columns])[:, np.isfinite(sort_keys[rows, columns])]
            )
            sort_keys[
                (
                    source_codes[columns, None] == source_codes
                    if self.one_per_source
                    else (rows, columns)
                )
            ] = np.inf
        return np.hstack(indices)

    def _merge(self, candidates: DataFrame) -> DataFrame:
        if self.one_per_source:
            candidates = top_n_per_group(
                candidates, ["query_id", "source"], ["order", "item_id"], 1
            )
        top_k = top_n_per_group(candidates, ["query_id"], ["order", "item_id"], self.k)
        return top_k.select(
            "query_id",
            "rank",
            "item_id",
            F.col("order" if self.round_costs else "cost").alias("cost"),
        )


def _candidate_schema(queries: DataFrame, items: DataFrame) -> StructType:
    id_schema = StructType(
        [queries.schema["query_id"], items.schema["item_id"]]
    ).toNullable()
    return (
        id_schema.add("source", "string").add("order", "double").add("cost", "double")
    )


def _group_rows_by_scope(queries: pa.Table) -> tuple[np.ndarray, dict]:
    """Return the row indices of unscoped queries, and a mapping from each scope to its query row indices."""
    if "scopes" not in queries.column_names:
        return np.arange(len(queries)), {}
    scopes = queries["scopes"].combine_chunks()
    unscoped_rows = np.flatnonzero(scopes.is_null().to_numpy(zero_copy_only=False))
    return unscoped_rows, _group_rows_by_value(
        scopes.flatten(), pc.list_parent_indices(scopes)
    )


def _group_rows_by_value(
    values: pa.Array | pa.ChunkedArray, rows: pa.Array | np.ndarray
) -> dict:
    groups = (
        pa.table({"value": values, "row": rows})
        .group_by("value", use_threads=False)
        .aggregate([("row", "list")])
    )
    return dict(zip(groups["value"].to_pylist(), groups["row_list"].to_pylist()))
