"""Exact top-k search by integer inner product, with MaxScore (Turtle and Flood, 1995) over a sharded index."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import flatten_lists
from clausemill.functions.vectors import is_finite
from clausemill.llm.relational import get_shuffle_partitions
from clausemill.llm.shelf import Shelf
from clausemill.operators.skew import top_n_per_group
from clausemill.runtime import stage

# Scores and bounds stay below this magnitude so that neither they nor their differences overflow.
_MAX_SCORE = 2**62
_FIRST_SEGMENT_ROWS, _SEGMENT_GROWTH = 1024, 8
_ENTRIES_SCHEMA = "array<struct<term: bigint, weight: bigint>>"
# A stored segment has one row per term, plus one row containing only its vector ids.
_POSTINGS_SCHEMA = "term long, rows array<int>, weights array<long>, ids array<long>, segment long, shelf_mark long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize a dense vector into a sparse map from position to ``floor(scale * x)``, omitting zeros.

    Returns null if the vector is null or contains a null or non-finite value.
    """
    entries = F.transform(
        vector,
        lambda x, position: F.struct(
            position, F.floor(x.cast("double") * scale).alias("x")
        ),
    )
    is_valid = is_finite(vector, F.array_size(vector)) | (F.array_size(vector) == 0)
    return F.when(
        is_valid, F.map_from_entries(F.filter(entries, lambda entry: entry.x != 0))
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    exclude_own_id: bool = False,
    shard_rows: int = 16_384,
    block_queries: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    ``queries`` (``query_id``) and ``vectors`` (``vec_id``) have ``terms``, a map from integer terms to signed
    integer weights. Vectors are hash-partitioned into shards of about ``shard_rows`` rows, whose inverted indexes
    are built once and written to shared storage. Each task handles about ``block_queries`` queries and scans shards
    sequentially, so each shard raises the pruning thresholds for the next. If there are too few query blocks to
    saturate the cluster, a block's shards are split across several tasks and their top ``k`` results are merged.
    Neither input has to fit in memory, and vectors are not reshuffled for each block.

    Ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns them all. A vector that
    shares no term with the query, such as an empty one, scores 0. Rows with a null id, map or weight are dropped.
    Rows are deduplicated by id, keeping the vector that sorts last. Scores that might exceed 62 bits raise an error
    instead of overflowing. Other columns are ignored, and empty input returns no rows.
    """
    if min(k, shard_rows, block_queries) < 1:
        raise ValueError("The number of hits and all sizes must be positive.")
    queries = _deduplicate_by_id(queries, "query_id")
    vectors = _deduplicate_by_id(vectors, "vec_id")
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    index_store, shard_ids = _build_shard_indexes(
        vectors, max(math.ceil(vectors.count() / shard_rows), num_cores)
    )
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    tasks_per_block = max(
        min(
            math.ceil(max(num_cores, get_shuffle_partitions(queries)) / num_blocks),
            len(shard_ids),
        ),
        1,
    )

    def search_shards(query_block: pa.Table) -> pa.Table:
        assigned_shards = shard_ids[
            query_block["task"][0].as_py() % tasks_per_block :: tasks_per_block
        ]
        segments = (
            segment
            for shard_id in assigned_shards
            for segment in _iter_segments(index_store.read(shard_id))
        )
        return _search_segments(query_block, segments, k, exclude_own_id)

    first_task = _hash_bucket(num_blocks) * tasks_per_block
    replicated_queries = queries.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + tasks_per_block - 1))
    )
    tasks = replicated_queries.repartitionById(
        num_blocks * tasks_per_block, "task"
    ).groupBy("task")
    hits = tasks.applyInArrow(search_shards, "query_id long, vec_id long, score long")
    top_hits = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def build_postings(vectors: pa.Table) -> pa.Table:
    """Build the posting lists that back a ``Segment`` from rows of ``id`` and ``entries``."""
    terms, weights, sizes = _flatten_entries(vectors)
    order = np.argsort(terms, kind="stable")
    distinct_terms, starts = np.unique(terms[order], return_index=True)
    bounds = np.append(starts, len(order)).astype(np.int32)
    postings = {
        "rows": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
        "weights": weights,
    }
    postings = {
        name: pa.ListArray.from_arrays(bounds, values[order])
        for name, values in postings.items()
    }
    tables = [
        pa.table({"term": distinct_terms, **postings}),
        pa.table({"ids": [vectors["id"].to_numpy()]}),
    ]
    return pa.concat_tables(tables, promote_options="default")


class Segment:
    """An inverted index segment mapping each term to a posting list of ascending row indices and their weights."""

    def __init__(self, postings: pa.Table):
        self.ids = flatten_lists(postings["ids"])[0]
        postings = postings.filter(postings["term"].is_valid())
        (rows, bounds), (weights, _) = flatten_lists(postings["rows"]), flatten_lists(
            postings["weights"]
        )
        self.terms = postings["term"].to_numpy()
        self.rows = np.split(rows.astype(np.int64), bounds[1:-1])
        self.weights = np.split(weights, bounds[1:-1])
        self.extremes = np.array(
            [ufunc.reduceat(weights, bounds[:-1]) for ufunc in (np.minimum, np.maximum)]
        )
        self.postings_read = 0

    def at_least(
        self, threshold: int, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all vectors that score at least ``threshold``.

        The terms with the smallest upper bounds are non-essential as long as their bounds sum to less than the
        threshold. Only the essential terms' postings are scanned. Non-essential terms are then probed, largest
        bound first, for the rows that can still reach the threshold.
        """
        _, query_positions, term_indices = np.intersect1d(
            terms, self.terms, assume_unique=True, return_indices=True
        )
        weights = weights[query_positions]
        extremes = self.extremes[:, term_indices]
        if (
            np.abs(extremes * weights.astype(np.float64)).max(axis=0).sum()
            >= _MAX_SCORE
        ):
            raise OverflowError(
                "These weights are too large for exact 64-bit scores. Quantize on a smaller scale."
            )
        upper_bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(upper_bounds)
        cumulative_bounds = np.cumsum(upper_bounds[order])
        term_indices = term_indices[order].tolist()
        weights = weights[order].tolist()
        first_essential = int(np.searchsorted(cumulative_bounds, threshold))

        rows = np.arange(len(self.ids))
        scores = np.zeros(len(self.ids), np.int64)
        for term_index, weight in zip(
            term_indices[first_essential:], weights[first_essential:]
        ):
            np.add.at(scores, self.rows[term_index], weight * self.weights[term_index])
            self.postings_read += len(self.rows[term_index])
        for term in reversed(range(first_essential)):
            competitive = np.flatnonzero(scores >= threshold - cumulative_bounds[term])
            rows = rows[competitive]
            scores = scores[competitive]
            if not len(rows):
                break
            posting_list = self.rows[term_indices[term]]
            positions = posting_list[:-1].searchsorted(rows)
            scores += (
                weights[term]
                * self.weights[term_indices[term]][positions]
                * (posting_list[positions] == rows)
            )
            self.postings_read += len(rows)
        return self.ids[rows[scores >= threshold]], scores[scores >= threshold]


def _deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    entries = F.sort_array(F.map_entries("terms").cast(_ENTRIES_SCHEMA))
    keyed = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.explode(F.array(entries)).alias("entries"),
    )
    valid_rows = keyed.dropna().where(
        F.size(F.array_compact("entries.weight")) == F.size("entries")
    )
    return stage(
        valid_rows.groupBy("id").agg(F.max("entries").alias("entries")),
        "sparse-vectors",
    )


def _flatten_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened terms, the flattened weights and the number of entries per row."""
    entries = table["entries"].combine_chunks()
    terms, weights = (values.to_numpy() for values in entries.flatten().flatten())
    return terms, weights, entries.value_lengths().to_numpy()


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")


def _build_shard_indexes(
    vectors: DataFrame, num_shards: int
) -> tuple[Shelf, list[int]]:
    """Write an inverted index for each shard and return the store and the ids of the non-empty shards.

    Segment sizes grow within a shard, so the small segments raise a query's threshold before the large ones are searched.
    """

    def index_shard(shard: pa.Table) -> pa.Table:
        segments, start, size = [], 0, _FIRST_SEGMENT_ROWS
        while start < shard.num_rows:
            postings = build_postings(shard.slice(start, size))
            for name, value in {
                "segment": start,
                "shelf_mark": shard["shard"][0].as_py(),
            }.items():
                postings = postings.append_column(
                    name, pa.repeat(value, postings.num_rows)
                )
            segments.append(postings)
            start, size = start + size, size * _SEGMENT_GROWTH
        return pa.concat_tables(segments)

    sharded = vectors.withColumn("shard", _hash_bucket(num_shards))
    indexes = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(index_shard, _POSTINGS_SCHEMA)
    )
    non_empty_shards = sorted(
        row.shard for row in sharded.select("shard").distinct().collect()
    )
    return Shelf.stock(indexes, "inverted-index"), non_empty_shards


def _iter_segments(shard: pa.Table) -> Iterator[Segment]:
    for start in np.unique(shard["segment"].to_numpy()):
        yield Segment(shard.filter(pc.equal(shard["segment"], start)))


def _search_segments(
    query_block: pa.Table, segments: Iterable[Segment], k: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` hits across all segments, using its current k-th best score as the threshold."""
    query_ids, (all_terms, all_weights, sizes) = query_block[
        "id"
    ].to_numpy(), _flatten_entries(query_block)
    query_terms, query_weights = (
        np.split(values, np.cumsum(sizes)[:-1]) for values in (all_terms, all_weights)
    )
    top_hits = [np.empty((2, 0), np.int64)] * len(query_ids)
    for segment in segments:
        for i, (query_id, terms, weights) in enumerate(
            zip(query_ids, query_terms, query_weights)
        ):
            threshold = top_hits[i][1, -1] if top_hits[i].shape[1] == k else -_MAX_SCORE
            candidates = np.array(segment.at_least(threshold, terms, weights))
            ids, scores = hits = np.hstack(
                [
                    top_hits[i],
                    candidates[:, (candidates[0] != query_id) | (not exclude_own_id)],
                ]
            )
            top_hits[i] = hits[:, np.lexsort((ids, -scores))[:k]]
    hit_query_ids = np.repeat(query_ids, [hits.shape[1] for hits in top_hits])
    return pa.table(
        [hit_query_ids, *np.hstack(top_hits)], names=["query_id", "vec_id", "score"]
    )
