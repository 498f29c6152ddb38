"""Approximate nearest neighbour self-join that matches each chunk to similar chunks in other contracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.functions.vectors import DIMENSIONS
from clausemill.operators.cells import FAN_OUT, CellTree, unique_source
from clausemill.operators.neighbours import TopK
from clausemill.operators.search import get_searchable_items
from clausemill.operators.skew import salted_left_join, top_n_per_group
from clausemill.runtime import materialize

NUM_NEIGHBOURS = 3
NUM_PROBES = 8
LEAF_ROWS = 32


def find_similar_passages(
    chunks: DataFrame,
    k: int = NUM_NEIGHBOURS,
    num_probes: int = NUM_PROBES,
    dimensions: int = DIMENSIONS,
    leaf_rows: int = LEAF_ROWS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``k`` similar chunks from other contracts per chunk, as ``(chunk_id, rank, neighbour_id, distance)``.

    Deduplicated vectors are indexed in a cell tree. Each chunk searches only its ``num_probes`` nearest leaves,
    so the cost per chunk is logarithmic in the collection size. The nearest vectors are then expanded back to
    their chunks, lowest id first. Cells and vectors that belong solely to the chunk's own contract are skipped,
    so ``k`` neighbours are always found if that many exist.
    """
    valid_chunks = chunks.where("filename IS NOT NULL")
    passages = get_searchable_items(
        valid_chunks, F.col("filename").alias("source"), dimensions=dimensions
    )
    vectors = materialize(_deduplicate_vectors(passages, k))
    tree = CellTree.build(vectors.drop("holders"), leaf_rows, fan_out)
    queries = tree.route(
        passages.withColumnRenamed("item_id", "query_id"), max(num_probes, k)
    )
    hits = TopK(k, round_costs=True).join_in_scopes(queries, tree.items)
    hits = materialize(hits.join(queries.select("query_id", "source"), "query_id"))
    candidates = (
        salted_left_join(
            hits, vectors.select("item_id", "holders"), ["item_id"], salt_by="query_id"
        )
        .select(
            "query_id",
            "cost",
            F.inline(
                F.filter("holders", lambda chunk: chunk.source != F.col("source"))
            ),
        )
        .selectExpr(
            "query_id AS chunk_id", "item_id AS neighbour_id", "cost AS distance"
        )
    )
    nearest = top_n_per_group(candidates, ["chunk_id"], ["distance", "neighbour_id"], k)
    return nearest.select("chunk_id", "rank", "neighbour_id", "distance")


def _deduplicate_vectors(passages: DataFrame, k: int) -> DataFrame:
    """Return one item per distinct vector, with a bounded list of the chunks that share it in ``holders``.

    The list keeps the lowest ids: at most ``k`` per source and ``2k`` overall. It therefore contains the first
    ``k`` chunks outside any given source, so expanding it gives the same result as expanding all duplicates,
    without the quadratic cost.
    """
    top_per_source = top_n_per_group(passages, ["vector", "source"], ["item_id"], k)
    top_per_vector = top_n_per_group(top_per_source, ["vector"], ["item_id"], 2 * k)
    chunk_list = F.collect_list(F.struct("item_id", "source")).alias("holders")
    return top_per_vector.groupBy("vector").agg(
        F.min("item_id").alias("item_id"), unique_source(), chunk_list
    )
