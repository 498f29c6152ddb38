"""Jobs that build and maintain a collection of embedded chunks and its vector indexes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.functions.text import SlidingWindow
from clausemill.functions.vectors import DIMENSIONS, is_finite, is_searchable
from clausemill.models.interfaces import Encoder
from clausemill.operators.cells import FAN_OUT, Cells, CellTree
from clausemill.operators.chunks import CHUNK, chunk_contracts
from clausemill.operators.contracts import Contracts
from clausemill.operators.inference import embedding
from clausemill.operators.neighbours import TopK
from clausemill.operators.search import (
    DEFAULT_TOP_K,
    embed_questions,
    get_searchable_items,
)
from clausemill.operators.skew import salted_left_join
from clausemill.plans.answer import search_text
from clausemill.runtime import collect_if_small
from clausemill.sources.collection import (
    DEFAULT_COLLECTION,
    encoder_metadata,
    open_collection,
)
from clausemill.sources.store import StoredTable

CHUNK_COLUMNS = ["chunk_id", "text", "filename", "contract_type"]
# Query used to smoke-test a newly built collection.
SMOKE_TEST_QUESTION = "What is the governing law?"
SMOKE_TEST_TOP_K = 3
NUM_TOPIC_CELLS = 16
LEAF_ROWS, PROBES = 4, 16
_MAX_PUSHDOWN_CELLS = 10_000

log = logging.getLogger(__name__)


def with_embeddings(chunks: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed the chunks and return them in the collection schema."""
    return chunks.select(*CHUNK_COLUMNS, embedding("text", encoder).alias("embedding"))


def import_collection(
    chunks: DataFrame,
    folder: str,
    name: str = DEFAULT_COLLECTION,
    encoder: Encoder | None = None,
) -> None:
    """Create or overwrite the named collection with pre-embedded chunks, recording their ``encoder`` if known."""
    rows = chunks.select(*CHUNK_COLUMNS, "embedding")
    metadata = encoder_metadata(encoder) if encoder else {"encoder": None}
    StoredTable(chunks.sparkSession, f"{folder}/{name}").replace(rows, notes=metadata)


def reembed_collection(
    spark: SparkSession, encoder: Encoder, folder: str, name: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Re-embed a collection's stored texts with another encoder. Chunks with null text get a null embedding.

    The embeddings and encoder name are updated atomically, so readers never see a mix. No shuffle is required.
    """
    collection = open_collection(spark, folder, name)
    chunks = collection.read().withColumn(
        "embedding", embedding(F.coalesce("text", F.lit("")), encoder)
    )
    chunks = chunks.withColumn(
        "embedding", F.when(F.col("text").isNotNull(), F.col("embedding"))
    )
    return collection.replace(chunks, notes=encoder_metadata(encoder))


def add_contracts(
    contracts: Contracts,
    encoder: Encoder,
    collection: StoredTable,
    window: SlidingWindow = CHUNK,
    waves: int = 1,
) -> None:
    """Embed and append the chunks whose ids are not yet in the collection. Existing rows are unchanged.

    Contracts are hashed into ``waves`` batches that are written sequentially. With a slow encoder, use
    several: each costs a scan, but a restart does not re-embed completed batches.
    """
    if waves < 1:
        raise ValueError("There must be at least one wave.")
    existing_ids = collection.read().select("chunk_id") if collection.exists() else None
    for batch_id in range(waves):
        batch = (
            contracts
            if waves == 1
            else contracts.where(
                F.pmod(F.xxhash64("filename"), F.lit(waves)) == batch_id
            )
        )
        chunks = chunk_contracts(batch, window)
        new_chunks = (
            chunks
            if existing_ids is None
            else chunks.join(existing_ids, "chunk_id", "left_anti")
        )
        collection.append(
            with_embeddings(new_chunks, encoder), encoder_metadata(encoder)
        )


def build_index(
    contracts: Contracts,
    encoder: Encoder,
    folder: str,
    name: str = DEFAULT_COLLECTION,
    window: SlidingWindow = CHUNK,
    waves: int = 1,
) -> DataFrame:
    """Create or complete a collection from one corpus of labelled contracts, then run a smoke-test search."""
    collection = open_collection(contracts.spark, folder, name, encoder, create=True)
    add_contracts(contracts, encoder, collection, window, waves)
    stored = collection.read()
    hits = search_text(SMOKE_TEST_QUESTION, stored, encoder, SMOKE_TEST_TOP_K).collect()
    if not hits:
        log.warning(
            "The trial search for %r found nothing in %s.",
            SMOKE_TEST_QUESTION,
            collection.folder.path,
        )
    for hit in hits:
        log.info("Trial hit %d in %s: %s", hit.rank, hit.filename, hit.preview)
    return stored


def refresh_index(
    contracts: Contracts,
    encoder: Encoder,
    folder: str,
    name: str = DEFAULT_COLLECTION,
    window: SlidingWindow = CHUNK,
) -> DataFrame:
    """Atomically sync the collection with the given contracts, and write and return the change set.

    Chunks are ``inserted`` if new, ``updated`` if their content changed or their embedding is invalid, ``deleted``
    if no longer in their contract, and otherwise ``kept``. Chunks of other contracts are unchanged, and only
    inserted and updated chunks are embedded.
    """
    spark = contracts.spark
    collection = open_collection(spark, folder, name, encoder)
    content = F.struct("text", "filename", "contract_type")
    stored = collection.read()
    input_filenames = contracts.names().select("filename", F.lit(True).alias("covered"))
    coverage = salted_left_join(
        stored.select("chunk_id", "filename"),
        input_filenames,
        ["filename"],
        salt_by="chunk_id",
    )
    joined = (
        stored.select(
            "chunk_id",
            content.alias("old"),
            is_finite("embedding", encoder.dimensions).alias("sound"),
        )
        .join(coverage.select("chunk_id", "covered"), "chunk_id")
        .join(
            chunk_contracts(contracts, window).select("chunk_id", content.alias("new")),
            "chunk_id",
            "full",
        )
    )
    action = """CASE WHEN old IS NULL THEN 'inserted'
                     WHEN new IS NULL THEN if(covered, 'deleted', 'kept')
                     WHEN old = new AND sound THEN 'kept'
                     ELSE 'updated' END AS action"""
    diff = joined.selectExpr("chunk_id", action, "coalesce(new, old) AS latest")
    changes = StoredTable(spark, f"{folder}/{name}_changes").replace(
        diff.select("chunk_id", "action", "latest.*")
    )
    collection.merge(
        with_embeddings(changes.where("action IN ('inserted', 'updated')"), encoder),
        on=["chunk_id"],
        outdated=changes.where("action IN ('updated', 'deleted')"),
        notes=encoder_metadata(encoder),
    )
    return changes


def cluster_collection(
    chunks: DataFrame,
    output: str,
    n_cells: int = NUM_TOPIC_CELLS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Cluster searchable chunks with k-means; write the centroids to ``cells`` and ``chunks`` partitioned by cell."""
    spark = chunks.sparkSession
    searchable = chunks.where(is_searchable("embedding", dimensions))
    cells = Cells.fit(searchable.select(F.col("embedding").alias("vector")), n_cells)
    cells.save(StoredTable(spark, f"{output}/cells"))
    clustered = searchable.withColumn("place", cells.place("embedding")).select(
        *chunks.columns, "place.*"
    )
    return StoredTable(spark, f"{output}/chunks").replace(
        clustered, partition_by=["cell"]
    )


def build_approximate_index(
    chunks: DataFrame,
    output: str,
    dimensions: int = DIMENSIONS,
    leaf_rows: int = LEAF_ROWS,
    fan_out: int = FAN_OUT,
) -> None:
    """Write a cell tree and the chunk vectors to one table, sorted to enable data skipping during search."""
    items = get_searchable_items(
        chunks, F.lit(None).cast("string").alias("source"), dimensions=dimensions
    )
    tree = CellTree.build(items, leaf_rows, fan_out)
    rows = tree.cells.unionByName(
        tree.items.withColumn("level", F.lit(tree.depth))
    ).drop("source")
    sorted_rows = rows.repartitionByRange(
        "level", "scope", "item_id"
    ).sortWithinPartitions("level", "scope")
    StoredTable(chunks.sparkSession, f"{output}/vectors").replace(
        sorted_rows, ["level"], notes={"depth": tree.depth}
    )


def open_approximate_index(spark: SparkSession, index_path: str) -> CellTree:
    table = StoredTable(spark, f"{index_path}/vectors")
    rows, depth = table.read(), table.notes()["depth"]
    return CellTree(
        rows.where(F.col("level") < depth),
        rows.where(F.col("level") == depth).drop("level"),
        depth,
    )


def search_approximate_index(
    spark: SparkSession,
    index_path: str,
    questions: DataFrame,
    encoder: Encoder,
    k: int = DEFAULT_TOP_K,
    probes: int = PROBES,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per question: ``(query_id, rank, chunk_id, distance)``.

    Each question is compared with the chunks in its ``probes`` nearest leaves of the saved index. More probes
    improve recall at a higher cost.
    """
    tree = open_approximate_index(spark, index_path)
    queries = tree.route(
        embed_questions(questions, encoder), max(probes, k), _join_probed_cells
    )
    hits = _join_probed_cells(TopK(k, round_costs=True), queries, tree.items)
    return hits.toDF("query_id", "rank", "chunk_id", "distance")


def _join_probed_cells(top: TopK, queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Run a top-k join within the probed cells, pushing a cell filter down to the scan when few are probed."""
    probed_cells = collect_if_small(
        queries.select(F.explode("scopes").alias("scope")).distinct(),
        _MAX_PUSHDOWN_CELLS,
    )
    if probed_cells is None:
        return top.join_in_scopes(queries, rows)
    scope_literals = (
        ", ".join(f"'{scope}'" for scope in probed_cells["scope"].to_pylist()) or "NULL"
    )
    return top.join(queries, rows.where(f"scope IN ({scope_literals})"))
