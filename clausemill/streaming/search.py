"""A streaming job that incrementally updates a search collection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clausemill.functions.keywords import title_type
from clausemill.functions.text import SlidingWindow
from clausemill.models.interfaces import Encoder
from clausemill.operators.chunks import CHUNK, chunk_id, chunk_texts
from clausemill.operators.contracts import CONTRACT_KEY
from clausemill.operators.deliveries import (
    DELIVERY_ORDER,
    get_latest_versions,
    filter_newer_versions,
)
from clausemill.plans.index import with_embeddings
from clausemill.runtime import materialize
from clausemill.sources.collection import (
    DEFAULT_COLLECTION,
    encoder_metadata,
    open_collection,
)
from clausemill.sources.store import StoredTable
from clausemill.streaming.corpus import DeliveryValidator
from clausemill.streaming.runner import AVAILABLE_NOW, MicroBatch, StreamOptions, start
from clausemill.taxonomy import CONTRACT_TYPES, UNKNOWN


def update_index(
    deliveries: DataFrame,
    encoder: Encoder,
    folder: str,
    name: str = DEFAULT_COLLECTION,
    corpus: str = "train",
    contract_types: Sequence[str] = CONTRACT_TYPES,
    window: SlidingWindow = CHUNK,
    options: StreamOptions = AVAILABLE_NOW,
    watched: str | None = None,
) -> StreamingQuery:
    """Index the latest delivered version of every contract in ``corpus`` that has a known type.

    The sibling directory ``NAME_feed`` tracks the current version of each title, so a late-arriving
    older version is ignored, even if the newer one has no chunks.
    """
    spark = deliveries.sparkSession
    feed_path = f"{folder}/{name}_feed"
    collection = open_collection(spark, folder, name, encoder, create=True)
    versions = StoredTable(spark, f"{feed_path}/versions")
    validator = DeliveryValidator(
        StoredTable(spark, f"{feed_path}/quarantine"), watched, options.sweep_seconds
    )
    should_index = (F.col("corpus") == corpus) & (
        title_type("title", contract_types) != UNKNOWN
    )
    contract_type = title_type("filename", contract_types)

    def process_batch(batch: MicroBatch) -> None:
        updates = materialize(
            get_latest_versions(validator.accepted_articles(batch).where(should_index))
        )
        updates = (
            materialize(filter_newer_versions(updates, versions))
            if versions.exists()
            else updates
        )
        chunks = chunk_texts(updates.withColumn("contract_type", contract_type), window)
        embedded_chunks = with_embeddings(
            chunks.withColumn("chunk_id", chunk_id("filename")), encoder
        )
        collection.merge(
            embedded_chunks,
            on=["filename"],
            outdated=updates,
            notes=encoder_metadata(encoder),
        )
        # Commit the versions last, so a replayed batch selects the same updates and repeats the same merge.
        versions.merge(
            updates.select(*CONTRACT_KEY, *DELIVERY_ORDER),
            on=CONTRACT_KEY,
            notes=batch.stamp,
        )

    return start(deliveries, process_batch, versions, options)


def chunks_with_source_file(
    spark: SparkSession, folder: str, name: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Read a collection maintained by ``update_index``, adding each chunk's ``source_file`` (null if unknown)."""
    chunks = open_collection(spark, folder, name).read()
    versions = StoredTable(spark, f"{folder}/{name}_feed/versions").read()
    chunks_with_source = chunks.join(
        versions.select("filename", "source_file"), "filename", "left"
    )
    return chunks_with_source.select(*chunks.columns, "source_file")
