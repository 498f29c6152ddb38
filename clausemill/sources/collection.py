"""Named collections of embedded chunks."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clausemill.models.interfaces import Encoder
from clausemill.sources.schemas import CHUNKS
from clausemill.sources.store import StoredTable

DEFAULT_COLLECTION = "contracts"


def open_collection(
    spark: SparkSession,
    folder: str,
    name: str = DEFAULT_COLLECTION,
    encoder: Encoder | None = None,
    create: bool = False,
) -> StoredTable:
    """Open the collection ``name`` in ``folder``, validating its schema and compatibility with ``encoder``.

    A missing collection raises FileNotFoundError unless ``create`` is set, in which case it is created on first write.
    """
    collection = StoredTable(spark, f"{folder}/{name}")
    if not collection.exists():
        if create:
            return collection
        raise FileNotFoundError(
            f"There is no collection named {name!r} in {folder}. Build it first."
        )
    expected_schema = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(CHUNKS)
    }
    actual_schema = dict(collection.read().dtypes)
    if actual_schema != expected_schema:
        raise ValueError(
            f"The collection {name!r} in {folder} has the columns {actual_schema}, not {expected_schema}."
        )
    stored_encoder = collection.notes().get("encoder")
    if encoder and stored_encoder not in (None, encoder.name):
        raise ValueError(
            f"The collection {name!r} was built with the encoder {stored_encoder}; use the same one."
        )
    return collection


def encoder_metadata(encoder: Encoder) -> dict:
    """Return the encoder metadata stored with new embeddings, as vectors from different encoders are not comparable."""
    return {"encoder": encoder.name}
