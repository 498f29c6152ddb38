"""Map between class names and the integer labels used by models."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal
from clausemill.runtime import collect_bounded

MAX_CLASSES = 10_000


class InsufficientTrainingDataError(ValueError):
    """Raised when there are too few classes or examples to train on."""


def require_two_types(class_names: list[str]) -> None:
    if len(class_names) < 2:
        raise InsufficientTrainingDataError(
            f"Training needs two contract types or more, but found {class_names}."
        )


@dataclass(frozen=True)
class Labels:
    """Label encoder for contract types, indexed from 0 in code point order, with per-class row counts."""

    names: list[str]
    sizes: list[int]

    @classmethod
    def fit(cls, df: DataFrame) -> "Labels":
        counts = collect_bounded(
            df.groupBy("contract_type").count(), MAX_CLASSES, "classes"
        )
        counts = counts.sort_by("contract_type")
        return cls(counts["contract_type"].to_pylist(), counts["count"].to_pylist())

    def for_training(self) -> "Labels":
        require_two_types(self.names)
        return self

    @property
    def weights(self) -> list[float]:
        """Balanced class weights that, applied per row, give every class the same total weight."""
        mean_class_size = sum(self.sizes) / max(len(self.sizes), 1)
        return [mean_class_size / size for size in self.sizes]

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """Return the ``(contract_type, label, weight)`` lookup table."""
        columns = {
            "contract_type": pa.array(self.names, pa.string()),
            "label": pa.array(range(len(self.names)), pa.int32()),
            "weight": pa.array(self.weights, pa.float64()),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``label`` and ``weight``, dropping rows with unseen contract types."""
        return df.join(F.broadcast(self.dictionary(df.sparkSession)), "contract_type")


def decode_label(label: Column, class_names: list[str]) -> Column:
    return F.get(typed_literal(class_names, "array<string>"), label)
