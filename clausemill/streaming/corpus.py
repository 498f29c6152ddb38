"""Streaming jobs that ingest delivered files, and count and classify articles."""

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clausemill.functions.corpus_json import UNREADABLE
from clausemill.functions.keywords import title_type
from clausemill.models.interfaces import SequenceClassifier, Tokenizer
from clausemill.operators.contracts import (
    CONTRACT_KEY,
    HAS_TEXT,
    MIN_CLASS_SIZE,
    article_text,
    select_contract_parts,
    is_eligible_class,
)
from clausemill.operators.deliveries import (
    validate_files,
    explode_delivered_articles,
    with_article_metadata,
    get_rejected_files,
)
from clausemill.operators.inference import BATCH_SIZE, classify_texts
from clausemill.runtime import stage
from clausemill.sources.deliveries import empty_deliveries
from clausemill.sources.store import StoredTable
from clausemill.streaming.runner import AVAILABLE_NOW, MicroBatch, StreamOptions, start
from clausemill.taxonomy import CONTRACT_TYPES, UNKNOWN


@dataclass
class DeliveryValidator:
    """Validates incoming files and appends the rejected ones to ``quarantine``.

    Zero-byte files never appear in a batch, so the ``watched`` directory, if set, is scanned for new ones in the
    first batch after startup and then at most once every ``sweep_seconds``.
    """

    quarantine: StoredTable
    watched: str | None
    sweep_seconds: float
    next_sweep: float = -math.inf

    def accepted_articles(self, files: MicroBatch) -> DataFrame:
        """Parse a batch of files once, quarantine the invalid ones and return the articles from the rest."""
        validated_files = stage(validate_files(files.rows), "checked-files")
        if files.is_new_to(self.quarantine):
            rejected_files = get_rejected_files(validated_files)
            if self.watched and time.monotonic() >= self.next_sweep:
                rejected_files = rejected_files.unionByName(
                    self._new_empty_files(validated_files.sparkSession)
                )
                self.next_sweep = time.monotonic() + self.sweep_seconds
            self.quarantine.append(rejected_files.hint("rebalance"), files.stamp)
        return explode_delivered_articles(validated_files)

    def _new_empty_files(self, spark: SparkSession) -> DataFrame:
        empty_files = empty_deliveries(spark, self.watched)
        join_keys = ["corpus", "source_file"]
        if self.quarantine.exists():
            empty_files = empty_files.join(
                self.quarantine.read().select(*join_keys), join_keys, "left_anti"
            )
        return empty_files.withColumn("status", F.lit(UNREADABLE))


def ingest_corpus(
    deliveries: DataFrame,
    output: str,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    options: StreamOptions = AVAILABLE_NOW,
    watched: str | None = None,
) -> StreamingQuery:
    """Append full, labelled articles from incoming files to ``output/delivered`` and quarantine invalid files."""
    delivered = StoredTable(deliveries.sparkSession, f"{output}/delivered")
    validator = DeliveryValidator(
        StoredTable(deliveries.sparkSession, f"{output}/quarantine"),
        watched,
        options.sweep_seconds,
    )

    def process_batch(batch: MicroBatch) -> None:
        delivered.append(
            with_article_metadata(validator.accepted_articles(batch), contract_types),
            batch.stamp,
        )

    return start(deliveries, process_batch, delivered, options)


def count_classes(
    articles: DataFrame,
    output: str,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    min_class_size: int = MIN_CLASS_SIZE,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain counts of articles and distinct titles per corpus and contract type in ``output/class_counts``."""
    table = StoredTable(articles.sparkSession, f"{output}/class_counts")
    contract_keys = select_contract_parts(articles).select(*CONTRACT_KEY)
    distinct_keys = contract_keys.dropDuplicates().withColumn("is_first", F.lit(True))
    flagged_keys = contract_keys.withColumn("is_first", F.lit(False)).union(
        distinct_keys
    )
    counts = flagged_keys.groupBy(
        "corpus", title_type("filename", contract_types).alias("contract_type")
    ).agg(
        F.expr("count_if(NOT is_first) AS n_articles"),
        F.expr("count_if(is_first) AS contracts"),
    )

    def process_batch(batch: MicroBatch) -> None:
        table.replace(
            batch.rows.withColumn("kept", is_eligible_class(min_class_size)),
            notes=batch.stamp,
        )

    return start(counts, process_batch, table, options, "complete")


def classify_articles(
    articles: DataFrame,
    tokenizer: Tokenizer,
    classifier: SequenceClassifier,
    output: str,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    batch_size: int = BATCH_SIZE,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each article's predicted type to ``output/predictions``, flagging mismatches with its title's type."""
    table = StoredTable(articles.sparkSession, f"{output}/predictions")
    texts = articles.where(HAS_TEXT).select(
        "article_id",
        title_type("title", contract_types).alias("title_type"),
        article_text().alias("text"),
    )
    is_mismatch = (F.col("title_type") != UNKNOWN) & ~F.col("title_type").eqNullSafe(
        F.col("predicted")
    )
    predictions = classify_texts(texts, tokenizer, classifier, batch_size).withColumn(
        "disagrees", is_mismatch
    )
    return start(
        predictions, lambda batch: table.append(batch.rows, batch.stamp), table, options
    )
