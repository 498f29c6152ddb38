"""Jobs for distributed training and inference of a classification head on top of a frozen encoder.

Weights, optimizer state and validation metrics are checkpointed after every epoch, so a restarted run can resume.
"""

import hashlib
import io
import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.functions.batches import batch_udf, to_matrix
from clausemill.functions.keywords import title_type
from clausemill.models.interfaces import Encoder, Weights
from clausemill.models.networks import LinearHead
from clausemill.operators.blocks import Blocks
from clausemill.operators.contracts import (
    IS_TEST,
    IS_TRAINING,
    Contracts,
    concat_articles,
)
from clausemill.operators.deliveries import explode_delivered_articles
from clausemill.operators.inference import embedding
from clausemill.operators.labels import (
    Labels,
    InsufficientTrainingDataError,
    decode_label,
)
from clausemill.operators.metrics import COMPARISON_DECIMALS
from clausemill.operators.splits import TRAIN, VALIDATION, validation_split
from clausemill.operators.tokens import MAX_LENGTH
from clausemill.operators.training import (
    ROWS_PER_TASK,
    Progress,
    TrainingSchedule,
    pack_examples,
    train_epoch,
    compute_validation_metrics,
)
from clausemill.plans.corpus import validate_deliveries
from clausemill.runtime import materialize, run_concurrently
from clausemill.sources.files import Folder
from clausemill.sources.store import StoredTable
from clausemill.taxonomy import CONTRACT_TYPES

HEAD_SCHEDULE = TrainingSchedule(epochs=10, steps_per_epoch=2, learning_rate=0.15)
HISTORY_SCHEMA = (
    "epoch_no int, loss double, accuracy double, macro_f1 double, best boolean"
)
_CHECKPOINT_FIELDS = ("weights", "moments")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FinalModel:
    """The weights from a run's best epoch, with the labels and the name of the encoder used in training."""

    epoch_no: int
    weights: Weights
    labels: list[str]
    encoder: str

    @classmethod
    def load(cls, spark: SparkSession, model_folder: str) -> "FinalModel":
        metadata = _history_table(spark, model_folder).notes().get("final")
        if metadata is None:
            raise FileNotFoundError(
                f"There is no finished model in {model_folder}. Train one first."
            )
        state, _ = _read_checkpoint(Folder(spark, model_folder), metadata["file"])
        return cls(
            metadata["epoch_no"], state.weights, metadata["labels"], metadata["encoder"]
        )

    def predict(self, contracts: Contracts, encoder: Encoder) -> DataFrame:
        """Return the contracts' key columns with the ``predicted`` type and the model's ``epoch_no``."""
        if encoder.name != self.encoder:
            raise ValueError(
                f"This head was trained over the encoder {self.encoder}; use the same one."
            )
        network = LinearHead(encoder.dimensions, len(self.labels))
        weights = self.weights

        def predict_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(
                network.logits(weights, {"vector": to_matrix(vectors)}).argmax(axis=1),
                pa.int32(),
            )

        predicted = decode_label(
            batch_udf(predict_batch, "int", batch_size=1_024)("vector"), self.labels
        )
        prediction_columns = {"predicted": predicted, "epoch_no": F.lit(self.epoch_no)}
        return (
            _features(contracts, encoder).withColumns(prediction_columns).drop("vector")
        )


def fit_head(
    contracts: Contracts,
    encoder: Encoder,
    model_folder: str,
    schedule: TrainingSchedule = HEAD_SCHEDULE,
    rows_per_task: int = ROWS_PER_TASK,
) -> FinalModel:
    """Train a linear layer on the training corpus, and save the epoch with the highest validation macro F1.

    Partitions with fewer than ``rows_per_task`` contracts share a task. This does not affect the trained model.
    """
    features = materialize(_features(contracts.where(IS_TRAINING), encoder))
    labels, split = run_concurrently(
        contracts.spark,
        lambda: Labels.fit(features).for_training(),
        lambda: validation_split(
            features, ["filename"], "contract_type", seed=schedule.seed
        ),
    )
    target = F.col("label").alias("target")
    examples = labels.encode(features).select(
        "filename", split.alias("split"), target, "vector"
    )
    return _train(
        examples, encoder, labels.names, schedule, model_folder, rows_per_task
    )


def train_encoder_head(
    contracts: Contracts,
    encoder: Encoder,
    model_folder: str,
    schedule: TrainingSchedule = HEAD_SCHEDULE,
) -> DataFrame:
    """Train a model with ``fit_head`` and return its predictions for the test corpus."""
    model = fit_head(contracts, encoder, model_folder, schedule)
    predictions = model.predict(contracts.where(IS_TEST), encoder)
    return predictions.select("filename", "contract_type", "predicted", "epoch_no")


def classify_deliveries(
    deliveries: DataFrame,
    encoder: Encoder,
    model_folder: str,
    output: str,
    contract_types: Sequence[str] = CONTRACT_TYPES,
) -> DataFrame:
    """Classify each contract in the valid files with a saved head, and include the type inferred from its title.

    Results are written to ``output/predictions``, and invalid files go to ``output/quarantine``.
    """
    spark = deliveries.sparkSession
    model = FinalModel.load(spark, model_folder)
    articles = explode_delivered_articles(validate_deliveries(deliveries, output))
    contracts = Contracts(
        concat_articles(articles, ["article_pos"], by=["source_file"]).drop(
            "n_paragraphs"
        )
    )
    predictions = model.predict(
        contracts.with_key("title_type", title_type("filename", contract_types)),
        encoder,
    )
    return StoredTable(spark, f"{output}/predictions").replace(predictions)


def _features(contracts: Contracts, encoder: Encoder) -> DataFrame:
    return (
        contracts.openings(MAX_LENGTH - 2)
        .withColumn("vector", embedding("text", encoder))
        .drop("text")
    )


def _history_table(spark: SparkSession, model_folder: str) -> StoredTable:
    return StoredTable(spark, f"{model_folder}/history")


def _train(
    examples: DataFrame,
    encoder: Encoder,
    labels: Sequence[str],
    schedule: TrainingSchedule,
    model_folder: str,
    rows_per_task: int,
) -> FinalModel:
    """Run the epochs that have no checkpoint yet, then publish the training history together with the best epoch."""
    spark = examples.sparkSession
    folder = Folder(spark, model_folder)
    split_sizes, checksum = _compute_split_stats(examples)
    network = LinearHead(encoder.dimensions, len(labels))
    state = Progress.start(network.initial_weights())
    # Checkpoints are reused only by a run with the same examples, schedule and labels.
    run_key = (split_sizes, checksum, schedule, labels)
    checkpoint_path = f"epochs/{hashlib.sha256(repr(run_key).encode()).hexdigest()[:12]}/{{:03d}}.npz".format

    def pack_split(split: str) -> Blocks:
        return pack_examples(
            examples.where(F.col("split") == split),
            ["filename"],
            split_sizes[split],
            rows_per_task,
        )

    history = []
    with pack_split(TRAIN) as train_blocks, pack_split(VALIDATION) as validation_blocks:
        for epoch_no in range(1, schedule.epochs + 1):
            if folder.exists(checkpoint_path(epoch_no)):
                state, metrics = _read_checkpoint(folder, checkpoint_path(epoch_no))
            else:
                state = train_epoch(train_blocks, network, state, schedule, epoch_no)
                metrics = compute_validation_metrics(
                    validation_blocks, network, state.weights
                )
                _write_checkpoint(folder, checkpoint_path(epoch_no), state, metrics)
            log.info("Epoch %d of %d: %s", epoch_no, schedule.epochs, metrics)
            history.append({"epoch_no": epoch_no, **metrics})

    best_epoch = max(
        history, key=lambda metrics: round(metrics["macro_f1"], COMPARISON_DECIMALS)
    )["epoch_no"]
    rows = pa.Table.from_pylist(
        [metrics | {"best": metrics["epoch_no"] == best_epoch} for metrics in history]
    )
    metadata = {
        "final": {
            "epoch_no": best_epoch,
            "file": checkpoint_path(best_epoch),
            "labels": list(labels),
            "encoder": encoder.name,
        }
    }
    _history_table(spark, model_folder).replace(
        spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1), notes=metadata
    )
    return FinalModel.load(spark, model_folder)


def _compute_split_stats(examples: DataFrame) -> tuple[dict[str, int], int]:
    """Return the number of examples in each split and a checksum over all examples."""
    digest = F.bit_xor(F.xxhash64(*examples.columns)).alias("digest")
    split_stats = sorted(
        examples.groupBy("split").agg(F.count("*").alias("size"), digest).take(3)
    )
    if [row.split for row in split_stats] != [TRAIN, VALIDATION]:
        raise InsufficientTrainingDataError(
            "Training needs examples on both the training and the validation side."
        )
    return {row.split: row.size for row in split_stats}, sum(
        row.digest for row in split_stats
    )


def _write_checkpoint(
    folder: Folder, name: str, state: Progress, metrics: dict[str, float]
) -> None:
    arrays = {
        f"{field}.{param}": values
        for field in _CHECKPOINT_FIELDS
        for param, values in getattr(state, field).items()
    }
    buffer = io.BytesIO()
    np.savez(buffer, **arrays, steps=state.steps, **metrics)
    folder.create(name, buffer.getvalue())


def _read_checkpoint(folder: Folder, name: str) -> tuple[Progress, dict[str, float]]:
    with np.load(io.BytesIO(folder.read(name))) as checkpoint:
        state = (
            {
                key.split(".")[1]: checkpoint[key]
                for key in checkpoint
                if key.startswith(f"{field}.")
            }
            for field in _CHECKPOINT_FIELDS
        )
        scalars = {key: checkpoint[key].item() for key in checkpoint if "." not in key}
        return Progress(*state, scalars.pop("steps", 0)), scalars
