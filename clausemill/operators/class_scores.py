"""Decode logged scores from external contract classifiers and compare models and epochs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.keywords import title_type
from clausemill.functions.vectors import argmax, is_finite
from clausemill.operators.labels import decode_label
from clausemill.operators.metrics import classification_scores, candidate_sort_key
from clausemill.runtime import MAX_LOOKUP_ROWS, collect_bounded, materialize
from clausemill.taxonomy import CONTRACT_TYPES, UNKNOWN

CHECKPOINT_KEY = ["model", "epoch_no"]


def decode_scores(
    class_logits: DataFrame, contract_types: Sequence[str] = CONTRACT_TYPES
) -> DataFrame:
    """Decode the latest valid logits per model, epoch and contract into ``label`` and ``predicted``; add ``truth``."""
    valid_logits = class_logits.where(
        F.col("filename").isNotNull() & is_finite("logits", len(contract_types))
    )
    latest_labels = valid_logits.groupBy(*CHECKPOINT_KEY, "filename").agg(
        F.max_by(argmax("logits"), "score_id").alias("label")
    )
    predicted = decode_label(F.col("label"), list(contract_types))
    return latest_labels.withColumns(
        {"predicted": predicted, "truth": title_type("filename", contract_types)}
    )


def get_evaluable_scores(
    class_logits: DataFrame, contract_types: Sequence[str] = CONTRACT_TYPES
) -> DataFrame:
    """Return decoded scores for contracts whose title provides a ground-truth type to evaluate against."""
    return decode_scores(class_logits, contract_types).where(F.col("truth") != UNKNOWN)


def select_best_checkpoints(predictions: DataFrame) -> DataFrame:
    """Select the epoch with the highest macro F1 for each model, breaking ties by earliest epoch."""
    best_epoch = F.min_by(
        F.struct("epoch_no", "accuracy", "macro_f1"),
        candidate_sort_key("macro_f1", "epoch_no"),
    )
    scores = classification_scores(predictions, CHECKPOINT_KEY)
    best_checkpoints = scores.groupBy("model").agg(
        best_epoch.alias("best"), F.count("*").alias("n_epochs")
    )
    return best_checkpoints.select("model", "best.*", "n_epochs")


def compare_best_checkpoints(
    class_logits: DataFrame, contract_types: Sequence[str] = CONTRACT_TYPES
) -> DataFrame:
    """Evaluate each model's best checkpoint on the contracts scored by all of those checkpoints.

    A model with no evaluable scores is skipped but still listed, with zero contracts and null metrics.
    """
    predictions = materialize(get_evaluable_scores(class_logits, contract_types))
    checkpoint_table = collect_bounded(
        select_best_checkpoints(predictions).select(*CHECKPOINT_KEY),
        MAX_LOOKUP_ROWS,
        "models",
    )
    best_checkpoints = F.broadcast(
        predictions.sparkSession.createDataFrame(checkpoint_table)
    )
    models_per_contract = F.count("*").over(Window.partitionBy("filename"))
    common_predictions = (
        predictions.join(best_checkpoints, CHECKPOINT_KEY)
        .withColumn("scorers", models_per_contract)
        .where(f"scorers = {checkpoint_table.num_rows}")
    )
    return (
        class_logits.select("model")
        .distinct()
        .join(best_checkpoints, "model", "left")
        .join(classification_scores(common_predictions, ["model"]), "model", "left")
        .selectExpr(
            *CHECKPOINT_KEY,
            "coalesce(contracts, 0) AS contracts",
            "accuracy",
            "macro_f1",
        )
    )
