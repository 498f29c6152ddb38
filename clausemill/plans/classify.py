"""Jobs that train, tune and compare contract classifiers.

They take labelled contracts, and use the corpora named ``train`` and ``test``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal
from clausemill.models.interfaces import SequenceClassifier, Tokenizer
from clausemill.operators.baseline import (
    BaselineModel,
    fit_and_cross_validate,
    fit_baseline,
    fit_candidates,
    predict_candidates,
)
from clausemill.operators.contracts import IS_TEST, IS_TRAINING, Contracts
from clausemill.operators.inference import BATCH_SIZE, classify_contracts
from clausemill.operators.labels import Labels
from clausemill.operators.metrics import (
    classification_report,
    classification_scores,
    mark_best,
)
from clausemill.operators.splits import (
    NUM_FOLDS,
    SEED,
    TRAIN,
    VALIDATION,
    validation_split,
)
from clausemill.operators.terms import Bags
from clausemill.runtime import run_concurrently
from clausemill.sources.store import StoredTable

C_VALUES = (0.1, 1.0, 10.0)
_PREDICTION_COLUMNS = ("filename", "contract_type AS truth", "predicted", "probability")


def model_table(spark: SparkSession, model_folder: str) -> StoredTable:
    return StoredTable(spark, f"{model_folder}/model")


def fit_and_save_baseline(
    contracts: Contracts, model_folder: str, c: float = 1.0
) -> StoredTable:
    """Fit the baseline on the training corpus and save it without generating reports."""
    table = model_table(contracts.spark, model_folder)
    fit_baseline(Bags.of(contracts.where(IS_TRAINING)).materialized(), c).save(table)
    return table


def train_baseline(
    contracts: Contracts, model_folder: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Train the baseline, saving it only after its cross-validation (``cv``) and holdout (``test``) report is written."""
    spark = contracts.spark
    bags = Bags.of(contracts.where(f"{IS_TRAINING} OR {IS_TEST}")).materialized()
    train_bags = bags.where(IS_TRAINING)
    labels, (model, out_of_fold) = run_concurrently(
        spark,
        lambda: Labels.fit(bags.names()),
        lambda: fit_and_cross_validate(train_bags, folds, seed),
    )
    predictions_by_stage = {
        "cv": out_of_fold,
        "test": model.predict(bags.where(IS_TEST)),
    }
    report = classification_report(
        _union_predictions(predictions_by_stage, "stage"), ["stage"], labels.names
    )
    stored_report = StoredTable(spark, f"{model_folder}/report").replace(report)
    model.save(model_table(spark, model_folder))
    return stored_report


def tune_baseline(
    contracts: Contracts,
    model_folder: str,
    c_values: Sequence[float] = C_VALUES,
    seed: int = SEED,
) -> DataFrame:
    """Fit one candidate per C on 80% of the training corpus, and save the best by macro F1 on the held-out 20%."""
    spark = contracts.spark
    train_bags = Bags.of(contracts.where(IS_TRAINING)).materialized()
    split_bags = train_bags.with_key(
        "split",
        validation_split(train_bags.names(), ["filename"], "contract_type", seed=seed),
    )
    split_assignments, models = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{model_folder}/split").replace(split_bags.names()),
        lambda: fit_candidates(split_bags.where(F.col("split") == TRAIN), c_values),
    )
    candidates = {f"{c:g}": model for c, model in zip(c_values, models)}
    validation_bags = split_bags.where(F.col("split") == VALIDATION)
    predictions = predict_candidates(candidates, validation_bags).selectExpr(
        "candidate", *_PREDICTION_COLUMNS
    )
    stored_predictions = StoredTable(
        spark, f"{model_folder}/validation_predictions"
    ).replace(predictions)
    n_train = split_assignments.where(F.col("split") == TRAIN).count()
    scores = classification_scores(stored_predictions, ["candidate"]).selectExpr(
        "candidate",
        f"{n_train}L AS n_train",
        "contracts AS n_validation",
        "accuracy",
        "macro_f1",
    )
    ranked = mark_best(scores, F.expr("struct(-macro_f1, double(candidate))"))
    candidates[ranked.where("best").first().candidate].save(
        model_table(spark, model_folder)
    )
    return ranked


def evaluate_classifiers(
    contracts: Contracts,
    model_folder: str | None,
    tokenizer: Tokenizer,
    classifier: SequenceClassifier,
    output: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compare the saved ``baseline`` and a ``sequence`` classifier on the test corpus.

    Writes each model's predictions and per-class report. If ``model_folder`` is None, the
    baseline is listed with null metrics. Raises an error if the folder contains no model.
    """
    spark = contracts.spark
    baseline = (
        None
        if model_folder is None
        else BaselineModel.load(model_table(spark, model_folder))
    )
    test_contracts = contracts.where(IS_TEST).materialized()
    predictions_by_model = {
        "sequence": classify_contracts(
            test_contracts, tokenizer, classifier, batch_size
        )
    }
    if baseline is not None:
        predictions_by_model["baseline"] = baseline.predict(test_contracts)
    predictions = StoredTable(spark, f"{output}/predictions").replace(
        _union_predictions(predictions_by_model, "model"), ["model"]
    )
    StoredTable(spark, f"{output}/report").replace(
        classification_report(predictions, ["model"])
    )
    counts = test_contracts.names().agg(
        F.count("*").alias("contracts"),
        F.count_distinct("contract_type").alias("classes"),
    )
    models = counts.withColumn(
        "model", F.explode(typed_literal(["baseline", "sequence"], "array<string>"))
    )
    scores = classification_scores(predictions, ["model"]).select(
        "model", "accuracy", "macro_f1"
    )
    return models.join(scores, "model", "left")


def _union_predictions(predictions: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Union prediction DataFrames, recording each one's dictionary key in ``tag_col``."""
    tagged = (
        df.withColumn(tag_col, F.lit(name)).selectExpr(tag_col, *_PREDICTION_COLUMNS)
        for name, df in predictions.items()
    )
    return reduce(DataFrame.union, tagged)
