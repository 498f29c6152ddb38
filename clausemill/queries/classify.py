"""Queries for contract type classification and classifier evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.functions.keywords import title_type
from clausemill.operators import baseline, class_scores, metrics, terms
from clausemill.operators.baseline import BaselineModel
from clausemill.operators.class_scores import CHECKPOINT_KEY
from clausemill.operators.contracts import IS_TEST, IS_TRAINING, group_into_contracts
from clausemill.operators.inference import classify_contracts
from clausemill.operators.labels import InsufficientTrainingDataError, decode_label
from clausemill.operators.terms import Bags
from clausemill.plans import classify as jobs
from clausemill.plans import finetune
from clausemill.queries.guards import empty_if_untrainable
from clausemill.queries.inputs import Inputs
from clausemill.runtime import new_scratch_path, run_concurrently
from clausemill.taxonomy import UNKNOWN


def word_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unigrams and bigrams in each labelled contract."""
    return terms.term_counts(Bags.of(Inputs(spark, folder).labelled())).drop(
        "contract_type"
    )


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20,000 most frequent terms in the training contracts, with their index and IDF."""
    return terms.build_vocabulary_table(Bags.of(Inputs(spark, folder).training()))


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF weights for all labelled contracts using the training vocabulary."""
    bags = Bags.of(Inputs(spark, folder).labelled()).materialized()
    return terms.term_weights(bags, terms.Vocabulary.fit(bags.where(IS_TRAINING))).drop(
        "contract_type"
    )


@empty_if_untrainable("contract_type string, term string, coefficient double")
def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the baseline, and return its coefficients per contract type and term."""
    model_table = jobs.fit_and_save_baseline(
        Inputs(spark, folder).training(), new_scratch_path(spark, "baseline")
    )
    coefficients = model_table.read().select(
        "term", F.posexplode("coefficients").alias("label", "coefficient")
    )
    contract_type = decode_label(F.col("label"), model_table.notes()["labels"])
    return coefficients.select(
        contract_type.alias("contract_type"), "term", "coefficient"
    )


@empty_if_untrainable(
    "filename string, contract_type string, predicted string, probability double"
)
def predict_contract_types(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the baseline, then classify the test contracts."""
    contracts = Inputs(spark, folder).labelled()
    model = BaselineModel.load(
        jobs.fit_and_save_baseline(contracts, new_scratch_path(spark, "baseline"))
    )
    return model.predict(contracts.where(IS_TEST)).drop("corpus")


@empty_if_untrainable(
    "filename string, contract_type string, fold int, predicted string"
)
def cross_val_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline's out-of-fold prediction for each training contract."""
    training = Bags.of(Inputs(spark, folder).training()).materialized()
    return baseline.cross_val_predict(training).select(
        "filename", "contract_type", "fold", "predicted"
    )


@empty_if_untrainable(
    "corpus string, filename string, rank int, suggested string, probability double"
)
def classify_unknown_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline's top three predictions for each contract whose title matches no type."""
    inputs = Inputs(spark, folder)
    unlabelled = inputs.read("articles").where(
        title_type("title", inputs.contract_types()) == UNKNOWN
    )
    return baseline.fit_baseline(Bags.of(inputs.training()).materialized()).suggest(
        group_into_contracts(unlabelled)
    )


@empty_if_untrainable(
    "candidate string, n_train bigint, n_validation bigint, accuracy double, macro_f1 double, best boolean"
)
def tune_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline's validation metrics for three regularisation strengths, flagging the best."""
    return jobs.tune_baseline(
        Inputs(spark, folder).training(), new_scratch_path(spark, "baseline")
    )


@empty_if_untrainable(
    "stage string, label string, precision double, recall double, f1 double, support bigint"
)
def train_baseline_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the baseline and return its cross-validation and holdout metrics per contract type."""
    return jobs.train_baseline(
        Inputs(spark, folder).labelled(), new_scratch_path(spark, "baseline")
    )


def evaluate_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and macro F1 on the test contracts for the saved baseline and the sequence classifier."""
    inputs = Inputs(spark, folder)
    model_path = new_scratch_path(spark, "baseline")
    contracts = inputs.labelled()
    try:
        jobs.fit_and_save_baseline(contracts, model_path)
    except InsufficientTrainingDataError:
        model_path = None
    return jobs.evaluate_classifiers(
        contracts,
        model_path,
        *inputs.classifier(),
        new_scratch_path(spark, "evaluation")
    )


@empty_if_untrainable(
    "filename string, contract_type string, predicted string, epoch_no int"
)
def train_encoder_head(spark: SparkSession, folder: str) -> DataFrame:
    """Train a linear head on the frozen encoder for ten epochs, and classify the test contracts with the best epoch."""
    inputs = Inputs(spark, folder)
    contracts, encoder = run_concurrently(spark, inputs.labelled, inputs.encoder)
    return finetune.train_encoder_head(
        contracts, encoder, new_scratch_path(spark, "head")
    )


@empty_if_untrainable(
    "source_file string, filename string, title_type string, predicted string, epoch_no int"
)
def classify_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the encoder head, then load it in a separate job to classify the delivered contracts."""
    inputs = Inputs(spark, folder)
    model_path = new_scratch_path(spark, "head")
    output = new_scratch_path(spark, "predictions")
    contracts, encoder = run_concurrently(spark, inputs.training, inputs.encoder)
    finetune.fit_head(contracts, encoder, model_path)
    files = inputs.spread("corpus_files")
    predictions = finetune.classify_deliveries(
        files, encoder, model_path, output, inputs.contract_types()
    )
    return predictions.select(
        "source_file", "filename", "title_type", "predicted", "epoch_no"
    )


def classify_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every contract with the sequence classifier, truncating the input to 512 tokens."""
    inputs = Inputs(spark, folder)
    contracts, (tokenizer, classifier) = run_concurrently(
        spark, inputs.contracts, inputs.classifier
    )
    return classify_contracts(contracts, tokenizer, classifier)


def argmax_label(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the logged class scores into predicted types, alongside the type derived from the title."""
    inputs = Inputs(spark, folder)
    return class_scores.decode_scores(
        inputs.read("class_logits"), inputs.contract_types()
    )


def checkpoint_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and macro F1 for each logged classifier and epoch."""
    return metrics.classification_scores(
        _read_logged_predictions(spark, folder), CHECKPOINT_KEY
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and support per contract type for each logged classifier and epoch."""
    return metrics.classification_report(
        _read_logged_predictions(spark, folder), CHECKPOINT_KEY
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each logged classifier and epoch."""
    return metrics.confusion_matrix(
        _read_logged_predictions(spark, folder), CHECKPOINT_KEY
    )


def select_best_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Select the epoch with the highest macro F1 for each logged classifier."""
    return class_scores.select_best_checkpoints(_read_logged_predictions(spark, folder))


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the logged classifiers at their best epochs, using only contracts scored by all of them."""
    inputs = Inputs(spark, folder)
    return class_scores.compare_best_checkpoints(
        inputs.read("class_logits"), inputs.contract_types()
    )


def _read_logged_predictions(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return class_scores.get_evaluable_scores(
        inputs.read("class_logits"), inputs.contract_types()
    )
