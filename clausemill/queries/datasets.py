"""Queries that prepare training data: labels, splits, token ids and windows."""

from pyspark.sql import DataFrame, SparkSession

from clausemill.models.words import WordTokenizer
from clausemill.operators import splits, tokens, windows
from clausemill.operators.contracts import IS_TRAINING, get_labelled_filenames
from clausemill.operators.questions import QUESTION_KEY, explode_by_question
from clausemill.operators.windows import WINDOW_KEY
from clausemill.plans import datasets as jobs
from clausemill.queries.guards import in_small_batches
from clausemill.queries.inputs import Inputs
from clausemill.runtime import materialize, new_scratch_path, run_concurrently


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric label and balanced class weight of each training contract."""
    filenames = _read_training_filenames(spark, folder)
    labels = jobs.write_label_dictionary(filenames, new_scratch_path(spark, "labels"))
    return labels.encode(filenames).select(
        "filename", "contract_type", "label", "weight"
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the training contracts 80/20, stratified by contract type."""
    filenames = _read_training_filenames(spark, folder)
    return filenames.withColumn(
        "split", splits.validation_split(filenames, ["filename"], "contract_type")
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training contracts to five folds, stratified by contract type."""
    filenames = _read_training_filenames(spark, folder)
    return filenames.withColumn(
        "fold", splits.stratified_folds(filenames, ["filename"], "contract_type")
    )


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split the clause questions 80/20 at the question level."""
    examples = materialize(
        explode_by_question(Inputs(spark, folder).asked()).select(
            *QUESTION_KEY, "clause"
        )
    )
    return examples.withColumn("split", splits.validation_split(examples, QUESTION_KEY))


def grouped_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the clause questions by contract so that training text does not leak into validation."""
    examples = materialize(
        explode_by_question(Inputs(spark, folder).asked()).select(
            *QUESTION_KEY, "title"
        )
    )
    return examples.withColumn("split", splits.grouped_split(examples))


@in_small_batches
def tokenize_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each contract as 512 token ids, with an attention mask and the word count before truncation."""
    inputs = Inputs(spark, folder)
    contracts, tokenizer = run_concurrently(spark, inputs.contracts, inputs.tokenizer)
    return tokens.tokenize_contracts(contracts, tokenizer)


@in_small_batches
def qa_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build overlapping token windows for each clause question, with character offsets for the context words."""
    inputs = Inputs(spark, folder)
    token_windows = windows.qa_windows(inputs.asked(), inputs.tokenizer())
    return token_windows.select(
        *WINDOW_KEY, "input_ids", "n_tokens", "word_starts", "word_ends"
    )


@in_small_batches
def align_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first answer's start and end token positions per window, or (0, 0) if it is not in the window."""
    token_windows = windows.qa_windows(Inputs(spark, folder).asked(), WordTokenizer())
    return token_windows.select(*WINDOW_KEY, "start_position", "end_position")


@in_small_batches
def prepare_classifier_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build training and validation sets for fine-tuning a contract classifier."""
    inputs = Inputs(spark, folder)
    contracts, tokenizer = run_concurrently(spark, inputs.training, inputs.tokenizer)
    return jobs.prepare_classifier_dataset(
        contracts, tokenizer, new_scratch_path(spark, "dataset")
    )


@in_small_batches
def prepare_qa_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build training and validation sets for fine-tuning a clause extractor."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "dataset")
    articles = inputs.spread("articles")
    return jobs.prepare_qa_dataset(
        articles, inputs.tokenizer(), output_path, clause_types=inputs.clause_types()
    )


def _read_training_filenames(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return get_labelled_filenames(
        inputs.read("articles").where(IS_TRAINING), inputs.contract_types()
    ).drop("corpus")
