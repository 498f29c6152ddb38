"""Run a job: ``python -m clausemill COMMAND --help`` lists its options.

Model options take ``package.module:factory``, a zero-argument function that returns the model.
"""

import argparse
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clausemill.commands import build_command_parser, run_command
from clausemill.functions.text import SlidingWindow
from clausemill.models.generators import ClauseLineGenerator, SourceListGenerator
from clausemill.models.hashing import HashingEncoder
from clausemill.models.interfaces import Encoder
from clausemill.models.words import SimilaritySpanModel
from clausemill.operators.baseline import BaselineModel
from clausemill.operators.chunks import CHUNK
from clausemill.operators.contracts import CONTRACT_KEY, IS_TRAINING, MIN_CLASS_SIZE
from clausemill.operators.inference import BATCH_SIZE
from clausemill.operators.packing import ARTICLES_PER_FILE
from clausemill.operators.questions import (
    get_evaluation_paragraphs,
    take_first_articles,
)
from clausemill.operators.reliability import (
    CONFIDENCE_LEVEL,
    MIN_OUTAGE_REQUESTS,
    compare_language_models,
    detect_service_outages,
)
from clausemill.operators.search import DEFAULT_TOP_K
from clausemill.operators.splits import NUM_FOLDS, SEED, VALIDATION_SHARE
from clausemill.operators.windows import QA_WINDOW
from clausemill.plans import (
    answer,
    classify,
    datasets,
    export,
    extract,
    finetune,
    index,
    reconcile,
    relevance,
    resume,
)
from clausemill.plans import corpus as loading
from clausemill.plans.generation import DEFAULT_LIMITS, CallLimits
from clausemill.queries.inputs import Inputs
from clausemill.sources.collection import DEFAULT_COLLECTION, open_collection
from clausemill.sources.deliveries import (
    read_deliveries,
    read_delivery_list,
    stream_deliveries,
)
from clausemill.sources.store import StoredTable
from clausemill.streaming.answers import answer_question_stream, answer_backlog
from clausemill.streaming.corpus import ingest_corpus
from clausemill.streaming.replay import stream_table
from clausemill.streaming.runner import AVAILABLE_NOW, StreamOptions
from clausemill.streaming.search import update_index

COMMANDS: list[Callable[..., DataFrame | None]] = []
CONCURRENCY = DEFAULT_LIMITS.concurrency
SWEEP_SECONDS = AVAILABLE_NOW.sweep_seconds
QUESTIONS_SCHEMA = "query_id bigint, question string"

OPTION_HELP = {
    "deliveries": "folder of JSON files, with a subfolder per corpus such as train and test",
    "corpus": "folder of tables, as import-articles, load-contracts or load-files makes it",
    "tables": "folder of tables",
    "output": "folder for the results",
    "model": "folder of the saved model",
    "files": "CORPUS=PATH pairs with commas between them, or a folder whose files are each a corpus",
    "steps_per_epoch": "batches into which an epoch deals the contracts; each is one pass of the cluster",
    "collections": "folder that holds collections",
    "questions": "Parquet file or folder",
    "strict": "end with an error at a missing or invalid file or a failed call, instead of only listing it",
    "root": "folder that the listed paths are relative to",
    "delivery_list": "text file with one path per line, or a table NAME.parquet with the column path",
    "replies": "Parquet log of calls, with the columns of llm_replies",
    "min_requests": "least number of different requests that must fail without a success between them",
    "baseline": "logged model to test the others against; without it, the one with the most correct answers",
    "generators": "package.module:factory, a function from the name of a logged model to its generator",
    "sweep_seconds": "least time between two searches of the folder for empty files",
    "concurrency": "most calls to the generator at once",
    "max_articles": "use only this many training articles, from the start of the corpus",
    "split_by_contract": "keep all questions of a contract on the same side",
    "waves": "store the chunks in this many steps, so that a restart keeps the finished ones",
    "interval": "time between batches, such as '1 minute'; without it, catch up and stop",
    **dict.fromkeys(
        ["tokenizer", "encoder", "classifier", "span_model", "generator"],
        "package.module:factory",
    ),
}


def command(function: Callable) -> Callable:
    """Register a function as a CLI command. Its parameters become options, parsed by their type annotations."""
    COMMANDS.append(function)
    return function


def supplied(factory: str) -> object:
    return pkgutil.resolve_name(factory)()


def named_files(text: str) -> dict[str, str] | str:
    """Parse ``train=a.json,test=b.json`` into a mapping; treat any other value as a directory path."""
    pairs = [pair.partition("=") for pair in text.split(",")]
    is_mapping = all(path and "/" not in corpus for corpus, _, path in pairs)
    return {corpus: path for corpus, _, path in pairs} if is_mapping else text


@command
def import_articles(
    spark: SparkSession, deliveries: str, corpus: str, strict: bool = False
):
    """Load a directory of JSON files, with one subdirectory per corpus, into the articles table."""
    return (
        loading.import_articles(spark, deliveries, corpus, strict)
        .groupBy("corpus")
        .count()
    )


@command
def load_contracts(
    spark: SparkSession,
    deliveries: str,
    output: str,
    min_class_size: int = MIN_CLASS_SIZE,
    strict: bool = False,
):
    """Load a directory of JSON files into a table of full contracts, labelled by type."""
    contracts = loading.load_contracts(
        spark, deliveries, output, min_class_size, strict=strict
    )
    return contracts.groupBy("corpus", "contract_type").count()


@command
def load_files(
    spark: SparkSession,
    files: named_files,
    output: str,
    min_class_size: int = MIN_CLASS_SIZE,
    strict: bool = False,
):
    """Load one JSON file per corpus, such as train=a.json,test=b.json, into a table of labelled contracts."""
    contracts = loading.load_named_files(
        spark, files, output, min_class_size, strict=strict
    )
    return contracts.groupBy("corpus", "contract_type", "kept").count()


@command
def merge_deliveries(spark: SparkSession, corpus: str, deliveries: str, output: str):
    """Upsert a directory of JSON files into the contract table, initialising it from the corpus if needed."""
    if not loading.contract_table(spark, output).exists():
        loading.init_contract_table(Inputs(spark, corpus).read("articles"), output)
    merged = loading.upsert_deliveries(read_deliveries(spark, deliveries), output)
    return merged.select(*CONTRACT_KEY, "action").distinct().groupBy("action").count()


@command
def reconcile_deliveries(
    spark: SparkSession,
    root: str,
    delivery_list: str,
    output: str,
    strict: bool = False,
):
    """Reconcile a manifest with a directory tree, load the listed files, and count missing and unlisted files."""
    report = reconcile.reconcile_deliveries(
        root, read_delivery_list(spark, delivery_list), output, strict
    )
    return report.groupBy("status").count()


@command
def export_corpus(
    spark: SparkSession,
    corpus: str,
    output: str,
    articles_per_file: int = ARTICLES_PER_FILE,
):
    """Export articles as JSON corpus files, print the export directory, and report counts of dropped records."""
    export.export_corpus(
        Inputs(spark, corpus).spread("articles"), output, articles_per_file
    )
    print(export.get_export_folder(spark, output))
    return StoredTable(spark, f"{output}/dropped").read()


@command
def train_baseline(
    spark: SparkSession,
    corpus: str,
    model: str,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
):
    """Train and save the bag-of-words classifier, and report its metrics."""
    return classify.train_baseline(Inputs(spark, corpus).labelled(), model, folds, seed)


@command
def tune_baseline(spark: SparkSession, corpus: str, model: str, seed: int = SEED):
    """Evaluate three regularisation strengths and save the best classifier."""
    return classify.tune_baseline(Inputs(spark, corpus).training(), model, seed=seed)


@command
def predict(spark: SparkSession, corpus: str, model: str, output: str):
    """Classify every contract with a saved bag-of-words classifier."""
    predictions = BaselineModel.load(classify.model_table(spark, model)).predict(
        Inputs(spark, corpus).contracts()
    )
    return StoredTable(spark, f"{output}/predictions").replace(predictions)


@command
def evaluate_classifiers(
    spark: SparkSession,
    corpus: str,
    model: str,
    output: str,
    tokenizer: supplied = None,
    classifier: supplied = None,
    batch_size: int = BATCH_SIZE,
):
    """Compare the saved bag-of-words classifier with a sequence classifier on the test corpus."""
    inputs = Inputs(spark, corpus)
    classifier_args = (
        (tokenizer or inputs.tokenizer(), classifier)
        if classifier
        else inputs.classifier()
    )
    return classify.evaluate_classifiers(
        inputs.labelled("test"), model, *classifier_args, output, batch_size
    )


@command
def prepare_classifier_dataset(
    spark: SparkSession,
    corpus: str,
    output: str,
    validation_share: float = VALIDATION_SHARE,
    seed: int = SEED,
    tokenizer: supplied = None,
):
    """Write tokenized training and validation sets for a sequence classifier."""
    inputs = Inputs(spark, corpus)
    examples = datasets.prepare_classifier_dataset(
        inputs.training(),
        tokenizer or inputs.tokenizer(),
        output,
        validation_share,
        seed,
    )
    return examples.groupBy("split").count()


@command
def prepare_qa_dataset(
    spark: SparkSession,
    corpus: str,
    output: str,
    window_length: int = QA_WINDOW.size,
    overlap: int = QA_WINDOW.overlap,
    seed: int = SEED,
    split_by_contract: bool = False,
    tokenizer: supplied = None,
):
    """Write span-labelled training and validation windows for a clause extractor."""
    inputs = Inputs(spark, corpus)
    window = SlidingWindow(window_length, overlap)
    articles = inputs.spread("articles")
    tokenizer = tokenizer or inputs.tokenizer()
    windows = datasets.prepare_qa_dataset(
        articles,
        tokenizer,
        output,
        window,
        seed,
        inputs.clause_types(),
        split_by_contract,
    )
    return windows.groupBy("split").count()


@command
def train_head(
    spark: SparkSession,
    corpus: str,
    model: str,
    encoder: supplied = None,
    steps_per_epoch: int = finetune.HEAD_SCHEDULE.steps_per_epoch,
):
    """Train a linear classifier on a frozen encoder, save the best checkpoint and report per-epoch metrics."""
    schedule = replace(finetune.HEAD_SCHEDULE, steps_per_epoch=steps_per_epoch)
    finetune.fit_head(
        Inputs(spark, corpus).training(),
        encoder or _load_encoder(spark, corpus),
        model,
        schedule,
    )
    return StoredTable(spark, f"{model}/history").read()


@command
def classify_deliveries(
    spark: SparkSession,
    model: str,
    deliveries: str,
    output: str,
    corpus: str = None,
    encoder: supplied = None,
):
    """Classify the contracts in a directory of JSON files with the model saved by train-head."""
    files = read_deliveries(spark, deliveries)
    return finetune.classify_deliveries(
        files, encoder or _load_encoder(spark, corpus), model, output
    )


@command
def extract_clauses(
    spark: SparkSession,
    corpus: str,
    output: str,
    generator: supplied = None,
    concurrency: int = CONCURRENCY,
    strict: bool = False,
    max_articles: int = None,
):
    """Extract each annotated clause with a language model and score the responses."""
    paragraphs = _load_evaluation_paragraphs(Inputs(spark, corpus), max_articles)
    limits = CallLimits(concurrency, strict=strict)
    extract.extract_clauses(
        paragraphs, generator or ClauseLineGenerator(), output, limits
    )
    return StoredTable(spark, f"{output}/accuracy").read()


@command
def resume_extractions(
    spark: SparkSession,
    corpus: str,
    replies: str,
    output: str,
    generators: pkgutil.resolve_name,
    concurrency: int = CONCURRENCY,
    strict: bool = False,
):
    """Send each logged model its unanswered requests, then score all of its responses."""
    call_log = spark.read.parquet(replies)
    paragraphs = Inputs(spark, corpus).evaluated()
    resume.resume_extractions(
        call_log, paragraphs, generators, output, CallLimits(concurrency, strict=strict)
    )
    return StoredTable(spark, f"{output}/accuracy").read()


@command
def find_outages(
    spark: SparkSession,
    replies: str,
    output: str,
    min_requests: int = MIN_OUTAGE_REQUESTS,
):
    """List each logged model's outages and the number of requests they left unanswered."""
    outages = detect_service_outages(spark.read.parquet(replies), min_requests)
    return StoredTable(spark, f"{output}/outages").replace(outages)


@command
def compare_models(
    spark: SparkSession,
    corpus: str,
    replies: str,
    output: str,
    baseline: str = None,
    confidence: float = CONFIDENCE_LEVEL,
):
    """Score the logged models on all pairs, including unanswered ones, and test each against a baseline."""
    call_log = spark.read.parquet(replies)
    paragraphs = Inputs(spark, corpus).evaluated()
    comparison = compare_language_models(call_log, paragraphs, baseline, confidence)
    return StoredTable(spark, f"{output}/model_comparison").replace(comparison)


@command
def evaluate_extractors(
    spark: SparkSession,
    corpus: str,
    output: str,
    tokenizer: supplied = None,
    span_model: supplied = None,
    generator: supplied = None,
    concurrency: int = CONCURRENCY,
    strict: bool = False,
    max_articles: int = None,
):
    """Compare a span model with a language model, which is skipped if no generator is given."""
    inputs = Inputs(spark, corpus)
    limits = CallLimits(concurrency, strict=strict)
    models = (
        tokenizer or inputs.tokenizer(),
        span_model or SimilaritySpanModel(inputs.encoder()),
        generator,
    )
    return extract.evaluate_extractors(
        _load_evaluation_paragraphs(inputs, max_articles), *models, output, limits
    )


@command
def review_contracts(
    spark: SparkSession,
    corpus: str,
    output: str,
    tokenizer: supplied = None,
    classifier: supplied = None,
    generator: supplied = None,
    concurrency: int = CONCURRENCY,
    strict: bool = False,
):
    """Classify every contract and extract each tracked clause, without using annotations."""
    inputs = Inputs(spark, corpus)
    limits = CallLimits(concurrency, strict=strict)
    classifier_args = (
        (tokenizer or inputs.tokenizer(), classifier)
        if classifier
        else inputs.classifier()
    )
    models = (*classifier_args, generator or ClauseLineGenerator())
    categories = (inputs.contract_types(), inputs.clause_types())
    return extract.review_contracts(
        inputs.contracts(), *models, output, *categories, limits
    )


@command
def build_index(
    spark: SparkSession,
    corpus: str,
    collections: str,
    name: str = DEFAULT_COLLECTION,
    chunk_size: int = CHUNK.size,
    overlap: int = CHUNK.overlap,
    encoder: supplied = None,
    waves: int = 1,
    refresh: bool = False,
):
    """Add the labelled training contracts to a collection; with --refresh, also replace and delete stale chunks."""
    window = SlidingWindow(chunk_size, overlap)
    contracts = Inputs(spark, corpus).training()
    encoder = encoder or _load_encoder(spark, corpus)
    if refresh:
        return (
            index.refresh_index(contracts, encoder, collections, name, window)
            .groupBy("action")
            .count()
        )
    return (
        index.build_index(contracts, encoder, collections, name, window, waves)
        .groupBy("contract_type")
        .count()
    )


@command
def reembed(
    spark: SparkSession,
    collections: str,
    name: str = DEFAULT_COLLECTION,
    corpus: str = None,
    encoder: supplied = None,
):
    """Re-embed a collection's stored texts with a different encoder."""
    chunks = index.reembed_collection(
        spark, encoder or _load_encoder(spark, corpus), collections, name
    )
    return chunks.groupBy("contract_type").count()


@command
def search(
    spark: SparkSession,
    collections: str,
    question: str,
    hits: int = DEFAULT_TOP_K,
    name: str = DEFAULT_COLLECTION,
    corpus: str = None,
    encoder: supplied = None,
):
    """Show the chunks most similar to a question."""
    encoder = encoder or _load_encoder(spark, corpus)
    return answer.search_text(
        question,
        open_collection(spark, collections, name, encoder).read(),
        encoder,
        hits,
    )


@command
def ask(
    spark: SparkSession,
    collections: str,
    question: str,
    hits: int = DEFAULT_TOP_K,
    name: str = DEFAULT_COLLECTION,
    corpus: str = None,
    encoder: supplied = None,
    generator: supplied = None,
):
    """Answer a question from a collection and show the source passages."""
    models = (
        encoder or _load_encoder(spark, corpus),
        generator or SourceListGenerator(),
    )
    response = answer.ask(spark, question, collections, *models, name, hits).first()
    for rank, (source, passage) in enumerate(
        zip(response.sources, response.previews), start=1
    ):
        print(f"{rank}. {source}: {passage}")
    print(f"Answer: {response.answer}")


@command
def answer_questions(
    spark: SparkSession,
    collections: str,
    questions: str,
    output: str,
    name: str = DEFAULT_COLLECTION,
    corpus: str = None,
    encoder: supplied = None,
    generator: supplied = None,
    concurrency: int = CONCURRENCY,
    strict: bool = False,
):
    """Answer a Parquet table of (query_id, question) from a collection, citing the sources."""
    questions_df = spark.read.schema(QUESTIONS_SCHEMA).parquet(questions)
    models = (
        encoder or _load_encoder(spark, corpus),
        generator or SourceListGenerator(),
    )
    limits = CallLimits(concurrency, strict=strict)
    return answer.answer_questions(
        questions_df, collections, *models, output, name, limits=limits
    )


@command
def evaluate_search(
    spark: SparkSession,
    corpus: str,
    questions: str,
    output: str,
    encoder: supplied = None,
    hits: int = DEFAULT_TOP_K,
):
    """Compare keyword and vector search over the training contracts, using questions that mention a clause."""
    inputs = Inputs(spark, corpus)
    questions_df = spark.read.schema(QUESTIONS_SCHEMA).parquet(questions)
    articles = inputs.read("articles").where(IS_TRAINING)
    encoder = encoder or _load_encoder(spark, corpus)
    categories = (inputs.contract_types(), inputs.clause_types())
    return relevance.evaluate_search(
        articles,
        questions_df,
        encoder,
        output,
        *categories,
        hits,
        inputs.tasks("articles"),
    )


@command
def watch_questions(
    spark: SparkSession,
    collections: str,
    questions: str,
    output: str,
    name: str = DEFAULT_COLLECTION,
    corpus: str = None,
    encoder: supplied = None,
    generator: supplied = None,
    concurrency: int = CONCURRENCY,
    strict: bool = False,
    interval: str = None,
):
    """Answer each question in a stream of Parquet files once, retrying failed calls."""
    stream = stream_table(spark, questions, "search_questions")
    encoder = encoder or _load_encoder(spark, corpus)
    collection = open_collection(spark, collections, name, encoder)
    limits = CallLimits(concurrency, strict=strict)
    job_args = (
        stream,
        collection,
        encoder,
        generator or SourceListGenerator(),
        output,
        DEFAULT_TOP_K,
        limits,
    )
    if interval is None:
        return answer_backlog(*job_args)
    answer_question_stream(*job_args, StreamOptions(interval)).awaitTermination()


@command
def watch_deliveries(
    spark: SparkSession,
    deliveries: str,
    output: str,
    interval: str = None,
    sweep_seconds: float = SWEEP_SECONDS,
):
    """Append articles from a stream of JSON files to a table, exactly once."""
    files = stream_deliveries(spark, deliveries)
    options = StreamOptions(interval, sweep_seconds=sweep_seconds)
    ingest_corpus(files, output, options=options, watched=deliveries).awaitTermination()


@command
def watch_index(
    spark: SparkSession,
    deliveries: str,
    collections: str,
    name: str = DEFAULT_COLLECTION,
    corpus: str = None,
    encoder: supplied = None,
    interval: str = None,
    sweep_seconds: float = SWEEP_SECONDS,
):
    """Keep a collection in sync with the latest delivered version of each contract."""
    files = stream_deliveries(spark, deliveries)
    encoder = encoder or _load_encoder(spark, corpus)
    options = StreamOptions(interval, sweep_seconds=sweep_seconds)
    update_index(
        files, encoder, collections, name, options=options, watched=deliveries
    ).awaitTermination()


@command
def query(spark: SparkSession, name: str, tables: str, output: str = None):
    """Run a predefined query by name, such as search.knn_join, and optionally save the result."""
    result = pkgutil.resolve_name(f"clausemill.queries.{name}")(spark, tables)
    return StoredTable(spark, output).replace(result) if output else result


@command
def locate(spark: SparkSession, table: str, compact: bool = False):
    """Print a stored table's current data paths, optionally compacting it first."""
    stored_table = StoredTable(spark, table)
    if compact:
        stored_table.compact()
    print(*stored_table.locations(), sep="\n")


def _load_evaluation_paragraphs(inputs: Inputs, max_articles: int | None) -> DataFrame:
    if max_articles is None:
        return inputs.evaluated()
    sample = take_first_articles(
        inputs.read("articles").where(IS_TRAINING), max_articles
    )
    return get_evaluation_paragraphs(sample, inputs.clause_types())


def _load_encoder(spark: SparkSession, corpus: str | None) -> Encoder:
    """Load the corpus's word-vector encoder, falling back to ``HashingEncoder``, which needs no weights."""
    inputs = Inputs(spark, corpus) if corpus else None
    return (
        inputs.encoder() if inputs and inputs.has("token_vocab") else HashingEncoder()
    )


def build_parser() -> argparse.ArgumentParser:
    return build_command_parser("clausemill", __doc__, COMMANDS, OPTION_HELP)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)
