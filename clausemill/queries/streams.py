"""Queries that replay a table through a streaming job in several micro-batches and return the job's stored output."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clausemill.models.generators import SourceListGenerator
from clausemill.operators.deliveries import (
    validate_files,
    explode_delivered_articles,
    with_article_metadata,
)
from clausemill.queries.inputs import Inputs
from clausemill.runtime import new_scratch_path
from clausemill.sources.collection import open_collection
from clausemill.sources.deliveries import FILES_PER_BATCH, stream_deliveries
from clausemill.sources.store import StoredTable
from clausemill.streaming import answers, corpus, replies, search
from clausemill.streaming.replay import REPLAY_BATCHES, replay, replay_options
from clausemill.streaming.runner import StreamOptions

_STATELESS = StreamOptions(light_checkpoints=True)


def stream_ingest_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivery folder as a stream and return the labelled articles with paragraph and question counts."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "ingest")
    delivery_dir, n_files = inputs.delivery_folder()
    if n_files:
        files = stream_deliveries(
            spark,
            delivery_dir,
            min(math.ceil(n_files / REPLAY_BATCHES), FILES_PER_BATCH),
        )
        stream = corpus.ingest_corpus(
            files, output, inputs.contract_types(), _STATELESS, delivery_dir
        )
        articles = _result(spark, stream, f"{output}/delivered")
    else:
        # A stream with no input files never creates its output table.
        articles = with_article_metadata(
            explode_delivered_articles(validate_files(inputs.read("corpus_files")))
        )
    return articles.drop("exported_at", "paragraphs")


def stream_index_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Update a collection from streamed deliveries and return each chunk with its current version's source file."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "collections")
    files = replay(inputs, "corpus_files")
    types = inputs.contract_types()
    search.update_index(
        files, inputs.encoder(), output, contract_types=types, options=_STATELESS
    ).awaitTermination()
    return search.chunks_with_source_file(spark, output)


def stream_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running counts of articles and contracts per corpus and contract type."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "counts")
    articles = replay(inputs, "articles")
    options = replay_options(inputs, "articles")
    stream = corpus.count_classes(
        articles, output, inputs.contract_types(), options=options
    )
    return _result(spark, stream, f"{output}/class_counts")


def stream_classify_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each incoming article's contract type and flag mismatches with the type derived from its title."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "predictions")
    stream = corpus.classify_articles(
        replay(inputs, "articles"),
        *inputs.classifier(),
        output,
        inputs.contract_types(),
    )
    return _result(spark, stream, f"{output}/predictions")


def stream_latest_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest successful reply per language model and request."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "replies")
    stream = replies.upsert_latest_replies(
        replay(inputs, "llm_replies"), output, replay_options(inputs, "llm_replies")
    )
    return _result(spark, stream, f"{output}/latest_replies")


def stream_daily_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute call counts, failure counts and extraction accuracy per language model and day."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "accuracy")
    calls = replay(inputs, "llm_replies")
    options = replay_options(inputs, "llm_replies")
    stream = replies.monitor_accuracy(calls, inputs.evaluated(), output, options)
    return _result(spark, stream, f"{output}/daily_accuracy")


def stream_rag_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each incoming question and include the IDs of the retrieved chunks."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "answers")
    collection = open_collection(spark, inputs.collection_folder())
    questions = replay(inputs, "search_questions")
    answered = answers.answer_backlog(
        questions, collection, inputs.encoder(), SourceListGenerator(), output
    )
    return answered.select("query_id", "chunk_ids", "answer")


def _result(spark: SparkSession, stream: StreamingQuery, table: str) -> DataFrame:
    stream.awaitTermination()
    return StoredTable(spark, table).read()
