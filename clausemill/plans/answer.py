"""Retrieval-augmented question answering over a collection."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.functions.prompts import build_answer_request, format_question_message
from clausemill.functions.text import preview
from clausemill.models.interfaces import Encoder, Generator
from clausemill.operators.search import (
    DEFAULT_TOP_K,
    search_chunks,
    with_retrieved_context,
)
from clausemill.plans.generation import (
    DEFAULT_LIMITS,
    CallLimits,
    GenerationResult,
    generate,
    store_results_by_status,
)
from clausemill.runtime import materialize, new_scratch_path
from clausemill.sources.collection import DEFAULT_COLLECTION, open_collection
from clausemill.sources.store import StoredTable

HIT_PREVIEW_CHARS = 200
ANSWER_COLUMNS = ["query_id", "question", "chunk_ids", "context", "answer"]


def search_text(
    question: str, chunks: DataFrame, encoder: Encoder, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` nearest chunks for a single question, with a preview of each."""
    hits = search_chunks(
        _question_to_df(chunks.sparkSession, question), chunks, encoder, k
    )
    return hits.select(
        "rank",
        "chunk_id",
        "filename",
        preview("text", HIT_PREVIEW_CHARS).alias("preview"),
        "distance",
    )


def ask(
    spark: SparkSession,
    question: str,
    collection_folder: str,
    encoder: Encoder,
    generator: Generator,
    name: str = DEFAULT_COLLECTION,
    k: int = DEFAULT_TOP_K,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row with the ``question``, ``answer`` and the ranked hits' ``chunk_ids``, ``sources`` and ``previews``."""
    questions = _question_to_df(spark, question)
    chunks = open_collection(spark, collection_folder, name, encoder).read()
    hits = materialize(
        search_chunks(questions, chunks, encoder, k).fillna("", ["filename", "text"])
    )
    passage = F.struct(
        "rank", "filename", preview("text", HIT_PREVIEW_CHARS).alias("preview")
    )
    previews = hits.groupBy("query_id").agg(
        F.sort_array(F.collect_list(passage)).alias("shown")
    )
    questions_with_context = with_retrieved_context(questions, hits).join(
        previews, "query_id", "left"
    )
    calls_table = StoredTable(spark, new_scratch_path(spark, "calls"))
    run = _generate_answers(
        questions_with_context, generator, calls_table, replace(limits, concurrency=1)
    )
    return run.checked().selectExpr(
        "question",
        "chunk_ids",
        "coalesce(shown.filename, array()) AS sources",
        "coalesce(shown.preview, array()) AS previews",
        "answer",
    )


def answer_from_chunks(
    questions: DataFrame,
    chunks: DataFrame,
    encoder: Encoder,
    generator: Generator,
    calls_table: StoredTable,
    k: int = DEFAULT_TOP_K,
    limits: CallLimits = DEFAULT_LIMITS,
) -> GenerationResult:
    """Answer each non-null question, returning ``ANSWER_COLUMNS``, an ``answered`` flag and an ``error`` on failure."""
    return _generate_answers(
        with_retrieved_context(questions, search_chunks(questions, chunks, encoder, k)),
        generator,
        calls_table,
        limits,
    )


def answer_questions(
    questions: DataFrame,
    collection_folder: str,
    encoder: Encoder,
    generator: Generator,
    output: str,
    name: str = DEFAULT_COLLECTION,
    k: int = DEFAULT_TOP_K,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Answer the questions whose ``query_id`` is not in ``output/answers`` yet.

    Questions whose call fails are written to ``output/unfinished`` and retried on the next run. Returns the rows of
    both tables with an ``answered`` flag.
    """
    spark = questions.sparkSession
    chunks = open_collection(spark, collection_folder, name, encoder).read()
    answers_table = StoredTable(spark, f"{output}/answers")
    if answers_table.exists():
        questions = questions.join(
            answers_table.read().select("query_id"), "query_id", "left_anti"
        )
    calls_table = StoredTable(spark, f"{output}/calls")
    run = answer_from_chunks(
        questions, chunks, encoder, generator, calls_table, k, limits
    )
    results = run.checked().select(*ANSWER_COLUMNS, "answered")
    return store_results_by_status(
        results,
        "answered",
        run,
        answers_table,
        StoredTable(spark, f"{output}/unfinished"),
    )


def _question_to_df(spark: SparkSession, question: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.col("id").alias("query_id"), F.lit(question).alias("question")
    )


def _generate_answers(
    questions_with_context: DataFrame,
    generator: Generator,
    calls_table: StoredTable,
    limits: CallLimits,
) -> GenerationResult:
    message = format_question_message(F.col("question"), F.col("context"))
    prompts = questions_with_context.withColumns(
        {"text": message, "topics": F.array(F.lit("answer"))}
    )
    run = generate(
        prompts,
        lambda _, text: build_answer_request(text),
        generator,
        calls_table,
        limits,
    )
    return replace(
        run, rows=run.rows.withColumnRenamed("reply", "answer").drop("topic")
    )
