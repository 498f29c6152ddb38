"""Jobs that extract clauses with a language model or a span model, and score the predictions."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.answers import matches_gold, is_not_found_reply
from clausemill.functions.common import typed_literal
from clausemill.functions.keywords import title_type
from clausemill.functions.prompts import extraction_request, flatten_request
from clausemill.functions.text import SlidingWindow, preview
from clausemill.models.interfaces import (
    Generator,
    SequenceClassifier,
    SpanModel,
    Tokenizer,
)
from clausemill.operators.chunks import PIECE, split_contracts, split_texts
from clausemill.operators.contracts import CONTRACT_KEY, Contracts
from clausemill.operators.inference import BATCH_SIZE, classify_contracts, extract_spans
from clausemill.operators.metrics import extraction_scores
from clausemill.operators.questions import (
    PARAGRAPH_KEY,
    QUESTION_KEY,
    REQUEST_KEY,
    distinct_question_clauses,
    fits_context_limit,
    explode_by_clause,
    explode_by_question,
)
from clausemill.operators.replies import get_pending_requests
from clausemill.operators.skew import salted_left_join
from clausemill.plans.generation import (
    DEFAULT_LIMITS,
    CallLimits,
    GenerationResult,
    generate,
    store_results_by_status,
)
from clausemill.runtime import materialize
from clausemill.sources.store import StoredTable
from clausemill.taxonomy import CLAUSE_TYPES, CONTRACT_TYPES, NOT_FOUND, UNKNOWN

RESULT_PREVIEW_CHARS = 100

log = logging.getLogger(__name__)


def write_requests(paragraphs: DataFrame, output: str) -> DataFrame:
    """Write one chat request per paragraph and queried clause as JSON Lines, for a batch inference service."""
    request = extraction_request(F.col("clause"), F.col("context")).alias("request")
    requests = (
        explode_by_clause(paragraphs)
        .select(*REQUEST_KEY, request)
        .select(*REQUEST_KEY, "request.*")
    )
    stored = StoredTable(paragraphs.sparkSession, f"{output}/requests").replace(
        requests, file_format="json"
    )
    return stored.select(
        *REQUEST_KEY,
        *flatten_request(F.struct("messages", "temperature", "max_tokens")),
    )


def write_pending_requests(
    replies: DataFrame, paragraphs: DataFrame, output: str
) -> DataFrame:
    """Write the unanswered requests for each model in the reply log, partitioned by model."""
    pending = get_pending_requests(replies, paragraphs)
    stored = StoredTable(replies.sparkSession, f"{output}/pending").replace(
        pending, partition_by=["model"]
    )
    # Spark reads an empty-string partition value back as null.
    return stored.fillna("", "model")


def extract_clauses(
    paragraphs: DataFrame,
    generator: Generator,
    output: str,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Extract every clause that the paragraphs have a question about, and write ``results`` and ``accuracy``.

    A question whose request failed keeps its row, with a null ``predicted`` and ``correct``, and counts as unanswered.
    """
    spark = paragraphs.sparkSession
    evaluated = _with_correct_flag(
        _generate_answers(paragraphs, generator, output, limits)
    )
    previews = (
        preview(name, RESULT_PREVIEW_CHARS).alias(name)
        for name in ("gold", "predicted")
    )
    truncated = evaluated.select(*QUESTION_KEY, "clause", "correct", *previews)
    results = StoredTable(spark, f"{output}/results").replace(truncated)
    StoredTable(spark, f"{output}/accuracy").replace(extraction_scores(results))
    return results


def evaluate_extractors(
    paragraphs: DataFrame,
    tokenizer: Tokenizer,
    span_model: SpanModel,
    generator: Generator | None,
    output: str,
    limits: CallLimits = DEFAULT_LIMITS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Evaluate the ``span`` model and the ``llm`` on the same questions, and write the ``comparison`` table.

    Without a generator, the LLM is marked as ``skipped``. A cached prediction is reused only if the model name,
    question and context match, and is scored against the current annotation.
    Both models receive all question-context pairs; those whose LLM call failed count as ``unanswered`` for the LLM.
    """
    spark = paragraphs.sparkSession
    spans = _get_or_compute_span_predictions(
        paragraphs, tokenizer, span_model, batch_size, f"{output}/span_predictions"
    )
    predictions = spans.withColumn("model", F.lit("span"))
    if generator is None:
        log.warning("No generator was given, so the language model is skipped.")
    else:
        answers = _generate_answers(paragraphs, generator, output, limits)
        answers = StoredTable(spark, f"{output}/llm_predictions").replace(answers)
        predictions = predictions.unionByName(answers.withColumn("model", F.lit("llm")))
    evaluated = _with_correct_flag(predictions)
    scores = extraction_scores(
        evaluated,
        ["model"],
        groups=spark.sql("VALUES ('span'), ('llm') AS models(model)"),
    )
    is_skipped = (F.col("model") == "llm") & F.lit(generator is None)
    return StoredTable(spark, f"{output}/comparison").replace(
        scores.withColumn("skipped", is_skipped)
    )


def extract_from_long_paragraphs(
    paragraphs: DataFrame,
    generator: Generator,
    output: str,
    limits: CallLimits = DEFAULT_LIMITS,
    window: SlidingWindow = PIECE,
) -> DataFrame:
    """Chunk paragraphs that are too long for one request, and keep the first extraction of each queried clause.

    ``predicted`` is null for a clause until the requests for all chunks have been answered.
    """
    long_paragraphs = paragraphs.where(~fits_context_limit(window.size))
    texts = long_paragraphs.select(
        *PARAGRAPH_KEY,
        distinct_question_clauses().alias("topics"),
        F.col("context").alias("text"),
    )
    extractions = _select_first_extractions(
        _run_extraction(
            split_texts(texts, window), generator, output, limits
        ).checked(),
        PARAGRAPH_KEY,
    )
    predicted = F.when(F.col("answered"), F.coalesce("wording", F.lit(NOT_FOUND)))
    return extractions.withColumn("predicted", predicted).drop("wording", "answered")


def review_contracts(
    contracts: Contracts,
    tokenizer: Tokenizer,
    classifier: SequenceClassifier,
    generator: Generator,
    output: str,
    contract_types: Sequence[str] = CONTRACT_TYPES,
    clause_types: Sequence[str] = CLAUSE_TYPES,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Classify each contract, extract every tracked clause from its full text, and append to ``output/review``.

    No annotations are required. The classifier is a fallback for titles that name no type, and contracts
    already in the table are skipped. A contract with a failed request is written to ``output/unfinished``
    instead and retried on the next run. Returns the rows of both tables with a ``finished`` flag.
    """
    review_table = StoredTable(contracts.spark, f"{output}/review")
    if review_table.exists():
        contracts = _filter_unreviewed(contracts, review_table.read())
    contracts = contracts.with_key("title_type", title_type("filename", contract_types))

    chunks = split_contracts(contracts).withColumn(
        "topics", typed_literal(list(clause_types), "array<string>")
    )
    run = _run_extraction(chunks, generator, output, limits)
    extractions = _select_first_extractions(
        run.checked(), [*CONTRACT_KEY, "title_type"]
    )
    is_unknown_type = F.col("title_type") == UNKNOWN
    predicted_types = classify_contracts(
        contracts.where(is_unknown_type), tokenizer, classifier
    ).select(*CONTRACT_KEY, "predicted")
    results = extractions.join(predicted_types, CONTRACT_KEY, "left").select(
        *CONTRACT_KEY,
        "clause",
        F.when(is_unknown_type, F.col("predicted"))
        .otherwise(F.col("title_type"))
        .alias("contract_type"),
        F.when(is_unknown_type, "model").otherwise("title").alias("type_source"),
        "wording",
        F.bool_and("answered")
        .over(Window.partitionBy(*CONTRACT_KEY))
        .alias("finished"),
    )
    return store_results_by_status(
        results,
        "finished",
        run,
        review_table,
        StoredTable(contracts.spark, f"{output}/unfinished"),
    )


def question_prediction_columns() -> list[Column]:
    """Return columns that explode the ``questions`` on a request's clause and add ``predicted`` (null if unanswered)."""
    predicted = F.when(F.col("answered"), F.coalesce("reply", F.lit("")))
    return [
        F.expr("inline(filter(questions, qa -> qa.clause = topic))"),
        predicted.alias("predicted"),
    ]


def _filter_unreviewed(contracts: Contracts, review_results: DataFrame) -> Contracts:
    """Exclude reviewed contracts. An oversized contract's parts share a title, so their join is salted to avoid skew."""
    reviewed = (
        review_results.select(*CONTRACT_KEY)
        .distinct()
        .withColumn("reviewed", F.lit(True))
    )
    parts = contracts.parts
    if parts is not None:
        parts = (
            salted_left_join(parts, reviewed, CONTRACT_KEY, "position")
            .where("reviewed IS NULL")
            .drop("reviewed")
        )
    return Contracts(contracts.whole.join(reviewed, CONTRACT_KEY, "left_anti"), parts)


def _with_correct_flag(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn(
        "correct", matches_gold(F.col("gold"), F.col("predicted"))
    )


def _run_extraction(
    inputs: DataFrame, generator: Generator, output: str, limits: CallLimits
) -> GenerationResult:
    call_log = StoredTable(inputs.sparkSession, f"{output}/calls")
    return generate(inputs, extraction_request, generator, call_log, limits)


def _generate_answers(
    paragraphs: DataFrame, generator: Generator, output: str, limits: CallLimits
) -> DataFrame:
    questions = F.expr(
        "transform(questions, qa -> struct(qa.qa_pos, qa.clause, qa.gold)) AS questions"
    )
    topics = distinct_question_clauses().alias("topics")
    inputs = paragraphs.select(
        *PARAGRAPH_KEY, questions, F.col("context").alias("text"), topics
    )
    return (
        _run_extraction(inputs, generator, output, limits)
        .checked()
        .select(*PARAGRAPH_KEY, *question_prediction_columns())
    )


def _select_first_extractions(
    chunk_replies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    reply = F.col("reply")
    extraction = F.when(
        (reply != "") & ~is_not_found_reply(reply),
        F.struct("piece_no", reply.alias("wording")),
    )
    return (
        chunk_replies.groupBy(*keys, F.col("topic").alias("clause"))
        .agg(
            (F.max("piece_no") + 1).alias("n_pieces"),
            F.when(F.bool_and("answered"), F.min(extraction)).alias("find"),
            F.bool_and("answered").alias("answered"),
        )
        .select(*keys, "clause", "n_pieces", "find.*", "answered")
    )


def _get_or_compute_span_predictions(
    paragraphs: DataFrame,
    tokenizer: Tokenizer,
    model: SpanModel,
    batch_size: int,
    path: str,
) -> DataFrame:
    """Return the paragraphs' span predictions, computing and appending only those missing from the table."""
    table = StoredTable(paragraphs.sparkSession, path)
    hash_input = F.struct(
        F.lit(f"{model.name} {tokenizer.name}"),
        "context",
        "questions.qa_pos",
        "questions.question",
    )
    paragraphs = paragraphs.withColumn("input_id", F.sha2(F.to_json(hash_input), 256))
    cache_key = [*PARAGRAPH_KEY, "input_id"]
    questions = materialize(
        explode_by_question(paragraphs).select(*cache_key, "qa_pos", "clause", "gold")
    )
    uncached = (
        paragraphs.join(table.read().select(*cache_key), cache_key, "left_anti")
        if table.exists()
        else paragraphs
    )
    new_predictions = extract_spans(
        uncached.drop("input_id"), tokenizer, model, batch_size
    ).drop("clause", "gold")
    table.append(new_predictions.join(questions.drop("clause", "gold"), QUESTION_KEY))
    return questions.join(table.read(), [*cache_key, "qa_pos"]).drop("input_id")
