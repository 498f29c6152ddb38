"""Queries for clause extraction and extractor evaluation."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from clausemill.models.generators import ClauseLineGenerator, FlakyGenerator
from clausemill.models.words import SimilaritySpanModel, WordTokenizer
from clausemill.operators import inference, reliability, replies, span_scores
from clausemill.operators.questions import flatten_paragraphs
from clausemill.plans import extract as jobs
from clausemill.plans import resume
from clausemill.plans.generation import STRICT_LIMITS, CallLimits, GenerationError
from clausemill.queries.guards import in_small_batches
from clausemill.queries.inputs import Inputs
from clausemill.runtime import new_scratch_path, run_concurrently
from clausemill.sources.store import StoredTable


def extraction_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one chat request per paragraph and clause for a batch API."""
    return jobs.write_requests(
        Inputs(spark, folder).evaluated(), new_scratch_path(spark, "requests")
    )


@in_small_batches
def extract_clauses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the generator on each evaluation pair and score its answer against the gold answer."""
    paragraphs = Inputs(spark, folder).evaluated()
    return jobs.extract_clauses(
        paragraphs, ClauseLineGenerator(), new_scratch_path(spark, "extraction")
    )


@in_small_batches
def extract_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the span model's prediction for each evaluation pair."""
    inputs = Inputs(spark, folder)
    paragraphs, encoder = run_concurrently(spark, inputs.evaluated, inputs.encoder)
    return inference.extract_spans(
        paragraphs, encoder.tokenizer, SimilaritySpanModel(encoder)
    ).drop("gold")


@in_small_batches
def extract_spans_anywhere(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clause question's gold answer and the span model's prediction over all context windows."""
    inputs = Inputs(spark, folder)
    paragraphs, encoder = run_concurrently(spark, inputs.asked, inputs.encoder)
    return inference.extract_spans_all_windows(
        paragraphs, encoder.tokenizer, SimilaritySpanModel(encoder)
    )


@in_small_batches
def evaluate_extractors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute span model and generator accuracy on the same pairs, per clause and overall."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "evaluation")
    paragraphs, encoder = run_concurrently(spark, inputs.evaluated, inputs.encoder)
    models = (encoder.tokenizer, SimilaritySpanModel(encoder), ClauseLineGenerator())
    return jobs.evaluate_extractors(
        paragraphs, *models, output_path, STRICT_LIMITS
    ).drop("unanswered", "skipped")


@in_small_batches
def extract_long_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract clauses from paragraphs too long for one request by splitting them into chunks."""
    paragraphs = Inputs(spark, folder).asked()
    return jobs.extract_from_long_paragraphs(
        paragraphs, ClauseLineGenerator(), new_scratch_path(spark, "extraction")
    )


@in_small_batches
def review_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each contract and extract the text of each tracked clause without using annotations."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "review")
    contracts, (tokenizer, classifier) = run_concurrently(
        spark, inputs.contracts, inputs.classifier
    )
    models = (tokenizer, classifier, ClauseLineGenerator())
    categories = (inputs.contract_types(), inputs.clause_types())
    return jobs.review_contracts(
        contracts, *models, output_path, *categories, STRICT_LIMITS
    ).drop("finished")


def decode_span(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the logged logits of each question's first window into answer text."""
    return span_scores.decode_first_windows(
        *_read_logits_and_paragraphs(spark, folder), WordTokenizer()
    )


def decode_all_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the logged logits into each question's highest-scoring answer across all its windows."""
    return span_scores.decode_best_spans(
        *_read_logits_and_paragraphs(spark, folder), WordTokenizer()
    )


def select_span_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the logged span model's validation loss per epoch and flag the best epoch."""
    return span_scores.compute_loss_per_epoch(
        *_read_logits_and_paragraphs(spark, folder), WordTokenizer()
    )


def answer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Score each logged LLM's latest reply to each pair using lenient and strict matching."""
    return replies.evaluate_replies(*_read_replies_and_paragraphs(spark, folder))


def extraction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each logged LLM's accuracy per clause and overall, with counts of hallucinated and missed clauses."""
    return replies.compute_reply_accuracy(*_read_replies_and_paragraphs(spark, folder))


def accuracy_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute extraction accuracy with 95% confidence intervals from an article-level bootstrap."""
    return replies.bootstrap_accuracy_intervals(answer_match(spark, folder))


def reply_grounding(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each logged LLM follows the instruction to quote the contract."""
    inputs = Inputs(spark, folder)
    return replies.compute_reply_grounding(
        inputs.read("llm_replies"), flatten_paragraphs(inputs.spread("articles"))
    )


@in_small_batches
def compare_extractors(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often the logged span model and each logged LLM fail on the same questions."""
    return replies.compare_with_spans(
        answer_match(spark, folder), decode_span(spark, folder)
    )


def pending_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the requests that each logged LLM has not answered yet."""
    return jobs.write_pending_requests(
        *_read_replies_and_paragraphs(spark, folder), new_scratch_path(spark, "work")
    )


@in_small_batches
def resume_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Send pending requests to a flaky generator and return each logged model's answer to each pair.

    A model with no successful replies is simulated as still down: its pairs are marked unanswered and its run failed.
    """
    (reply_log, paragraphs), output_path = _read_replies_and_paragraphs(
        spark, folder
    ), new_scratch_path(spark, "resumed")
    available_models = replies.list_logged_models(reply_log.where("status = 'ok'"))

    def create_generator(model: str) -> FlakyGenerator:
        return FlakyGenerator(model, is_down=model not in available_models)

    with suppress(GenerationError):
        resume.resume_extractions(
            reply_log,
            paragraphs,
            create_generator,
            output_path,
            CallLimits(pause_seconds=0, give_up_after=None),
        )
    return StoredTable(spark, f"{output_path}/results").read()


def service_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each logged LLM's outages, with the recovery time, if any, and the number of unanswered requests."""
    return reliability.detect_service_outages(Inputs(spark, folder).read("llm_replies"))


def compare_language_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test each logged model's accuracy against the best model's, with lower and upper bounds for failed calls."""
    return reliability.compare_language_models(
        *_read_replies_and_paragraphs(spark, folder)
    )


def extraction_cost_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute call counts, token usage, cost and latency percentiles per logged LLM and month."""
    return replies.compute_monthly_usage(Inputs(spark, folder).read("llm_replies"))


def _read_logits_and_paragraphs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return inputs.read("span_logits"), inputs.asked()


def _read_replies_and_paragraphs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return inputs.read("llm_replies"), inputs.evaluated()
