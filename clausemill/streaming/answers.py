"""Streaming question answering, with a retry queue for failed model calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clausemill.models.interfaces import Encoder, Generator
from clausemill.operators.search import DEFAULT_TOP_K
from clausemill.plans.answer import ANSWER_COLUMNS, answer_from_chunks
from clausemill.plans.generation import DEFAULT_LIMITS, CallLimits, GenerationError
from clausemill.runtime import materialize
from clausemill.sources.store import StoredTable
from clausemill.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamOptions,
    start,
    with_heartbeat,
)

MAX_BACKOFF_BATCHES = 64


def answer_question_stream(
    questions: DataFrame,
    collection: StoredTable,
    encoder: Encoder,
    generator: Generator,
    output: str,
    k: int = DEFAULT_TOP_K,
    limits: CallLimits = DEFAULT_LIMITS,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Answer questions from the collection's current snapshot, appending to ``output/answers`` exactly once.

    A question whose call fails is queued in ``output/unanswered`` with its ``attempts`` and last ``error``. It is
    retried with exponential backoff (1, 2, 4, up to ``MAX_BACKOFF_BATCHES`` batches) and whenever the stream starts.
    Batches run even if no new questions arrive.

    The stream fails once ``limits.give_up_after`` consecutive questions have failed, counted across batches, or on
    the first failure in strict mode. The retry queue is committed first, so no questions are lost on restart.
    """
    spark = questions.sparkSession
    answers, calls, queue = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("answers", "calls", "unanswered")
    )
    batch_id_at_start = queue.notes().get("batch")

    def process_batch(batch: MicroBatch) -> None:
        queue_state = queue.notes()
        is_first_batch = queue_state.get("batch") == batch_id_at_start
        is_due = F.lit(is_first_batch) | (F.col("due_batch") <= batch.number)
        pending_questions = materialize(_get_pending_questions(batch, queue, answers))
        due = pending_questions.where(is_due)
        deferred = pending_questions.where(~is_due)
        if not is_first_batch and due.isEmpty():
            return

        run = answer_from_chunks(
            due, collection.read(), encoder, generator, calls, k, limits
        )
        answers.append(run.rows.where("answered").select(*ANSWER_COLUMNS), batch.stamp)
        consecutive_failures = (
            0 if run.tally.answered else queue_state.get("failures_in_a_row", 0)
        )
        if run.tally.failed:
            failed = due.drop("error").join(
                run.rows.where("NOT answered").select("query_id", "error"), "query_id"
            )
            deferred = deferred.unionByName(_schedule_retries(failed, batch.number))
            consecutive_failures += (
                failed.where("attempts = 0").count() if run.fault else 0
            )
        stats = {
            "successes": queue_state.get("successes", 0) + run.tally.answered,
            "failures_in_a_row": consecutive_failures,
        }
        # Commit the queue last, so a replayed batch sees the same queue and skips the questions already answered.
        queue.replace(deferred, notes=batch.stamp | stats | {"fault": run.fault})
        if run.fault and (limits.strict or consecutive_failures >= limits.patience):
            raise GenerationError(run.fault)

    return start(
        with_heartbeat(questions.select("query_id", "question")),
        process_batch,
        queue,
        options,
    )


def answer_backlog(
    questions: DataFrame,
    collection: StoredTable,
    encoder: Encoder,
    generator: Generator,
    output: str,
    k: int = DEFAULT_TOP_K,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run ``answer_question_stream`` on all available questions and return all stored answers.

    Like a batch job, this raises if at least one call was made and none succeeded.
    """
    answers, queue = (
        StoredTable(questions.sparkSession, f"{output}/{name}")
        for name in ("answers", "unanswered")
    )
    previous_successes = queue.notes().get("successes", 0)
    answer_question_stream(
        questions, collection, encoder, generator, output, k, limits
    ).awaitTermination()
    queue_state = queue.notes()
    if queue_state["fault"] and queue_state["successes"] == previous_successes:
        raise GenerationError(queue_state["fault"])
    return answers.read()


def _get_pending_questions(
    batch: MicroBatch, queue: StoredTable, answers: StoredTable
) -> DataFrame:
    """Return the new and queued questions. Stored answers are read only on replay, to exclude answered questions."""
    retry_defaults = (
        "0 AS attempts",
        "string(NULL) AS error",
        f"bigint({batch.number}) AS due_batch",
    )
    new_questions = batch.rows.where("question IS NOT NULL").selectExpr(
        "query_id", "question", *retry_defaults
    )
    pending = new_questions.union(queue.read()) if queue.exists() else new_questions
    return (
        pending
        if batch.is_new_to(answers)
        else pending.join(answers.read(), "query_id", "left_anti")
    )


def _schedule_retries(failed: DataFrame, batch_id: int) -> DataFrame:
    backoff = F.least(F.pow(2, "attempts"), F.lit(MAX_BACKOFF_BATCHES)).cast("bigint")
    return failed.withColumns(
        {"attempts": F.col("attempts") + 1, "due_batch": batch_id + backoff}
    )
