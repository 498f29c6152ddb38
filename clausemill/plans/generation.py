"""Run language model inference over a table, with one call per distinct request.

Calls are slow and cost money, and Spark may recompute any part of a plan, so replies are persisted to a call log
before they are used. The log is keyed by request content: identical texts are deduplicated into one call, a restart
sends only unanswered requests, and a changed text or prompt triggers a new call.

A persistently failing request does not block others. It stays in the result as unanswered and is recorded in a table
next to the log. Service outages are detected from counts aggregated across all tasks, never by a single task.
"""

import logging
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clausemill.functions.batches import iter_with_memory_release, slices
from clausemill.functions.prompts import flatten_request
from clausemill.models.interfaces import Generator
from clausemill.operators.skew import salted_left_join
from clausemill.runtime import materialize, new_scratch_path
from clausemill.sources.store import StoredTable

NOT_SENT_ERROR = "not sent, because the run was stopped"

_TEXT_TOPIC_KEY = ["text_id", "topic"]
_CALL_LOG_ARROW_TYPE = pa.struct(
    {
        "text_id": pa.string(),
        "topic": pa.string(),
        "reply": pa.string(),
        "error": pa.string(),
    }
)
_CALL_RESULT_ARROW_TYPE = pa.struct(
    [
        *_CALL_LOG_ARROW_TYPE,
        pa.field("known_bad", pa.bool_()),
        pa.field("gave_up", pa.bool_()),
    ]
)
_CALL_RESULT_SCHEMA = "text_id string, topic string, reply string, error string, known_bad boolean, gave_up boolean"

log = logging.getLogger(__name__)


class GenerationError(RuntimeError):
    """The service appears to be down, or a call failed in strict mode. Replies received so far are persisted."""


@dataclass(frozen=True)
class CallLimits:
    """At most ``concurrency`` calls run at once, each tried up to ``attempts`` times with exponential backoff.

    Replies are persisted after each batch (wave) of about ``texts_per_wave`` texts, which bounds data loss on a crash.
    A task stops when ``give_up_after`` consecutive texts fail for the first time. If any call in the batch succeeded,
    its unsent requests are redistributed; otherwise the run aborts. With None, all are sent regardless of failures.
    With ``strict``, a task stops at its first failed request, and the run aborts once that batch is persisted.
    """

    concurrency: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0
    texts_per_wave: int = 100_000
    strict: bool = False
    give_up_after: int | None = 10

    def __post_init__(self):
        if min(self.concurrency, self.attempts, self.texts_per_wave, self.patience) < 1:
            raise ValueError(
                "Concurrency, attempts, texts per wave and failures in a row must each be at least 1."
            )

    @property
    def patience(self) -> float:
        """The number of consecutive failed texts at which a task stops."""
        return (
            1
            if self.strict
            else math.inf if self.give_up_after is None else self.give_up_after
        )


DEFAULT_LIMITS = CallLimits()
STRICT_LIMITS = CallLimits(strict=True)


@dataclass(frozen=True)
class Tally:
    """Success and failure counts for sent requests, aggregated across all tasks.

    ``news`` counts failures that may indicate a service outage. It excludes known-bad requests, which have already
    failed in a run where the service was healthy.
    """

    answered: int = 0
    failed: int = 0
    news: int = 0
    error: str | None = None

    def __add__(self, other: "Tally") -> "Tally":
        counts = (
            self.answered + other.answered,
            self.failed + other.failed,
            self.news + other.news,
        )
        return Tally(*counts, other.error or self.error)


@dataclass(frozen=True)
class GenerationResult:
    """The result of a run: one row per request, call counts in ``tally``, and a ``fault`` message if the run failed."""

    rows: DataFrame
    tally: Tally
    fault: str | None

    def checked(self) -> DataFrame:
        """Return the rows, or raise ``GenerationError`` if the run failed."""
        if self.fault:
            raise GenerationError(self.fault)
        return self.rows


def generate(
    inputs: DataFrame,
    build_request: Callable[[Column, Column], Column],
    generator: Generator,
    call_log: StoredTable,
    limits: CallLimits = DEFAULT_LIMITS,
) -> GenerationResult:
    """Send ``build_request(topic, text)`` for every row's ``text`` and each of its ``topics``.

    Topics come from a short fixed list, such as the clause types; a text is shuffled once for all of them.
    The result has the other columns of ``inputs`` with one row per ``topic``, an ``answered`` flag, and
    the ``reply`` or last ``error``. Failed requests are also recorded in ``failed_requests_table(call_log)``.

    The run fails if no call succeeded, however few were made. The exception is a restart with only known-bad
    requests remaining, which completes normally with the replies from earlier runs. The run also fails if the
    service goes down mid-run, or if any call fails in strict mode.
    """
    template = F.to_json(build_request(F.lit(""), F.lit("")))
    text_id = F.sha2(F.concat(F.lit(generator.name), template, "text"), 256)
    keyed_inputs = inputs.withColumns(
        {"text_id": text_id, "row_no": F.monotonically_increasing_id()}
    )
    observation = Observation()
    inputs = materialize(keyed_inputs.observe(observation, F.count("*").alias("texts")))
    failures_table = failed_requests_table(call_log)
    n_batches = max(math.ceil(observation.get["texts"] / limits.texts_per_wave), 1)
    has_prior_failures = failures_table.exists()
    known_bad = (
        failures_table.read().where("known_bad").select(*_TEXT_TOPIC_KEY, "known_bad")
        if has_prior_failures
        else None
    )
    stats = Tally()
    for batch_no, batch in enumerate(
        _split_into_batches(inputs, call_log, n_batches), start=1
    ):
        batch_stats, was_aborted = _send_batch(
            batch, build_request, generator, call_log, limits, known_bad
        )
        stats += batch_stats
        log.info(
            "Stored wave %d of %d from %s: %d failures.",
            batch_no,
            n_batches,
            generator.name,
            batch_stats.failed,
        )
        if was_aborted:
            break

    is_service_healthy = stats.answered > 0 and not was_aborted
    outcomes = _read_successful_replies(call_log).withColumn("answered", F.lit(True))
    if failures_table.exists():
        failures = failures_table.read()
        unresolved = failures.drop("text").fillna(is_service_healthy, "known_bad")
        texts = inputs.select("text_id", "text")
        # A run sends each request once, so only a prior run's failure can have a reply or a text missing from the input.
        if has_prior_failures:
            unresolved = unresolved.join(outcomes, _TEXT_TOPIC_KEY, "left_anti")
            texts = texts.union(failures.select("text_id", "text").dropna().distinct())
        errors = failures_table.replace(_join_request_texts(unresolved, texts)).select(
            *_TEXT_TOPIC_KEY, "error"
        )
        outcomes = outcomes.unionByName(errors, allowMissingColumns=True)
    results = _join_outcomes(inputs.drop("text"), outcomes).fillna(False, "answered")
    error = F.when(~F.col("answered"), F.coalesce("error", F.lit(NOT_SENT_ERROR)))
    results = results.withColumn("error", error).drop("text_id", "row_no")
    if not stats.failed:
        return GenerationResult(results, stats, None)

    summary = f"{stats.failed:,} of {stats.failed + stats.answered:,} requests to {generator.name} failed"
    message = f"{summary} ({stats.error}); see {failures_table.folder.path}."
    if was_aborted or (
        not stats.answered and (stats.news or results.where("answered").isEmpty())
    ):
        return GenerationResult(results, stats, message)
    log.warning("%s They stay unanswered, and the next run tries them again.", message)
    return GenerationResult(results, stats, None)


def failed_requests_table(call_log: StoredTable) -> StoredTable:
    """Return the table of sent but unanswered requests, with their ``text``, ``topic`` and last ``error``.

    A request is ``known_bad`` once it has failed in a run where the service was healthy. That flag and the text
    are populated at the end of a run.
    """
    return StoredTable(call_log.spark, f"{call_log.folder.path}_failed")


def store_results_by_status(
    results: DataFrame,
    flag_col: str,
    run: GenerationResult,
    finished_table: StoredTable,
    unfinished_table: StoredTable,
) -> DataFrame:
    """Append results where ``flag_col`` is true to ``finished_table``; overwrite ``unfinished_table`` with the rest.

    Returns the rows of both tables with the flag column. ``unfinished_table`` is not created until a request fails.
    """
    has_unfinished = run.tally.failed or unfinished_table.exists()
    results = materialize(results) if has_unfinished else results
    finished_table.append(results.where(flag_col).drop(flag_col))
    stored = finished_table.read().withColumn(flag_col, F.lit(True))
    if has_unfinished:
        stored = stored.union(
            unfinished_table.replace(
                results.where(~F.col(flag_col)).drop(flag_col)
            ).withColumn(flag_col, F.lit(False))
        )
    return stored


def _read_successful_replies(call_log: StoredTable) -> DataFrame:
    """Read the call log, excluding failed calls, which are logged with a non-null ``error``."""
    return call_log.read().where("error IS NULL")


def _join_outcomes(inputs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per input and ``topic`` with its outcome, if any. Each input is shuffled once for all topics."""
    outcome_list = F.collect_list(
        F.struct("topic", "reply", "error", "answered")
    ).alias("outcomes")
    joined = salted_left_join(
        inputs,
        outcomes.groupBy("text_id").agg(outcome_list),
        ["text_id"],
        salt_by="row_no",
    )
    topic_outcome = F.expr("get(filter(outcomes, outcome -> outcome.topic = topic), 0)")
    exploded = joined.withColumn("topic", F.explode("topics")).withColumn(
        "outcome", topic_outcome
    )
    return exploded.select(
        "topic",
        *inputs.drop("topics").columns,
        "outcome.reply",
        "outcome.error",
        "outcome.answered",
    )


def _join_request_texts(failures: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``text`` to each failed request. A text is shuffled once for all its topics, and its rows stay adjacent."""
    texts = texts.dropDuplicates(["text_id"])
    failures_by_text = failures.groupBy("text_id").agg(
        F.collect_list(F.struct("topic", "error", "known_bad")).alias("requests")
    )
    exploded = failures_by_text.join(texts, "text_id", "left").select(
        "text_id", "text", F.inline("requests")
    )
    return exploded.select(*_TEXT_TOPIC_KEY, "text", "error", "known_bad")


def _get_pending_texts(inputs: DataFrame, call_log: StoredTable) -> DataFrame:
    """Return distinct texts with their unanswered ``topics`` and a ``history`` map of failed topic to ``known_bad``."""
    pending = inputs.groupBy("text_id").agg(
        F.first("text").alias("text"),
        F.expr("array_distinct(flatten(collect_set(sort_array(topics)))) AS topics"),
    )
    if call_log.exists():
        pending = _exclude_requests(pending, _read_successful_replies(call_log))
    if not (failures_table := failed_requests_table(call_log)).exists():
        return pending.withColumn("history", F.lit(None).cast("map<string, boolean>"))
    history = F.expr(
        "map_from_entries(collect_list(struct(topic, known_bad IS TRUE))) AS history"
    )
    return pending.join(
        failures_table.read().groupBy("text_id").agg(history), "text_id", "left"
    )


def _exclude_requests(texts: DataFrame, requests: DataFrame) -> DataFrame:
    joined = texts.join(
        requests.groupBy("text_id").agg(F.collect_set("topic").alias("done")),
        "text_id",
        "left",
    )
    remaining = joined.withColumn(
        "topics", F.array_except("topics", F.coalesce("done", F.array()))
    )
    return remaining.where("size(topics) > 0").drop("done")


def _split_into_batches(
    inputs: DataFrame, call_log: StoredTable, n_batches: int
) -> Iterator[DataFrame]:
    """Yield the pending texts in ``n_batches`` batches. Deduplication and batching share a single shuffle."""
    if n_batches == 1:
        yield _get_pending_texts(inputs, call_log)
        return
    spark = inputs.sparkSession
    pending = _get_pending_texts(inputs, call_log).withColumn(
        "wave", _text_batch_id(spark, n_batches)
    )
    staged = StoredTable(spark, new_scratch_path(spark, "requests")).replace(
        pending, partition_by=["wave"]
    )
    yield from (
        staged.where(F.col("wave") == batch_id) for batch_id in range(n_batches)
    )


def _text_batch_id(spark: SparkSession, n_batches: int) -> Column:
    """Assign batch ids by equal, contiguous ranges of shuffle partitions, so that each task writes to few batches."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_expr = f"bigint(pmod(hash(text_id), {n_partitions})) * {n_batches} + pmod(xxhash64(text_id), {n_batches})"
    return F.expr(f"({bucket_expr}) DIV {n_partitions}")


def _send_batch(
    batch: DataFrame,
    build_request: Callable[[Column, Column], Column],
    generator: Generator,
    call_log: StoredTable,
    limits: CallLimits,
    known_bad: DataFrame | None,
) -> tuple[Tally, bool]:
    """Send a batch and persist its outcomes. Returns the call counts and whether the run must abort."""
    batch_stats = Tally()
    while True:
        # Repartitioning by text_id itself could leave the texts in the few partitions that Spark coalesced upstream.
        partitioned = batch.repartition(
            limits.concurrency, F.crc32("text_id")
        ).withColumn("topic", F.explode("topics"))
        partitioned = partitioned.withColumn(
            "known_bad", F.col("history")[F.col("topic")]
        )
        requests = partitioned.select(
            *_TEXT_TOPIC_KEY,
            "known_bad",
            *flatten_request(build_request(F.col("topic"), F.col("text"))),
        )
        observation = Observation()
        outcomes = _call_generator(requests, generator, limits).observe(
            observation,
            F.expr("count_if(error IS NULL) AS answered"),
            F.expr("count(error) AS failed"),
            F.expr("count_if(error IS NOT NULL AND known_bad IS NOT TRUE) AS news"),
            F.expr("max(error) AS error"),
            F.expr("bool_or(gave_up) AS gave_up"),
        )
        logged = call_log.append(outcomes.select(*_CALL_LOG_ARROW_TYPE.names))
        metrics = dict(observation.get)
        stopped_early = metrics.pop("gave_up")
        stats = Tally(**metrics)
        batch_stats += stats
        if stats.failed:
            _record_failures(
                logged.where("error IS NOT NULL"),
                known_bad,
                failed_requests_table(call_log),
            )
        if not stopped_early or limits.strict or not stats.answered:
            return batch_stats, bool(stopped_early)
        batch = materialize(_exclude_requests(batch, logged))


def _record_failures(
    failures: DataFrame, known_bad: DataFrame | None, failures_table: StoredTable
) -> None:
    """Upsert failed requests. For new failures, ``known_bad`` stays null until the end of the run."""
    if known_bad is None:
        failures = failures.withColumn("known_bad", F.lit(None).cast("boolean"))
    else:
        failures = failures.join(known_bad, _TEXT_TOPIC_KEY, "left")
    failures_table.merge(
        failures.selectExpr(
            *_TEXT_TOPIC_KEY, "string(NULL) AS text", "error", "known_bad"
        ),
        on=_TEXT_TOPIC_KEY,
    )


def _call_generator(
    requests: DataFrame, generator: Generator, limits: CallLimits
) -> DataFrame:
    def call_with_retries(
        system_prompt: str, user_prompt: str, temperature: float, max_tokens: int
    ) -> tuple[str | None, str | None]:
        """Return ``(reply, None)`` on success, or ``(None, last_error)`` if every attempt fails."""
        messages = [
            {"role": "system", "content": system_prompt},
            {"role": "user", "content": user_prompt},
        ]
        for attempt in range(limits.attempts):
            if attempt:
                time.sleep(limits.pause_seconds * 2 ** (attempt - 1))
            try:
                return generator.reply(messages, temperature, max_tokens), None
            except Exception as exc:
                last_error = repr(exc)
        return None, last_error

    def send_requests(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        consecutive_failures = set()
        failure_threshold = limits.patience
        # Prompts use up to four times as much memory as Python strings, so convert only a small slice at a time.
        for batch_slice in (
            batch_slice
            for batch in iter_with_memory_release(record_batches)
            for batch_slice in slices(batch.columns, len(batch))
        ):
            outcomes = []
            columns = (
                column.to_numpy(zero_copy_only=False).tolist() for column in batch_slice
            )
            for text_id, topic, known_bad, *request_args in zip(*columns):
                if len(consecutive_failures) >= failure_threshold:
                    break
                reply, error = call_with_retries(*request_args)
                if error is None:
                    consecutive_failures.clear()
                elif known_bad is None or limits.strict:
                    consecutive_failures.add(text_id)
                outcomes.append(
                    (
                        text_id,
                        topic,
                        reply,
                        error,
                        known_bad,
                        len(consecutive_failures) >= failure_threshold,
                    )
                )
            yield pa.RecordBatch.from_struct_array(
                pa.array(outcomes, _CALL_RESULT_ARROW_TYPE)
            )

    return requests.mapInArrow(send_requests, _CALL_RESULT_SCHEMA)
