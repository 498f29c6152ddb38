"""Test that failed LLM calls are always reported and that a service outage fails the job."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clausemill.functions.prompts import extraction_request
from clausemill.functions.text import SlidingWindow
from clausemill.models.generators import FlakyGenerator
from clausemill.models.hashing import HashingEncoder
from clausemill.models.words import WordTokenizer
from clausemill.plans import answer, extract, index
from clausemill.plans.generation import (
    NOT_SENT_ERROR,
    CallLimits,
    GenerationError,
    failed_requests_table,
    generate,
)
from clausemill.plans.resume import resume_extractions
from clausemill.sources.collection import open_collection
from clausemill.sources.store import StoredTable
from clausemill.streaming.answers import answer_backlog
from clausemill.streaming.replay import stream_table
from tests.builders import (
    FixedGenerator,
    FixedSpanModel,
    RecordingGenerator,
    RefusingGenerator,
    arrow_table,
    asked,
    make_df,
    labelled,
    read_stored_tuples,
    collect_tuples,
)

NO_RETRY_LIMITS = CallLimits(concurrency=2, attempts=1)
QUESTION_SCHEMA = "query_id bigint, question string"


class FailOnceGenerator(RecordingGenerator):
    """Generator that fails only on the first attempt for each message containing ``failing``."""

    def reply(self, messages, temperature, max_tokens):
        try:
            return super().reply(messages, temperature, max_tokens)
        except TimeoutError:
            if self.messages().count(messages[1]["content"]) == 1:
                raise
            return "at last"


@pytest.fixture(scope="module")
def collections(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("collections"))
    index.add_contracts(
        labelled(spark, a="bolts " * 30),
        HashingEncoder(),
        open_collection(spark, folder, create=True),
    )
    return folder


@pytest.fixture
def catch_up(spark, collections, tmp_path, output):
    """Return a function that writes one file (one micro-batch) per question and runs the stream."""
    input_dir = tmp_path / "inbox"
    collection = open_collection(spark, collections)
    input_dir.mkdir()

    def run_stream(
        generator, *questions: str, limits: CallLimits = NO_RETRY_LIMITS
    ) -> list[tuple]:
        for query_id, question in enumerate(
            questions, start=len(list(input_dir.iterdir()))
        ):
            pq.write_table(
                arrow_table([(query_id, question)], QUESTION_SCHEMA),
                input_dir / f"{query_id}.parquet",
            )
            os.utime(input_dir / f"{query_id}.parquet", (query_id + 1e9,) * 2)
        question_stream = stream_table(
            spark, str(input_dir), "search_questions", files_per_batch=1
        )
        answers = answer_backlog(
            question_stream,
            collection,
            HashingEncoder(),
            generator,
            output,
            limits=limits,
        )
        return collect_tuples(answers, "question", "answer")

    return run_stream


def logged(spark, *calls: tuple[str, int, str, str | None]):
    rows = [
        (
            reply_id,
            model,
            article_id,
            0,
            "Governing Law",
            datetime(2025, 1, 1),
            status,
            reply,
        )
        for reply_id, (model, article_id, status, reply) in enumerate(calls)
    ]
    return make_df(spark, rows, "llm_replies")


def test_raises_on_every_run_when_all_calls_fail(spark, output):
    paragraphs = asked(spark, *map(str, range(12)))
    for _ in range(2):
        with pytest.raises(
            GenerationError,
            match="12 of 12 requests to refusing failed .ConnectionError",
        ):
            extract.extract_clauses(
                paragraphs, RefusingGenerator(), output, CallLimits(attempts=1)
            )
    assert (
        read_stored_tuples(spark, f"{output}/calls_failed", "known_bad")
        == [(False,)] * 12
    )
    assert not StoredTable(spark, f"{output}/accuracy").exists()


def test_cached_replies_do_not_mask_outage(spark, tmp_path, output):
    extract.extract_clauses(
        asked(spark, "old"),
        RecordingGenerator(tmp_path / "alive"),
        output,
        NO_RETRY_LIMITS,
    )
    failing_generator = RecordingGenerator(tmp_path / "dead", failing="")
    for _ in range(2):
        with pytest.raises(GenerationError, match="1 of 1 requests"):
            extract.extract_clauses(
                asked(spark, "old", "new"), failing_generator, output, NO_RETRY_LIMITS
            )


def test_requests_skipped_by_circuit_breaker_are_sent_when_other_calls_succeed(
    spark, tmp_path, output
):
    generator = RecordingGenerator(tmp_path / "calls", failing="poison")
    limits = replace(NO_RETRY_LIMITS, give_up_after=1)
    extract.extract_clauses(
        asked(spark, "poison", *map(str, range(40))), generator, output, limits
    )
    assert (
        len(generator.messages()) == 41
        and len(StoredTable(spark, f"{output}/calls").locations()) == 2
    )
    assert ("ALL", 41, 0, 0.0, 1) in read_stored_tuples(spark, f"{output}/accuracy")


def test_evaluation_keeps_all_pairs_and_counts_unanswered(spark, tmp_path, output):
    # Position 8 is the first word of the context.
    models = (
        WordTokenizer(),
        FixedSpanModel("first", 8),
        RecordingGenerator(tmp_path / "calls", failing="poison"),
    )
    scores = extract.evaluate_extractors(
        asked(spark, "Ohio governing law", "poison"), *models, output, NO_RETRY_LIMITS
    )
    actual = collect_tuples(
        scores.where("clause = 'ALL'"), "model", "pairs", "accuracy", "unanswered"
    )
    assert actual == [("llm", 2, 1.0, 1), ("span", 2, 0.5, 0)]


def test_long_contract_with_failed_chunk_returns_null_instead_of_not_found(
    spark, tmp_path, output
):
    paragraphs = asked(spark, "x" * 30 + "poison", "y" * 30)
    generator = RecordingGenerator(tmp_path / "calls", failing="poison")
    predictions = extract.extract_from_long_paragraphs(
        paragraphs, generator, output, NO_RETRY_LIMITS, SlidingWindow(20, 8)
    )
    assert collect_tuples(predictions, "article_id", "predicted") == [
        (0, None),
        (1, "NOT FOUND"),
    ]


def test_unanswered_question_is_flagged_and_retried_on_rerun(
    spark, collections, tmp_path, output
):
    questions = make_df(spark, [(1, "bolts"), (2, "nuts")], QUESTION_SCHEMA)
    models = (HashingEncoder(), FailOnceGenerator(tmp_path / "calls", failing="nuts"))
    for expected in ((2, None, False), (2, "at last", True)):
        answers = answer.answer_questions(
            questions, collections, *models, output, limits=NO_RETRY_LIMITS
        )
        assert collect_tuples(answers, "query_id", "answer", "answered") == [
            (1, None, True),
            expected,
        ]


def test_stream_retries_failed_question_in_later_batch_without_duplicates(
    spark, catch_up, tmp_path, output
):
    generator = FailOnceGenerator(tmp_path / "calls", failing="nuts")
    assert catch_up(generator, "nuts", "bolts") == [
        ("bolts", None),
        ("nuts", "at last"),
    ]
    assert (
        len(generator.messages()) == 3
        and read_stored_tuples(spark, f"{output}/unanswered") == []
    )


def test_stream_reports_outage_and_drains_retry_queue_without_new_input(
    spark, catch_up, output
):
    limits = replace(NO_RETRY_LIMITS, give_up_after=2)
    with pytest.raises(GenerationError, match="1 of 1 requests"):
        catch_up(RefusingGenerator(), "nuts", limits=limits)
    with pytest.raises(StreamingQueryException, match="2 of 2 requests"):
        catch_up(RefusingGenerator(), "bolts", limits=limits)
    retry_queue = read_stored_tuples(
        spark, f"{output}/unanswered", "question", "attempts", "due_batch"
    )
    assert retry_queue == [("bolts", 1, 2), ("nuts", 2, 3)]
    assert catch_up(FixedGenerator("yes"), limits=limits) == [
        ("bolts", "yes"),
        ("nuts", "yes"),
    ]


def test_resume_isolates_model_failures_and_retries_only_pending_requests(
    spark, tmp_path, output
):
    paragraphs = asked(spark, "logged", "Governing law: Ohio", "poison")
    log = logged(
        spark,
        ("a/dead", 0, "error", None),
        ("b:fine", 0, "ok", None),
        ("b:fine", 1, "timeout", None),
    )
    initial_generators = {
        "a/dead": RefusingGenerator(),
        "b:fine": RecordingGenerator(tmp_path / "first", failing="poison"),
    }
    with pytest.raises(GenerationError, match="The run of 'a/dead' failed"):
        resume_extractions(
            log,
            paragraphs,
            initial_generators.get,
            output,
            CallLimits(1, attempts=1, give_up_after=2),
        )
    assert read_stored_tuples(
        spark,
        f"{output}/results",
        "model",
        "source",
        "predicted",
        "correct",
        "run_failed",
    ) == [
        *[("a/dead", "unanswered", None, None, True)] * 3,
        ("b:fine", "logged", "", True, False),
        ("b:fine", "new", "Governing law: Ohio", True, False),
        ("b:fine", "unanswered", None, None, False),
    ]
    errors = [
        error.partition("(")[0]
        for _, error in read_stored_tuples(
            spark, f"{output}/unanswered", "model", "error"
        )
    ]
    assert errors == [
        "ConnectionError",
        "ConnectionError",
        NOT_SENT_ERROR,
        "TimeoutError",
    ]
    scores = set(
        read_stored_tuples(
            spark, f"{output}/accuracy", "model", "pairs", "accuracy", "unanswered"
        )
    )
    assert scores == {("a/dead", 3, None, 3), ("b:fine", 3, 1.0, 1)}

    retry_generators = {
        "a/dead": FixedGenerator("Ohio"),
        "b:fine": RecordingGenerator(tmp_path / "second"),
    }
    results = resume_extractions(
        log, paragraphs, retry_generators.get, output, NO_RETRY_LIMITS
    )
    assert [
        message.split("\n")[-1] for message in retry_generators["b:fine"].messages()
    ] == ["poison"]
    assert collect_tuples(results, "source", "run_failed") == [
        ("logged", False),
        *[("new", False)] * 5,
    ]


def test_strict_resume_aborts_on_first_failed_call(spark, tmp_path, output):
    log = logged(spark, ("a", 0, "ok", "x"), ("b", 0, "ok", "x"))
    generator = RecordingGenerator(tmp_path / "calls", "")
    with pytest.raises(GenerationError):
        resume_extractions(
            log,
            asked(spark, *"xyz"),
            lambda _: generator,
            output,
            CallLimits(1, 1, strict=True),
        )
    assert (
        len(generator.messages()) == 1
        and not StoredTable(spark, f"{output}/results").exists()
    )


def test_resume_reads_each_paragraph_once(spark, output):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(article_id):
        read_count.add(1)
        return article_id

    id_col = F.udf(count_read, "bigint").asNondeterministic()("article_id")
    log = logged(spark, ("a", 0, "ok", "x"))
    paragraphs = asked(spark, *"xyz").withColumn("article_id", id_col)
    results = resume_extractions(
        log, paragraphs, lambda _: FixedGenerator("Ohio"), output, NO_RETRY_LIMITS
    )
    assert (
        collect_tuples(results, "source") == [("logged",), ("new",), ("new",)]
        and read_count.value == 3
    )


def test_resume_handles_duplicate_ids_null_ids_and_no_pending_requests(spark, output):
    id_col = F.expr("if(article_id < 4, article_id DIV 2, NULL)")
    paragraphs = asked(spark, *"vwxyz").withColumn("article_id", id_col)
    log = logged(
        spark,
        ("a", 0, "ok", None),
        ("b", 0, "ok", "x"),
        ("b", 1, "ok", "y"),
        ("b", 7, "ok", "z"),
    )
    results = resume_extractions(
        log, paragraphs, lambda _: FixedGenerator("Ohio"), output, NO_RETRY_LIMITS
    )
    assert collect_tuples(results, "model", "article_id", "source", "predicted") == [
        *[("a", 0, "logged", "")] * 2,
        *[("a", 1, "new", "Ohio")] * 4,
        *[("b", 0, "logged", "x")] * 2,
        *[("b", 1, "logged", "y")] * 2,
    ]
    assert resume_extractions(
        log.limit(0), paragraphs, {}.get, output, NO_RETRY_LIMITS
    ).isEmpty()


def test_failed_request_texts_are_written_once_across_batches(spark, output):
    # Use random text so that compression cannot hide a duplicate copy.
    texts = [Random(seed).randbytes(10_000).hex() for seed in range(40)]
    calls_table = StoredTable(spark, f"{output}/calls")
    input_df = make_df(
        spark,
        [(text, ["Law", "Term"]) for text in texts],
        "text string, topics array<string>",
    )
    limits = replace(NO_RETRY_LIMITS, texts_per_wave=20, give_up_after=None)
    result = generate(
        input_df, extraction_request, FlakyGenerator(is_down=True), calls_table, limits
    )
    assert (
        result.tally.failed
        == result.rows.where("NOT answered AND error LIKE 'ConnectionError%'").count()
        == 80
    )
    expected = sorted((text, topic) for text in texts for topic in ("Law", "Term"))
    assert (
        collect_tuples(failed_requests_table(calls_table).read(), "text", "topic")
        == expected
    )
    assert sum(
        file.stat().st_size for file in Path(output).rglob("*.parquet")
    ) < 1.5 * sum(map(len, texts))
