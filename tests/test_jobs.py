"""Test batch job outputs, idempotent reruns and failure recovery."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from clausemill.models.hashing import HashingEncoder
from clausemill.models.words import SimilaritySpanModel, WordTokenizer
from clausemill.operators.contracts import Contracts, group_into_contracts
from clausemill.operators.inference import classify_contracts, embedding, extract_spans
from clausemill.operators.questions import get_clause_paragraphs
from clausemill.plans import answer, corpus, datasets, extract, index
from clausemill.plans.generation import CallLimits, GenerationError
from clausemill.queries.inputs import Inputs
from clausemill.sources.collection import open_collection
from clausemill.sources.store import StoredTable
from tests.builders import (
    FailingEncoder,
    FixedGenerator,
    FixedSpanModel,
    RecordingGenerator,
    article,
    asked,
    corpus_file,
    make_df,
    labelled,
    qa,
    read_stored_tuples,
    collect_tuples,
)

NO_BACKOFF_LIMITS = CallLimits(attempts=2, pause_seconds=0)


@pytest.fixture(scope="module")
def inputs(spark, odd_folder):
    return Inputs(spark, odd_folder)


def list_subfolders(spark, path):
    (location,) = StoredTable(spark, path).locations()
    return sorted(child.name for child in Path(location).iterdir() if child.is_dir())


def test_load_quarantines_bad_files_and_rerun_overwrites_table(spark, tmp_path, output):
    train_dir = tmp_path / "deliveries" / "train"
    train_dir.mkdir(parents=True)
    (train_dir / "good one.json").write_text(corpus_file("Supply Agreement", "bolts"))
    # Synthetic files, deliberately malformed.
    (train_dir / "latin.json").write_bytes(b'{"data": [], "note": "\xe9"}')
    (train_dir / "zero bytes.json").touch()
    for _ in range(2):
        contracts_df = corpus.load_contracts(
            spark, str(train_dir.parent), output, min_class_size=1
        )
        assert collect_tuples(contracts_df) == [
            ("train", "Supply Agreement", "bolts", "Supply Agreement")
        ]
    rejected = [("latin.json", "unreadable"), ("zero bytes.json", "unreadable")]
    assert (
        read_stored_tuples(spark, f"{output}/quarantine", "source_file", "status")
        == rejected
    )
    with pytest.raises(corpus.InvalidDeliveryError, match="is unreadable"):
        corpus.convert_corpus(spark, str(train_dir.parent), output, strict=True)
    assert not StoredTable(spark, f"{output}/delivered").exists()


def test_loads_long_contexts_and_nested_folders(spark, tmp_path, output):
    train_dir = tmp_path / "deliveries" / "train"
    (train_dir / "2025").mkdir(parents=True)
    (train_dir / "a.json").write_text(corpus_file("long", "x" * 21_000_000))
    (train_dir / "2025" / "a.json").write_text(corpus_file("nested", "text"))
    articles_df = corpus.convert_corpus(
        spark, str(train_dir.parent), output, strict=True
    )
    actual = collect_tuples(
        articles_df.selectExpr("corpus", "source_file", "length(paragraphs[0].context)")
    )
    assert actual == [("train", "2025/a.json", 4), ("train", "a.json", 21_000_000)]


def test_named_files_in_same_folder_load_as_separate_corpora(spark, tmp_path, output):
    for name in ("a", "b", "not named"):
        (tmp_path / f"{name}.json").write_text(corpus_file("Supply Agreement", name))
    (tmp_path / "c.json").touch()
    files = {
        "train": f"{tmp_path}/a.json",
        "test": f"{tmp_path}/b.json",
        "empty": f"{tmp_path}/c.json",
    }
    corpus.load_named_files(spark, files, output, min_class_size=1)
    assert collect_tuples(Inputs(spark, output).labelled().whole, "corpus", "text") == [
        ("test", "b"),
        ("train", "a"),
    ]
    assert read_stored_tuples(
        spark, f"{output}/quarantine", "corpus", "source_file"
    ) == [("empty", "c.json")]
    with pytest.raises(FileNotFoundError, match="missing.json for the corpus 'train'"):
        corpus.load_named_files(spark, {"train": f"{tmp_path}/missing.json"}, output)


def test_merge_handles_out_of_order_and_replayed_deliveries(spark, output):
    corpus.init_contract_table(
        make_df(spark, [article(1, "a", "start"), article(2, "b", "kept")], "articles"),
        output,
    )
    for day, text in ((2, "changed"), (3, "start"), (1, "late and old"), (3, "start")):
        delivery = (
            f"{day}.json",
            "train",
            datetime(2025, 1, day),
            corpus_file("a", text),
        )
        merged_df = corpus.merge_deliveries(
            make_df(spark, [delivery], "corpus_files"), output
        )
    assert collect_tuples(merged_df) == [
        ("train", "a", "start", "3.json", "unchanged"),
        ("train", "b", "kept", None, "kept"),
    ]


def test_audit_flags_only_suspect_annotations_for_review(spark, output):
    articles_df = make_df(
        spark,
        [article(1, "t", "Ohio law", qa(text="law", start=5), qa(text="law", start=0))],
        "articles",
    )
    corpus.audit_annotations(articles_df, output)
    assert read_stored_tuples(
        spark, f"{output}/to_review", "qa_pos", "status", "true_start"
    ) == [(1, "shifted", 5)]


@pytest.mark.parametrize("by_contract", [False, True])
def test_qa_dataset_is_partitioned_by_split_and_counts_reconcile(
    spark, output, by_contract
):
    contexts = ["w " * 600, "", "a", "b", "c", "d", "e", "f"]
    articles_df = make_df(
        spark,
        [article(i, f"t{i}", context, qa()) for i, context in enumerate(contexts)],
        "articles",
    )
    for _ in range(2):
        dataset_df = datasets.prepare_qa_dataset(
            articles_df, WordTokenizer(), output, split_by_contract=by_contract
        )
        assert dataset_df.count() == 8
    assert list_subfolders(spark, f"{output}/examples") == [
        "subset=skipped",
        "subset=train",
        "subset=validation",
    ]
    examples, skipped, windows = zip(
        *read_stored_tuples(spark, f"{output}/counts", "examples", "skipped", "windows")
    )
    assert (examples, sum(skipped), sum(windows)) == ((2, 6), 1, 8)


def test_qa_dataset_write_allows_concurrent_writer_per_partition(
    spark, output, monkeypatch
):
    max_writers = {}
    original_save = DataFrameWriter.save
    original_conf = spark.conf.getAll

    def spy_save(writer, path):
        max_writers[Path(path).parent.name] = int(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    contexts = [(0, "a"), (0, "a"), (1, None), (2, ""), (3, "b"), (4, "c"), (5, "d")]
    articles_df = make_df(
        spark, [article(i, None, context, qa()) for i, context in contexts], "articles"
    )
    dataset_df = datasets.prepare_qa_dataset(articles_df, WordTokenizer(), output)
    assert (
        max_writers["examples"] > len(list_subfolders(spark, f"{output}/examples"))
        and spark.conf.getAll == original_conf
    )
    assert collect_tuples(dataset_df, "article_id") == [(0,), (0,), (3,), (4,), (5,)]
    assert (2, "empty context") in read_stored_tuples(
        spark, f"{output}/examples", "article_id", "skip_reason"
    )


def test_requests_are_json_lines_with_system_message_first(spark, output):
    extract.write_requests(asked(spark, "one\r\ntwo"), output)
    (line,) = [
        line
        for file in Path(output).rglob("part-*.json")
        for line in file.read_text().splitlines()
    ]
    system, user = json.loads(line)["messages"]
    assert system["role"] == "system"
    assert user == {
        "role": "user",
        "content": "Clause type: Governing Law\n\nContract:\none\r\ntwo",
    }


def test_failed_calls_are_not_cached_and_restart_retries_only_failures(
    spark, tmp_path, output
):
    paragraphs = asked(spark, "Governing law: Ohio", "Governing law: Ohio", "flaky", "")
    first = RecordingGenerator(tmp_path / "first", failing="flaky")
    second = RecordingGenerator(tmp_path / "second")
    with pytest.raises(GenerationError, match="TimeoutError"):
        extract.extract_clauses(
            paragraphs, first, output, replace(NO_BACKOFF_LIMITS, strict=True)
        )
    assert [message.split("\n")[-1] for message in first.messages()] == [
        "",
        "Governing law: Ohio",
        "flaky",
        "flaky",
    ]
    assert not StoredTable(spark, f"{output}/results").exists()

    results_df = extract.extract_clauses(paragraphs, second, output, NO_BACKOFF_LIMITS)
    assert [message.split("\n")[-1] for message in second.messages()] == ["flaky"]
    assert collect_tuples(results_df, "article_id", "correct") == [
        (0, True),
        (1, True),
        (2, False),
        (3, True),
    ]
    assert read_stored_tuples(spark, f"{output}/accuracy") == [
        ("ALL", 4, 3, 0.75, 0),
        ("Governing Law", 4, 3, 0.75, 0),
    ]
    assert read_stored_tuples(spark, f"{output}/calls_failed") == []


def test_permanently_failing_request_does_not_block_others(spark, tmp_path, output):
    paragraphs = asked(spark, "poison", *map(str, range(59)))
    limits = CallLimits(attempts=1, texts_per_wave=10)
    for run, n_calls in (("first", 60), ("second", 1)):
        generator = RecordingGenerator(tmp_path / run, failing="poison")
        results_df = extract.extract_clauses(paragraphs, generator, output, limits)
        assert Counter(collect_tuples(results_df, "correct", "predicted")) == {
            (False, "NOT FOUND"): 59,
            (None, None): 1,
        }
        assert ("ALL", 60, 0, 0.0, 1) in read_stored_tuples(spark, f"{output}/accuracy")
        assert len(generator.messages()) == n_calls
        assert read_stored_tuples(spark, f"{output}/calls_failed", "text", "topic") == [
            ("poison", "Governing Law")
        ]


def test_known_failures_do_not_trip_circuit_breaker(spark, tmp_path, output):
    generator = RecordingGenerator(tmp_path / "calls", failing="poison")
    limits = CallLimits(concurrency=1, attempts=1)
    for n_valid, n_failing in ((1, 8), (2, 16), (2, 16)):
        paragraphs = asked(
            spark, *"ab"[:n_valid], *(f"poison {i}" for i in range(n_failing))
        )
        assert (
            extract.extract_clauses(paragraphs, generator, output, limits)
            .dropna()
            .count()
            == n_valid
        )
        assert (
            read_stored_tuples(spark, f"{output}/calls_failed", "known_bad")
            == [(True,)] * n_failing
        )


def test_service_outage_trips_circuit_breaker(spark, tmp_path, output):
    generator = RecordingGenerator(tmp_path / "calls", failing="")
    with pytest.raises(GenerationError):
        extract.extract_clauses(
            asked(spark, *map(str, range(50))),
            generator,
            output,
            CallLimits(concurrency=1, attempts=1),
        )
    assert len(generator.messages()) == 10


def test_calls_run_in_batches_with_bounded_concurrency(spark, tmp_path, output):
    generator = RecordingGenerator(tmp_path / "calls", seconds=0.05)
    limits = CallLimits(2, texts_per_wave=12)
    assert (
        extract.extract_clauses(
            asked(spark, *map(str, range(30))), generator, output, limits
        ).count()
        == 30
    )
    assert len(generator.messages()) == 30 and generator.most_at_once() <= 2
    assert len(StoredTable(spark, f"{output}/calls").locations()) == 3


def test_evaluation_reuses_predictions_only_for_same_model_and_text(spark, output):
    def evaluate(paragraphs, model, generator):
        scores_df = extract.evaluate_extractors(
            paragraphs, WordTokenizer(), model, generator, output
        )
        return collect_tuples(
            scores_df.where("clause = 'ALL'"), "model", "accuracy", "skipped"
        )

    # Position 8 is the first word of the context.
    first_word = FixedSpanModel("one", 8)
    broken = FixedSpanModel("one", None)
    second_word = FixedSpanModel("two", 9)
    correct_llm = FixedGenerator("Ohio")
    wrong_llm = FixedGenerator("Utah")
    paragraphs = asked(spark, "Ohio law")
    edited = asked(spark, "Texas law")
    relabelled = get_clause_paragraphs(
        make_df(spark, [article(0, "t", "Ohio law", qa(text="law"))], "articles")
    )
    assert evaluate(paragraphs, first_word, None) == [
        ("llm", None, True),
        ("span", 1.0, False),
    ]
    assert evaluate(paragraphs, broken, correct_llm) == [
        ("llm", 1.0, False),
        ("span", 1.0, False),
    ]
    for args in (
        (paragraphs, second_word, wrong_llm),
        (edited, first_word, wrong_llm),
        (relabelled, broken, correct_llm),
    ):
        assert evaluate(*args) == [("llm", 0.0, False), ("span", 0.0, False)]


def test_review_skips_already_reviewed_contracts(spark, inputs, tmp_path, output):
    def run_review(rows, generator):
        contracts = group_into_contracts(make_df(spark, rows, "articles"))
        return extract.review_contracts(
            contracts,
            *inputs.classifier(),
            generator,
            output,
            clause_types=["Assignment"],
        )

    run_review(
        [article(1, "a", "No assignment.")], RecordingGenerator(tmp_path / "first")
    )
    generator = RecordingGenerator(tmp_path / "second")
    review_df = run_review(
        [article(1, "a", "edited since"), article(2, "IP Agreement", "silent")],
        generator,
    )
    assert len(generator.messages()) == 1
    expected = [("IP Agreement", "title", None), ("a", "model", "No assignment.")]
    assert collect_tuples(review_df, "filename", "type_source", "wording") == expected


def test_review_resumes_after_failure_on_skewed_data(spark, inputs, tmp_path, output):
    rows = [
        article(i, "hot" if i % 3 == 0 else f"t{i}", f"assignment {i};")
        for i in range(900)
    ]
    contracts = group_into_contracts(make_df(spark, rows, "articles"))
    limits = CallLimits(attempts=1)
    for run, failing, n_calls, n_reviewed in (
        ("first", "assignment 1;", 601, 600),
        ("second", None, 1, 601),
    ):
        models = (*inputs.classifier(), RecordingGenerator(tmp_path / run, failing))
        review_df = extract.review_contracts(
            contracts, *models, output, clause_types=["Assignment"], limits=limits
        )
        assert (len(models[-1].messages()), review_df.where("finished").count()) == (
            n_calls,
            n_reviewed,
        )
        assert (
            review_df.count(),
            len(read_stored_tuples(spark, f"{output}/unfinished")),
        ) == (601, 601 - n_reviewed)
    assert contracts.parts.count() == 300
    assert collect_tuples(review_df.where("filename = 'hot'"), "wording") == [
        ("assignment 0;",)
    ]


def test_results_are_independent_of_batch_size(inputs):
    tokenizer, classifier = inputs.classifier()
    contracts = Contracts(inputs.contracts().whole)
    vectors = classifier.vectors
    runs = (
        lambda size: classify_contracts(contracts, tokenizer, classifier, size),
        lambda size: extract_spans(
            inputs.evaluated(), tokenizer, SimilaritySpanModel(vectors), size
        ),
        lambda size: contracts.whole.select(
            "corpus", "filename", embedding("text", vectors, size)
        ),
    )
    for run in runs:
        assert collect_tuples(run(1)) == collect_tuples(run(50))


def test_build_index_rerun_appends_only_missing_chunks(spark, output):
    encoder = HashingEncoder(8)
    initial_rows = collect_tuples(
        index.build_index(labelled(spark, a="old " * 30), encoder, output)
    )
    for _ in range(2):
        chunks_df = index.build_index(
            labelled(spark, a="new " * 30, b="other " * 30), encoder, output
        )
        assert (
            collect_tuples(chunks_df.where("filename = 'a'")) == initial_rows
            and chunks_df.count() == 2
        )


def test_interrupted_build_keeps_committed_batches_and_resumes(
    spark, output, monkeypatch
):
    contracts = labelled(spark, **{f"file{i}": f"word{i} " * 30 for i in range(9)})
    original_append = StoredTable.append

    def append_then_crash(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", append_then_crash)
        index.build_index(contracts, FailingEncoder(), output, waves=3)
    committed_texts = [
        text
        for (text,) in collect_tuples(open_collection(spark, output).read(), "text")
    ]
    assert 0 < len(committed_texts) < 9
    with pytest.raises(Exception, match="made up for the test"):
        index.build_index(contracts, FailingEncoder("word"), output)
    chunks_df = index.build_index(
        contracts, FailingEncoder(*committed_texts), output, waves=3
    )
    assert collect_tuples(chunks_df, "chunk_id") == [
        (f"file{i}_chunk_0",) for i in range(9)
    ]


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, tmp_path, output):
    encoder = HashingEncoder(8)
    current = labelled(spark, a="new " * 30, b="", c="added " * 30, d="same " * 30)
    index.build_index(
        labelled(spark, a="old " * 600, b="gone " * 30, d="same " * 30), encoder, output
    )
    actions = [
        action
        for _, action in collect_tuples(
            index.refresh_index(current, encoder, output), "chunk_id", "action"
        )
    ]
    assert actions == ["updated", "deleted", "deleted", "inserted", "kept"]
    assert (
        collect_tuples(index.refresh_index(current, encoder, output), "action")
        == [("kept",)] * 3
    )
    rebuilt_df = index.build_index(current, encoder, f"{tmp_path}/new")
    assert collect_tuples(open_collection(spark, output).read()) == collect_tuples(
        rebuilt_df
    )


def test_reembed_collection_is_atomic(spark, output):
    old_encoder = HashingEncoder(8)
    contracts = labelled(spark, a="bolts " * 30, b="nuts " * 30)
    initial_rows = collect_tuples(index.build_index(contracts, old_encoder, output))
    with pytest.raises(Exception, match="made up for the test"):
        index.reembed_collection(spark, FailingEncoder("nuts"), output)
    assert (
        collect_tuples(open_collection(spark, output, encoder=old_encoder).read())
        == initial_rows
    )
    index.reembed_collection(spark, HashingEncoder(), output)
    reembedded_df = open_collection(spark, output, encoder=HashingEncoder()).read()
    assert collect_tuples(reembedded_df) == collect_tuples(
        index.build_index(contracts, HashingEncoder(), output, name="fresh")
    )
    with pytest.raises(ValueError, match="built with the encoder"):
        open_collection(spark, output, encoder=old_encoder)


def test_restart_answers_only_new_questions(spark, tmp_path, output):
    encoder = HashingEncoder()
    questions_df = make_df(
        spark, [(1, "bolts"), (2, "nuts")], "query_id bigint, question string"
    )
    first = RecordingGenerator(tmp_path / "first")
    second = RecordingGenerator(tmp_path / "second")
    with pytest.raises(FileNotFoundError):
        answer.answer_questions(questions_df, output, encoder, first, output)
    index.build_index(labelled(spark, a="bolts " * 30), encoder, output)
    answer.answer_questions(
        questions_df.where("query_id = 1"), output, encoder, first, output
    )
    answers_df = answer.answer_questions(questions_df, output, encoder, second, output)
    assert [message.split("\n")[0] for message in second.messages()] == [
        "Question: nuts"
    ]
    assert collect_tuples(answers_df, "query_id", "chunk_ids") == [
        (1, ["a_chunk_0"]),
        (2, ["a_chunk_0"]),
    ]
