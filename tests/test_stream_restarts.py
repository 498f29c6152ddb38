"""Streams that are stopped at the worst moment end up with the same tables as those that are not."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clausemill.queries import streams, streams_sql
from clausemill.queries.inputs import Inputs
from clausemill.sources.deliveries import stream_deliveries
from clausemill.sources.store import StoredTable
from clausemill.streaming import answers, corpus, replies, runner, search
from clausemill.streaming.replay import stream_table
from tests.builders import corpus_file, collect_tuples
from tests.compare import assert_same_rows, collect_dicts, run_sql

# Each stream, what it must have stored in the end, and the table after whose second write it is stopped.
CRASH_CASES = [
    (streams.stream_ingest_corpus, streams_sql.INGESTED_ARTICLES, "delivered"),
    (streams.stream_index_updates, streams_sql.DELIVERED_COLLECTION, "contracts"),
    (streams.stream_class_counts, streams_sql.RUNNING_CLASS_COUNTS, "class_counts"),
    (streams.stream_classify_articles, streams_sql.CLASSIFIED_ARTICLES, "predictions"),
    (streams.stream_latest_replies, streams_sql.LATEST_REPLIES, "latest_replies"),
    (streams.stream_daily_accuracy, streams_sql.DAILY_ACCURACY, "daily_accuracy"),
    (streams.stream_rag_answers, streams_sql.STREAMED_ANSWERS, "answers"),
]


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    CRASH_CASES,
    ids=[query.__name__ for query, _, _ in CRASH_CASES],
)
def test_a_crash_between_write_and_checkpoint_changes_nothing(
    spark, odd_folder, monkeypatch, query, sql, table
):
    publish, writes = StoredTable._publish, []

    def publish_then_crash(self, *arguments):
        publish(self, *arguments)
        if self.folder.path.endswith(f"/{table}"):
            writes.append(self.folder.path)
            if len(writes) == 2:
                raise RuntimeError("power cut")

    def start_twice(*arguments):
        with pytest.raises(StreamingQueryException, match="power cut"):
            runner.start(*arguments).awaitTermination()
        return runner.start(*arguments)

    monkeypatch.setattr(StoredTable, "_publish", publish_then_crash)
    for module in (answers, corpus, replies, search):
        monkeypatch.setattr(module, "start", start_twice)
    assert_same_rows(collect_dicts(query(spark, odd_folder)), run_sql(odd_folder, sql))


def test_calls_logged_again_after_a_restart_count_once(
    spark, odd_folder, tmp_path, output
):
    inbox = tmp_path / "inbox"
    settings = spark.conf.getAll
    inbox.mkdir()
    for name in ("first.parquet", "again.parquet"):
        shutil.copy(Path(odd_folder, "llm_replies.parquet"), inbox / name)
        calls = stream_table(spark, str(inbox), "llm_replies")
        options = runner.StreamOptions(state_partitions=2)
        replies.monitor_accuracy(
            calls, Inputs(spark, odd_folder).evaluated(), output, options
        ).awaitTermination()
    days = StoredTable(spark, f"{output}/daily_accuracy").read()
    assert_same_rows(
        collect_dicts(days), run_sql(odd_folder, streams_sql.DAILY_ACCURACY)
    )
    assert spark.conf.getAll == settings


def test_a_watcher_quarantines_each_empty_file_once_and_leaves_the_session_alone(
    spark, tmp_path, output
):
    watched = tmp_path / "deliveries"
    settings = spark.conf.getAll
    (watched / "train" / "2025").mkdir(parents=True)
    for name in ("first.json", "2025/second.json"):
        (watched / "train" / name).touch()
        corpus.ingest_corpus(
            stream_deliveries(spark, str(watched)), output, watched=str(watched)
        ).awaitTermination()
    quarantined = collect_tuples(
        StoredTable(spark, f"{output}/quarantine").read(),
        "corpus",
        "source_file",
        "status",
    )
    assert quarantined == [
        ("train", "2025/second.json", "unreadable"),
        ("train", "first.json", "unreadable"),
    ]
    assert spark.conf.getAll == settings


def test_a_watched_folder_is_swept_on_a_schedule_and_not_in_every_batch(
    spark, tmp_path, output, monkeypatch
):
    watched = tmp_path / "train"
    sweeps = []
    sweep = corpus.empty_deliveries
    watched.mkdir()
    for name in "abc":
        (watched / name).write_text(corpus_file(name, "text"))
    monkeypatch.setattr(
        corpus,
        "empty_deliveries",
        lambda *arguments: sweeps.append(1) or sweep(*arguments),
    )
    stream = corpus.ingest_corpus(
        stream_deliveries(spark, str(watched), 1), output, watched=str(watched)
    )
    stream.awaitTermination()
    assert (len(stream.recentProgress), len(sweeps)) == (3, 1)
