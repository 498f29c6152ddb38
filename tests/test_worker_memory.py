"""Test that Python workers hold only a few megabytes of text at a time, regardless of text length in a batch."""

import pickle
import shutil
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clausemill.functions import batches
from clausemill.functions.batches import batch_udf
from clausemill.models.hashing import HashingEncoder
from clausemill.models.words import WordTokenizer
from clausemill.operators.inference import embed_text_with_count
from clausemill.plans import extract, generation, index
from clausemill.queries import datasets, search
from clausemill.queries import extract as extract_queries
from clausemill.session import with_small_batches
from tests.builders import (
    FixedSpanModel,
    arrow_table,
    article,
    asked,
    labelled,
    qa,
    collect_tuples,
)

MAX_CHARS = 3_000_000
LONG_TEXTS = [f"{i} " + "x" * 1_000_000 for i in range(15)]


class MemoryLimitedTokenizer(WordTokenizer):
    def tokens(self, texts):
        if sum(map(len, texts)) > MAX_CHARS:
            raise MemoryError
        return super().tokens(texts)


class MemoryLimitedEncoder(HashingEncoder):
    def encode(self, texts):
        if sum(map(len, texts)) > MAX_CHARS:
            raise MemoryError
        return super().encode(texts)


def test_batch_udf_yields_results_incrementally(spark):
    def pad_numbers(numbers: pa.Array) -> pa.Array:
        return pa.array([f"{number:100000}" for number in numbers.to_pylist()])

    results = list(
        batch_udf(pad_numbers, "string", batch_size=4).func(
            iter([pa.array(range(200))])
        )
    )
    assert [int(text) for result in results for text in result.to_pylist()] == list(
        range(200)
    )
    assert max(result.nbytes for result in results) < MAX_CHARS


def test_extractors_are_evaluated_on_long_texts_in_small_batches(spark, output):
    models = MemoryLimitedTokenizer(), FixedSpanModel("first", 8), None
    scores = extract.evaluate_extractors(asked(spark, *LONG_TEXTS), *models, output)
    assert collect_tuples(
        scores.where("model = 'span' AND clause = 'ALL'"), "pairs"
    ) == [(len(LONG_TEXTS),)]


def test_long_paragraphs_are_embedded_in_small_batches(spark):
    embeddings = asked(spark, *LONG_TEXTS).select(
        embed_text_with_count("context", MemoryLimitedEncoder())["embedding"]
    )
    assert [any(vector) for (vector,) in embeddings.collect()] == [True] * len(
        LONG_TEXTS
    )


def test_long_chunks_are_indexed_in_small_batches(spark, output):
    contracts = labelled(
        spark, **{f"file{i}": text for i, text in enumerate(LONG_TEXTS)}
    )
    assert index.build_index(contracts, MemoryLimitedEncoder(), output).count() == len(
        LONG_TEXTS
    )


def test_prompts_and_replies_are_processed_in_small_batches():
    texts = [f"{i:100000}" for i in range(200)]
    request = {"text_id": "id", "topic": "law", "known_bad": None, "system": ""}
    batch = pa.RecordBatch.from_pylist(
        [{**request, "user": text, "heat": 0.0, "tokens": 1} for text in texts]
    )
    requests = SimpleNamespace(
        mapInArrow=lambda func, schema: list(func(iter([batch])))
    )
    echo_generator = SimpleNamespace(
        reply=lambda messages, *args: messages[1]["content"]
    )
    results = generation._call_generator(
        requests, echo_generator, generation.CallLimits()
    )
    assert [
        reply for result in results for reply in result["reply"].to_pylist()
    ] == texts
    assert max(result.nbytes for result in results) < MAX_CHARS


@pytest.fixture
def wordy_folder(tmp_path, odd_folder, monkeypatch) -> str:
    """Write 2,000 synthetic articles (14 MB in total) and make workers fail on any batch larger than 5 MB."""
    rows = [
        article(i, f"Supply Agreement {i}", "x" * 7_000, qa(text="x"))
        for i in range(2_000)
    ]
    pq.write_table(arrow_table(rows, "articles"), tmp_path / "articles.parquet")
    shutil.copy(f"{odd_folder}/token_vocab.parquet", tmp_path)
    original_slices = batches.slices

    def slice_with_size_check(columns, *limits):
        if sum(column.nbytes for column in columns) > 5_000_000:
            raise MemoryError
        return original_slices(columns, *limits)

    monkeypatch.setattr(batches, "slices", slice_with_size_check)
    return str(tmp_path)


def test_with_small_batches_preserves_caller_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    assert with_small_batches(session).conf.get(
        config_key, None
    ) and not session.conf.get(config_key, None)
    session.conf.set(config_key, "1000")
    assert with_small_batches(session).conf.get(config_key) == "1000"


def test_evaluate_extractors_limits_arrow_batch_size(spark, wordy_folder):
    scores = extract_queries.evaluate_extractors(spark, wordy_folder)
    assert collect_tuples(scores.where("clause = 'ALL'"), "model", "pairs") == [
        ("llm", 2_000),
        ("span", 2_000),
    ]


def test_qa_windows_limits_arrow_batch_size(spark, wordy_folder):
    assert (
        collect_tuples(datasets.qa_windows(spark, wordy_folder), "word_ends")
        == [([7_000],)] * 2_000
    )


def test_tokenizer_size_stays_bounded_with_many_distinct_words():
    tokenizer = WordTokenizer({"law": 7})
    ids, *_ = tokenizer.ids(
        [" ".join(f"Law, name{i}" for i in range(450_000)), *LONG_TEXTS]
    )
    assert ids.tolist() == [7, tokenizer.special.unknown] * 450_000
    assert len(pickle.dumps(tokenizer)) < MAX_CHARS


def test_embed_paragraphs_limits_arrow_batch_size(spark, wordy_folder):
    assert (
        collect_tuples(
            search.embed_paragraphs(spark, wordy_folder).select(F.size("embedding"))
        )
        == [(384,)] * 2_000
    )


def test_build_search_index_limits_arrow_batch_size(spark, wordy_folder):
    assert search.build_search_index(spark, wordy_folder).count() == 2_000
