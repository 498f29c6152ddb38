"""Test that oversized-contract handling and size-based fallbacks match the default code paths."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clausemill import runtime
from clausemill.functions.text import SlidingWindow
from clausemill.operators import chunks, contracts, skew, terms, tokens
from clausemill.operators.terms import Bags, Vocabulary
from clausemill.plans import corpus
from clausemill.queries.inputs import Inputs
from tests.builders import article, make_df, collect_tuples
from tests.compare import assert_same_rows, collect_dicts

OPERATORS = {
    "names": lambda grouped, inputs: grouped.names(),
    "chunks": lambda grouped, inputs: chunks.chunk_contracts(
        grouped, SlidingWindow(30, 21)
    ),
    "pieces": lambda grouped, inputs: chunks.split_contracts(
        grouped, SlidingWindow(97, 60)
    ),
    "pieces without overlap": lambda grouped, inputs: chunks.split_contracts(
        grouped, SlidingWindow(40, 0)
    ),
    "tokens": lambda grouped, inputs: tokens.tokenize_contracts(
        grouped, inputs.tokenizer(), length=40
    ),
    "terms": lambda grouped, inputs: terms.term_counts(Bags.of(grouped)),
    "weights": lambda grouped, inputs: terms.term_vectors(
        Bags.of(grouped), Vocabulary.fit(Bags.of(grouped), 50)
    ).select("corpus", "filename", "vector.*"),
}


@pytest.fixture(scope="module")
def inputs(spark, odd_folder):
    return Inputs(spark, odd_folder)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_output_matches_for_split_and_whole_contracts(inputs, name):
    split, whole = (
        contracts.group_into_contracts(inputs.read("articles"), max_parts=limit)
        for limit in (0, 10**9)
    )
    assert whole.parts is None and split.whole.isEmpty()
    assert_same_rows(
        collect_dicts(OPERATORS[name](split, inputs)),
        collect_dicts(OPERATORS[name](whole, inputs)),
    )


def test_contract_with_placeholder_title_is_not_assembled(inputs):
    grouped = inputs.contracts()
    assert grouped.whole.where("filename = 'UNTITLED'").isEmpty()
    assert grouped.parts.where("filename = 'UNTITLED'").count() == 270


@pytest.fixture(scope="module")
def skewed_articles(spark):
    rows = [
        article(i, "hot" if i % 3 == 0 else f"t{i}", f"é {i}") for i in range(3_000)
    ]
    return make_df(spark, rows[::-1], "articles")


HOT_TEXT = "\n".join(f"é {i}" for i in range(0, 3_000, 3))


def test_hot_key_is_assembled_from_blocks_or_named_in_oversize_error(
    skewed_articles, monkeypatch
):
    assert contracts.assemble_blocks(skewed_articles)[1].count() == 3
    assert collect_tuples(
        contracts.assemble_contracts(skewed_articles).where("filename = 'hot'")
    ) == [("train", "hot", HOT_TEXT, 1_000)]
    monkeypatch.setattr(contracts, "MAX_TEXT_BYTES", 5_000)
    with pytest.raises(
        contracts.OversizedContractError, match="'hot' of the corpus 'train'"
    ):
        contracts.assemble_contracts(skewed_articles)


def test_hot_key_is_stored_and_compared_in_blocks(spark, skewed_articles, output):
    corpus.init_contract_table(skewed_articles, output)
    assert (
        corpus.contract_table(spark, output).read().where("filename = 'hot'").count()
        == 3
    )
    for day, text, action in (
        (1, HOT_TEXT.replace("é 1500", "é 1501"), "updated"),
        (2, HOT_TEXT, "unchanged"),
    ):
        body = json.dumps(
            {"data": [{"title": "hot", "paragraphs": [{"context": text, "qas": []}]}]}
        )
        files_df = make_df(
            spark, [("f.json", "train", datetime(2025, 1, day), body)], "corpus_files"
        )
        merged_df = corpus.merge_deliveries(files_df, output).where(
            "action != 'kept' OR filename = 'hot'"
        )
        assert collect_tuples(merged_df, "text", "action") == [(text, action)]


def test_falls_back_to_join_when_too_large_to_broadcast(inputs, monkeypatch):
    expected = collect_tuples(
        chunks.chunk_contracts(inputs.labelled()),
        "chunk_id",
        "corpus",
        "contract_type",
        "text",
    )
    monkeypatch.setattr(contracts, "collect_if_small", lambda df, limit: None)
    assert (
        collect_tuples(
            chunks.chunk_contracts(inputs.labelled()),
            "chunk_id",
            "corpus",
            "contract_type",
            "text",
        )
        == expected
    )


def test_offsets_accumulate_across_blocks(spark):
    positions = [-(2**63), -1, 0, 1, 1_023, 1_024, 2**63 - 1]
    df = make_df(
        spark,
        [(key, pos, 2) for key in "ab" for pos in positions],
        "key string, position bigint, size int",
    )
    rows = (
        skew.with_offsets(df, ["key"], "size")
        .where("key = 'b'")
        .orderBy("position")
        .collect()
    )
    assert [(row.offset, row.total) for row in rows] == [(2 * i, 14) for i in range(7)]


def test_salted_left_join_matches_plain_left_join(spark):
    df = spark.range(3_000).withColumn(
        "key", F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id END")
    )
    lookup_df = spark.range(1_000).selectExpr("id AS key", "-id AS value")
    assert collect_tuples(
        skew.salted_left_join(df, lookup_df, ["key"], "id")
    ) == collect_tuples(df.join(lookup_df, "key", "left"))


def test_collect_and_broadcast_enforce_row_limits(spark):
    df = spark.range(5)
    assert len(runtime.collect_if_small(df, 5)) == 5
    assert runtime.broadcast_if_small(df, 4) is df
    with pytest.raises(ValueError, match="more than 4 things"):
        runtime.collect_bounded(df, 4, "things")
