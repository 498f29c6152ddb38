import pytest
from pyspark.sql import functions as F

from clausemill.models.hashing import HashingEncoder
from clausemill.operators.metrics import ranking_scores
from clausemill.plans.relevance import evaluate_search
from tests.builders import article, make_df, qa, read_stored_tuples, collect_tuples

RELEVANCE_SCHEMA = "query_id bigint, clause string, chance double"
QUESTION_SCHEMA = "query_id bigint, question string"
HIT_SCHEMA = "method string, query_id bigint, rank int, relevant boolean"


def test_ranking_scores_match_hand_computed_values(spark):
    questions = make_df(
        spark,
        [(1, "law", 0.5), (2, "law", 0.5), (3, "audit", 0.0), (4, "audit", 0.0)],
        RELEVANCE_SCHEMA,
    )
    hits = make_df(
        spark,
        [("a", 1, 1, False), ("a", 1, 2, True), ("a", 1, 4, True), ("a", 3, 1, False)],
        HIT_SCHEMA,
    )
    expected = [
        ("a", "ALL", 4, 0.1, 0.125, 0.25),
        ("a", "audit", 2, 0.0, 0.0, 0.0),
        ("a", "law", 2, 0.2, 0.25, 0.5),
    ]
    assert collect_tuples(ranking_scores(questions, hits, ["a"], 5)) == expected
    assert collect_tuples(ranking_scores(questions.limit(0), hits, ["a"], 5)) == [
        ("a", "ALL", 0, None, None, None)
    ]


def test_hit_is_relevant_when_contract_is_annotated_with_clause(spark, output):
    rows = [
        article(i, f"{i} Supply Agreement", "bolts and pallets " * 5, qa())
        for i in range(4)
    ]
    rows.append(
        article(
            4,
            "4 Supply Agreement",
            "the governing law is that of Ohio " * 3,
            qa(text="Ohio"),
        )
    )
    questions = make_df(
        spark,
        [(1, "Which governing law?"), (2, "bolts"), (3, None)],
        "query_id bigint, question string",
    )
    scores = evaluate_search(
        make_df(spark, rows, "articles"), questions, HashingEncoder(), output, k=2
    )
    assert (
        collect_tuples(scores, "questions", "precision_at_2", "mrr", "chance")
        == [pytest.approx((1, 0.5, 1.0, 0.2))] * 4
    )
    hits = read_stored_tuples(spark, f"{output}/hits", "method", "rank", "relevant")
    assert hits == [("keyword", 1, True), ("vector", 1, True), ("vector", 2, False)]


def test_articles_are_scanned_once_each_for_types_texts_and_annotations(spark, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(title):
        rows_read.add(1)
        return title

    rows = [
        article(i, f"{i} Supply Agreement", "the governing law " * 5, qa(text="law"))
        for i in range(5)
    ]
    articles = make_df(spark, rows, "articles").withColumn(
        "title", F.udf(count_read).asNondeterministic()("title")
    )
    evaluate_search(
        articles,
        make_df(spark, [(1, "Which governing law?")], QUESTION_SCHEMA),
        HashingEncoder(),
        output,
    )
    assert rows_read.value == 3 * len(rows)


def test_chance_counts_each_labelled_contract_once_regardless_of_article_count(
    spark, output
):
    text = "the governing law is that of Ohio " * 3
    question = make_df(spark, [(1, "Which governing law?")], QUESTION_SCHEMA)
    rows = [article(0, "Repeated Supply Agreement", text, qa(text="Ohio"))] * 2
    rows += [article(i, f"{i} Supply Agreement", text) for i in (1, 2, 3)]
    rows += [
        article(4, None, text, qa(text="Ohio")),
        article(5, "Empty Supply Agreement", None, qa(text="Ohio")),
    ]
    rows += [
        article(i, "Oversized Supply Agreement", text, qa(text="Ohio"))
        for i in range(6, 306)
    ]
    scores = evaluate_search(
        make_df(spark, rows, "articles"), question, HashingEncoder(), output
    )
    assert collect_tuples(scores, "precision_at_5", "chance") == [(0.4, 0.4)] * 4
    assert (
        read_stored_tuples(spark, f"{output}/hits", "relevant")
        == [(False,)] * 6 + [(True,)] * 4
    )


def test_duplicate_clause_type_does_not_change_relevant_hit_rate(spark, output):
    text = "the governing law is that of Ohio " * 3
    question = make_df(spark, [(1, "Which governing law?")], QUESTION_SCHEMA)
    rows = [article(0, "0 Supply Agreement", text, qa(text="Ohio"))]
    rows += [article(i, f"{i} Supply Agreement", text) for i in range(1, 5)]
    articles = make_df(spark, rows, "articles")
    scores = evaluate_search(
        articles, question, HashingEncoder(), output, clause_types=["Governing Law"] * 2
    )
    assert collect_tuples(scores, "chance") == [(0.2,)] * 4
    relevance_flags = read_stored_tuples(spark, f"{output}/hits", "relevant")
    assert relevance_flags.count((True,)) / len(relevance_flags) == 0.2


@pytest.mark.parametrize(
    ("clause_types", "expected"),
    [(["Governing Law"], [(1, 0.0)] * 4), ([], [(0, None)] * 2)],
)
def test_evaluate_search_handles_empty_corpus(spark, output, clause_types, expected):
    articles = make_df(spark, [], "articles")
    question = make_df(spark, [(1, "Which governing law?")], QUESTION_SCHEMA)
    scores = evaluate_search(
        articles, question, HashingEncoder(), output, clause_types=clause_types
    )
    assert collect_tuples(scores, "questions", "chance") == expected
