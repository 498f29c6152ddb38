import numpy as np

from clausemill.functions.text import SlidingWindow
from clausemill.operators.questions import (
    get_evaluation_paragraphs,
    take_first_articles,
)
from clausemill.queries import corpus_sql, extract
from clausemill.queries.inputs import Inputs
from tests.builders import article, make_df, qa, collect_tuples
from tests.compare import run_sql


def test_sampling_is_applied_before_length_filter(spark):
    contexts = ["x" * 8_001, "x" * 8_000, "short"]
    articles = make_df(
        spark,
        [article(i, "t", context, qa()) for i, context in enumerate(contexts)],
        "articles",
    )
    assert collect_tuples(
        get_evaluation_paragraphs(take_first_articles(articles, 2)), "article_id"
    ) == [(1,)]


def brute_force_answer(question: str, context: str, vectors) -> str:
    """Find the best answer span by scoring every start and end position in every window."""
    question_vectors, context_vectors = (
        vectors.embeddings[vectors.rows(ids)]
        for ids in vectors.tokenizer.ids([question, context])
    )
    token_scores = context_vectors @ question_vectors.sum(axis=0, dtype=float)
    window_size = 508 - len(question_vectors)
    best_score, answer = 0, "NOT FOUND"
    for offset in (
        range(0, max(len(context_vectors) - 128, 1), window_size - 128)
        if window_size > 128 and len(context_vectors)
        else ()
    ):
        rolling_sums = np.convolve(
            token_scores[offset : offset + window_size], np.ones(6)
        )
        start_scores = rolling_sums[5:]
        end_scores = rolling_sums[:-5]
        span_scores = np.triu(start_scores[:, None] + end_scores)
        if min(start_scores.max(), end_scores.max()) > 15 and span_scores.max() > max(
            best_score, 30
        ):
            start, end = np.unravel_index(span_scores.argmax(), span_scores.shape)
            best_score = span_scores.max()
            answer = " ".join(context.split()[offset + start : offset + end + 1])
    return answer


def test_spans_are_found_anywhere_in_long_context(spark, folder):
    vectors = Inputs(spark, folder).encoder()
    expected = {
        tuple(example.values())[:3]: brute_force_answer(
            example["question"], example["context"], vectors
        )
        for example in run_sql(folder, corpus_sql.QA_EXAMPLES)
    }
    assert len(set(expected.values())) > 20
    assert {
        row[:3]: row.predicted
        for row in extract.extract_spans_anywhere(spark, folder).collect()
    } == expected
