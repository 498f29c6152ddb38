"""Test outage detection and model comparison on synthetic call logs against hand-computed results."""

from datetime import datetime, timedelta
from itertools import groupby

import pytest

from clausemill.operators.questions import get_clause_paragraphs
from clausemill.operators.reliability import (
    compare_language_models,
    detect_service_outages,
)
from tests.builders import article, asked, make_df, qa, collect_tuples


def at(second: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(seconds=second)


def make_reply_row(
    reply_id: int,
    article_id: int,
    status: str,
    second: int = 0,
    model: str = "m",
    reply: str | None = None,
):
    return (
        reply_id,
        model,
        article_id,
        0,
        "Governing Law",
        at(second),
        status,
        reply,
        None,
        None,
        None,
    )


def make_reply_log(spark, **replies_by_model: list):
    """Build a call log from each model's replies, indexed by article ID. None marks a failed call."""
    calls = [
        (model, *indexed_reply)
        for model, replies in replies_by_model.items()
        for indexed_reply in enumerate(replies)
    ]
    rows = [
        make_reply_row(i, article_id, "ok" if reply else "error", 0, model, reply)
        for i, (model, article_id, reply) in enumerate(calls)
    ]
    return make_df(spark, rows, "llm_replies")


def test_outage_lasts_until_same_model_succeeds(spark):
    retries = [make_reply_row(i, 1, "error", i) for i in range(5)] + [
        make_reply_row(5, 2, "ok", 5)
    ]
    outage = [
        make_reply_row(6, 2, "error", 10),
        make_reply_row(7, 3, "error", 11),
        make_reply_row(8, 4, "timeout", 13),
        make_reply_row(9, 3, "ok", 13),
    ]
    late_failure = make_reply_row(50, 4, "error", 12)
    other_model_success = make_reply_row(51, 4, "ok", 12, "other")
    ongoing_outage = [make_reply_row(60 + i, 10 + i, "denied", 20) for i in range(3)]
    rows = [
        *retries,
        *outage,
        *outage,
        late_failure,
        other_model_success,
        *ongoing_outage,
    ]
    assert collect_tuples(
        detect_service_outages(make_df(spark, rows[::-1], "llm_replies"))
    ) == [
        ("m", 6, at(10), at(13), "timeout", 4, 3, 1, at(13)),
        ("m", 60, at(20), at(20), "denied", 3, 3, 3, None),
    ]


def test_outages_span_blocks_with_skewed_requests_and_timestamps(spark):
    failure_flags = [i % 7 < 4 or 1_000 < i < 3_500 for i in range(5_000)]
    rows = [
        make_reply_row(i, i if i % 3 else 0, "error" if failed else "ok")
        for i, failed in enumerate(failure_flags)
    ]
    failure_runs = [
        list(run)
        for failed, run in groupby(rows, lambda row: failure_flags[row[0]])
        if failed
    ]
    expected = [
        (run[0][0], len(run), len({row[2] for row in run})) for run in failure_runs
    ]
    actual = collect_tuples(
        detect_service_outages(make_df(spark, rows, "llm_replies"), 4),
        "first_reply_id",
        "failed_calls",
        "requests",
    )
    assert sorted(actual) == [outage for outage in expected if outage[2] >= 4]


def test_model_comparison_does_not_reward_failed_calls_on_hard_pairs(spark):
    correct, incorrect = ["Ohio"], ["Utah"]
    log = make_reply_log(
        spark,
        steady=correct * 8 + incorrect * 2,
        picky=correct * 4 + [None] * 6,
        poor=incorrect * 9 + correct,
        dead=[None],
    )
    overall = (
        compare_language_models(log, asked(spark, *["Ohio law"] * 10))
        .where("clause = 'ALL'")
        .drop("clause")
    )
    assert collect_tuples(overall) == [
        ("dead", 10, 10, None, 0.0, 1.0, "steady", 0, 0, 0, None, "undecided"),
        ("picky", 10, 6, 1.0, 0.4, 1.0, "steady", 4, 0, 0, None, "undecided"),
        ("poor", 10, 0, 0.1, 0.1, 0.1, "steady", 10, 1, 8, -7 / 3, "worse"),
        ("steady", 10, 0, 0.8, 0.8, 0.8, "steady", 10, 0, 0, None, "undecided"),
    ]


def test_pairs_from_same_article_count_as_one_observation(spark):
    paragraphs = get_clause_paragraphs(
        make_df(
            spark, [article(0, "t", "Ohio law", *[qa(text="Ohio")] * 30)], "articles"
        )
    )
    comparison = compare_language_models(
        make_reply_log(spark, old=["Utah"], new=["Ohio"]), paragraphs, baseline="old"
    )
    assert collect_tuples(
        comparison.where("model = 'new' AND clause = 'ALL'"), "wins", "z", "verdict"
    ) == [(30, 1, "undecided")]


def test_empty_log_returns_no_rows_and_rejects_missing_baseline(spark):
    log = make_reply_log(spark)
    paragraphs = asked(spark, "Ohio law")
    assert (
        detect_service_outages(log).isEmpty()
        and compare_language_models(log, paragraphs).isEmpty()
    )
    with pytest.raises(ValueError, match="no call to the baseline"):
        compare_language_models(log, paragraphs, baseline="missing")
