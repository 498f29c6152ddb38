"""Detect service outages in an extraction run and measure how failed calls affect model scores."""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.answers import matches_gold
from clausemill.functions.common import typed_literal
from clausemill.operators.metrics import aggregate_by_clause
from clausemill.operators.questions import QUESTION_KEY, explode_by_question
from clausemill.operators.replies import (
    CALL_KEY,
    CALL_ORDER,
    latest_replies,
    list_logged_models,
)
from clausemill.operators.skew import salted_left_join, with_offsets
from clausemill.runtime import stage

MIN_OUTAGE_REQUESTS = 3
CONFIDENCE_LEVEL = 0.95

_FAILURE_STREAK_KEY = ["model", "stretch"]


def detect_service_outages(
    replies: DataFrame, min_requests: int = MIN_OUTAGE_REQUESTS
) -> DataFrame:
    """Find each model's streaks of consecutive failed calls that cover at least ``min_requests`` distinct requests.

    The threshold counts requests rather than calls, because retries of one bad request do not indicate an outage.
    Calls are deduplicated and ordered by request time and then id, regardless of when they were logged.

    Each outage includes ``first_reply_id``, ``started_at``, ``last_failed_at`` and ``last_status``. ``recovered_at``
    is the time of the next success, or null if the outage is ongoing. ``requests`` counts the distinct requests among
    its ``failed_calls``, and ``unanswered`` counts those with no successful reply anywhere in the log.
    """
    if min_requests < 1:
        raise ValueError("An outage takes at least one failed request.")
    calls = _assign_failure_streaks(replies)
    is_success = F.col("status") == "ok"
    failures = (
        calls.where(~is_success)
        .groupBy(*CALL_KEY, "stretch")
        .agg(
            F.min(F.struct(*CALL_ORDER)).alias("earliest"),
            F.max(F.struct(*CALL_ORDER, "status")).alias("latest"),
            F.count("*").alias("calls"),
        )
    )
    answered_requests = (
        calls.where(is_success)
        .select(*CALL_KEY, F.lit(True).alias("answered"))
        .distinct()
    )
    outages = (
        salted_left_join(failures, answered_requests, CALL_KEY, salt_by="stretch")
        .groupBy(*_FAILURE_STREAK_KEY)
        .agg(
            F.min("earliest")["reply_id"].alias("first_reply_id"),
            F.min("earliest")["requested_at"].alias("started_at"),
            F.max("latest")["requested_at"].alias("last_failed_at"),
            F.max("latest")["status"].alias("last_status"),
            F.sum("calls").alias("failed_calls"),
            F.count("*").alias("requests"),
            F.count_if(F.isnull("answered")).alias("unanswered"),
        )
        .where(F.col("requests") >= min_requests)
    )
    recoveries = calls.where(is_success).select(
        *_FAILURE_STREAK_KEY, F.col("requested_at").alias("recovered_at")
    )
    return outages.join(recoveries, _FAILURE_STREAK_KEY, "left").drop("stretch")


def compare_language_models(
    replies: DataFrame,
    paragraphs: DataFrame,
    baseline: str | None = None,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Score every logged model on all pairs, per clause and overall, and test it against a ``baseline`` model.

    ``accuracy`` covers only answered pairs, so it is inflated when calls fail on the hard ones. ``worst_case`` and
    ``best_case`` bound it by treating all ``unanswered`` pairs as incorrect or correct, respectively.

    The baseline defaults to the model with the most correct pairs, with ties broken by name. Among the pairs that
    both answered (``shared``), ``wins`` counts those that only the model got right, and ``losses`` those that only
    the baseline did. ``z`` is McNemar's statistic clustered by article: each article's net wins are one observation,
    since pairs within an article are not independent. It is null if every article has zero net wins. The ``verdict``
    is ``better`` or ``worse`` if ``z`` is significant in a two-sided test at ``confidence``, and ``undecided``
    otherwise. Each row is a separate test, with no correction for multiple comparisons.
    """
    if not 0 < confidence < 1:
        raise ValueError("The confidence must lie between 0 and 1.")
    models = list_logged_models(replies)
    if baseline is not None and baseline not in models:
        raise ValueError(f"The log has no call to the baseline {baseline!r}.")
    evaluated = _evaluate_all_pairs(replies, paragraphs, models)
    baseline_name = F.lit(
        _find_most_accurate_model(evaluated) if baseline is None else baseline
    ).cast("string")

    score = F.col("correct").cast("int")
    baseline_score = F.max(F.when(F.col("model") == baseline_name, score)).over(
        Window.partitionBy(*QUESTION_KEY)
    )
    counts = {
        "pairs": F.count("*"),
        "unanswered": F.count_if(F.isnull("correct")),
        "hits": F.count_if("correct"),
        "shared": F.count("gain"),
        "wins": F.count_if(F.col("gain") > 0),
        "losses": F.count_if(F.col("gain") < 0),
    }
    score_diffs = evaluated.withColumn("gain", score - baseline_score)
    article_counts = aggregate_by_clause(
        score_diffs,
        ["model", "article_id"],
        *(count.alias(name) for name, count in counts.items()),
    )
    totals = article_counts.groupBy("model", "clause").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.expr("try_divide(sum(wins - losses), sqrt(sum(pow(wins - losses, 2)))) AS z"),
    )
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    verdict = (
        F.when(F.col("z") >= z_critical, "better")
        .when(F.col("z") <= -z_critical, "worse")
        .otherwise("undecided")
    )
    return totals.select(
        *("model", "clause", "pairs", "unanswered"),
        F.expr("try_divide(hits, pairs - unanswered) AS accuracy"),
        F.expr("hits / pairs AS worst_case"),
        F.expr("(hits + unanswered) / pairs AS best_case"),
        baseline_name.alias("baseline"),
        *("shared", "wins", "losses", "z"),
        verdict.alias("verdict"),
    )


def _assign_failure_streaks(replies: DataFrame) -> DataFrame:
    """Deduplicate calls and assign each a streak id (``stretch``): the count of its model's earlier successes.

    A streak consists of consecutive failures and the success that ends them. Calls are range-partitioned, so
    those with the same model or timestamp can be spread across many tasks.
    """
    sorted_calls = (
        replies.select(*CALL_KEY, *CALL_ORDER, "status")
        .distinct()
        .orderBy("model", *CALL_ORDER)
    )
    # These ids follow the sort order but depend on the partitioning, so materialize them before use.
    indexed_calls = stage(
        sorted_calls.withColumn("position", F.monotonically_increasing_id()),
        "ordered-calls",
    )
    running_counts = with_offsets(
        indexed_calls.withColumn("successes", F.expr("int(status = 'ok')")),
        ["model"],
        "successes",
    )
    return stage(
        running_counts.selectExpr(*sorted_calls.columns, "offset AS stretch"),
        "call-stretches",
    )


def _evaluate_all_pairs(
    replies: DataFrame, paragraphs: DataFrame, models: list[str]
) -> DataFrame:
    """Return one row per model and pair, with a null ``correct`` if the model has no successful reply."""
    model_col = F.explode(typed_literal(models, "array<string>")).alias("model")
    pairs = explode_by_question(paragraphs).select(
        model_col, *QUESTION_KEY, "clause", "gold"
    )
    is_correct = matches_gold(F.col("gold"), F.col("predicted")).alias("correct")
    evaluated = pairs.join(latest_replies(replies), CALL_KEY, "left").select(
        "model", *QUESTION_KEY, "clause", is_correct
    )
    return stage(evaluated, "judged-pairs")


def _find_most_accurate_model(evaluated: DataFrame) -> str | None:
    best = (
        evaluated.groupBy("model")
        .agg(F.count_if("correct").alias("hits"))
        .orderBy(F.desc("hits"), "model")
        .first()
    )
    return None if best is None else best.model
