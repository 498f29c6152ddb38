"""Compute accuracy, pending requests, cost and latency from the call log of hosted language models.

A request can be logged any number of times, so every operator aggregates the log per request
before joining it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.functions.answers import matches_gold, is_not_found_reply
from clausemill.functions.batches import batch_udf, from_rows
from clausemill.functions.common import typed_literal
from clausemill.functions.text import has_word, normalize_whitespace, strip
from clausemill.operators.metrics import aggregate_by_clause
from clausemill.operators.questions import (
    PARAGRAPH_KEY,
    QUESTION_KEY,
    REQUEST_KEY,
    explode_by_clause,
    explode_by_question,
)
from clausemill.operators.splits import SEED
from clausemill.runtime import collect_bounded
from clausemill.taxonomy import NOT_FOUND

CALL_KEY = ["model", *REQUEST_KEY]
CALL_ORDER = ["requested_at", "reply_id"]
USD_PER_CALL = 0.001
BOOTSTRAP_RESAMPLES = 1_000
MAX_MODELS = 10_000


def latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest successful reply per model and request as ``predicted``, treating null as empty."""
    latest = F.max_by(F.coalesce("reply", F.lit("")), F.struct(*CALL_ORDER))
    return (
        replies.where("status = 'ok'").groupBy(*CALL_KEY).agg(latest.alias("predicted"))
    )


def evaluate_replies(replies: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Evaluate each model's latest successful reply against the gold answer of each question in ``paragraphs``."""
    gold = F.col("gold")
    predicted = F.col("predicted")
    return (
        latest_replies(replies)
        .join(explode_by_question(paragraphs), REQUEST_KEY)
        .select(
            "model",
            *QUESTION_KEY,
            "clause",
            gold,
            predicted,
            matches_gold(gold, predicted).alias("correct"),
            matches_gold(gold, predicted, reject_empty=True).alias("strict_correct"),
        )
    )


def compute_reply_accuracy(replies: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Compute accuracy, false positives (``invented``) and false negatives (``missed``) per model and clause."""
    is_incorrect = ~F.col("correct")
    return aggregate_by_clause(
        evaluate_replies(replies, paragraphs),
        ["model"],
        F.count("correct").alias("pairs"),
        F.expr("avg(int(correct)) AS accuracy"),
        F.expr("avg(int(strict_correct)) AS strict_accuracy"),
        F.count_if(is_incorrect & (F.col("gold") == NOT_FOUND)).alias("invented"),
        F.count_if(is_incorrect & is_not_found_reply(F.col("predicted"))).alias(
            "missed"
        ),
        groups=replies.select("model").distinct(),
    )


def compute_reply_grounding(replies: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Count the latest replies that quote their paragraph, per model and clause. No annotations are required.

    Each reply is classified as ``blank``, ``declined`` (not found), ``verbatim``, ``respaced`` (a quote after
    whitespace normalization) or ``unsupported``. ``quote_rate`` is the share of quotes in the last three categories.
    """
    reply = F.col("predicted")
    context = F.col("context")
    category = (
        F.when(~has_word(reply), "blank")
        .when(context.contains(strip(reply)), "verbatim")
        .when(is_not_found_reply(reply), "declined")
        .when(
            normalize_whitespace(context).contains(normalize_whitespace(reply)),
            "respaced",
        )
        .otherwise("unsupported")
    )
    classified = (
        latest_replies(replies)
        .join(paragraphs.where(context.isNotNull()), PARAGRAPH_KEY)
        .withColumn("kind", category)
    )
    categories = ("blank", "declined", "verbatim", "respaced", "unsupported")
    counts = aggregate_by_clause(
        classified,
        ["model"],
        *(F.expr(f"count_if(kind = '{name}') AS {name}") for name in categories),
    )
    return counts.selectExpr(
        "*",
        "try_divide(verbatim + respaced, verbatim + respaced + unsupported) AS quote_rate",
    )


def compare_with_spans(evaluated: DataFrame, spans: DataFrame) -> DataFrame:
    """Build a contingency table of language model vs. span model correctness on the questions both answered."""
    joined = evaluated.join(
        spans.select(*QUESTION_KEY, "epoch_no", F.col("predicted").alias("span")),
        QUESTION_KEY,
    )
    return (
        joined.withColumn("span_correct", matches_gold(F.col("gold"), F.col("span")))
        .groupBy("model", "epoch_no", "clause")
        .agg(
            F.count("*").alias("pairs"),
            F.expr("count_if(correct AND span_correct) AS both_right"),
            F.expr("count_if(correct AND NOT span_correct) AS only_llm"),
            F.expr("count_if(NOT correct AND span_correct) AS only_span"),
            F.expr("count_if(NOT correct AND NOT span_correct) AS both_wrong"),
        )
    )


def bootstrap_accuracy_intervals(
    evaluated: DataFrame, num_resamples: int = BOOTSTRAP_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for accuracy per model and clause, resampling whole articles.

    Articles with the same total and correct pair counts are interchangeable, so Spark reduces each
    group to a small histogram of those counts. Each resample is then exactly one multinomial draw
    over the histogram, at a cost that does not grow with the number of articles.
    """

    def bootstrap(histograms: pa.Array) -> pa.Array:
        intervals = []
        for histogram in histograms:
            pair_counts, correct_counts, frequencies = (
                field.to_numpy() for field in histogram.values.flatten()
            )
            draws = np.random.default_rng(seed).multinomial(
                frequencies.sum(), frequencies / frequencies.sum(), num_resamples
            )
            intervals.append(
                np.quantile(
                    draws @ correct_counts / (draws @ pair_counts), [0.025, 0.975]
                )
            )
        return from_rows(intervals, np.float64)

    count_exprs = (F.count("*").alias("asked"), F.count_if("correct").alias("hits"))
    article_counts = aggregate_by_clause(
        evaluated, ["model", "article_id"], *count_exprs
    )
    histogram_bins = article_counts.groupBy("model", "clause", "asked", "hits").agg(
        F.count("*").alias("articles")
    )
    group_stats = histogram_bins.groupBy("model", "clause").agg(
        F.expr("sum(asked * articles) AS pairs"),
        F.expr("sum(articles) AS n_articles"),
        F.expr("sum(hits * articles) / sum(asked * articles) AS accuracy"),
        F.sort_array(F.collect_list(F.struct("asked", "hits", "articles"))).alias(
            "histogram"
        ),
    )
    with_intervals = group_stats.withColumn(
        "ends", batch_udf(bootstrap, "array<double>", batch_size=64)("histogram")
    )
    return with_intervals.selectExpr("*", "ends[0] AS low", "ends[1] AS high").drop(
        "histogram", "ends"
    )


def list_logged_models(replies: DataFrame) -> list[str]:
    return sorted(
        collect_bounded(replies.select("model").distinct(), MAX_MODELS, "models")[
            "model"
        ].to_pylist()
    )


def get_pending_requests(replies: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Return the requests that have no successful reply yet, for every model in the log."""
    models = list_logged_models(replies)
    expected_requests = explode_by_clause(paragraphs).select(
        *REQUEST_KEY, F.explode(typed_literal(models, "array<string>")).alias("model")
    )
    history = replies.groupBy(*CALL_KEY).agg(
        F.count_distinct("reply_id").alias("attempts"),
        F.max_by("status", F.struct(*CALL_ORDER)).alias("last_status"),
        F.expr("any(status = 'ok') AS settled"),
    )
    pending = expected_requests.join(history, CALL_KEY, "left").where(
        "settled IS NOT TRUE"
    )
    return pending.selectExpr(
        *CALL_KEY, "coalesce(attempts, 0) AS attempts", "last_status"
    )


def compute_monthly_usage(
    replies: DataFrame, usd_per_call: float = USD_PER_CALL
) -> DataFrame:
    """Aggregate usage per model and month.

    Volume and cost are exact. Latency percentiles and distinct article counts are estimated with mergeable sketches.
    """
    calls = replies.select(
        "reply_id",
        "model",
        "requested_at",
        "status",
        "article_id",
        "prompt_tokens",
        "reply_tokens",
        "latency_ms",
    ).distinct()
    month = F.left(F.to_date("requested_at").cast("string"), F.lit(len("YYYY-MM")))
    usage = calls.groupBy("model", month.alias("month")).agg(
        F.count("*").alias("calls"),
        F.expr("count_if(status != 'ok') AS failed"),
        F.expr(
            "sum(bigint(coalesce(prompt_tokens, 0)) + coalesce(reply_tokens, 0)) AS tokens"
        ),
        (F.expr("count_if(status = 'ok')") * usd_per_call).alias("cost_usd"),
        F.expr(
            "percentile_approx(if(status = 'ok', latency_ms, NULL), array(0.5, 0.95, 0.99)) AS latency"
        ),
        F.expr(
            "hll_sketch_estimate(hll_sketch_agg(article_id, 14)) AS approx_articles"
        ),
    )
    percentiles = [
        "latency[0] AS p50_ms",
        "latency[1] AS p95_ms",
        "latency[2] AS p99_ms",
    ]
    return usage.selectExpr(
        "model",
        "month",
        "calls",
        "failed",
        "tokens",
        "cost_usd",
        *percentiles,
        "approx_articles",
    )
