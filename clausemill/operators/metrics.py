"""Evaluation metrics for classification, extraction and search, computed for any number of models at once.

Classification metrics expect ``truth`` and ``predicted`` columns. ``by`` lists the columns that
identify a run. All counts use partial aggregation, so only a few rows per task are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal
from clausemill.runtime import materialize
from clausemill.taxonomy import ALL

COMPARISON_DECIMALS = 9


def _compute_per_label_metrics(
    predictions: DataFrame, by: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    confusion_counts = predictions.groupBy(*by, "truth", "predicted").agg(
        F.count("*").alias("n")
    )
    relevant_labels = F.array_union(
        F.array_compact(F.array("truth", "predicted")),
        typed_literal(list(labels), "array<string>"),
    )
    label_counts = (
        confusion_counts.withColumn("label", F.explode(relevant_labels))
        .groupBy(*by, "label")
        .agg(
            F.expr("sum(if(truth = label, n, 0)) AS support"),
            F.expr("sum(if(predicted = label, n, 0)) AS claimed"),
            F.expr("sum(if(truth = label AND predicted = label, n, 0)) AS hits"),
        )
    )
    return label_counts.selectExpr(
        "*",
        "support + claimed > 0 AS occurs",
        "hits / greatest(claimed, 1) AS precision",
        "hits / greatest(support, 1) AS recall",
        "2 * hits / greatest(support + claimed, 1) AS f1",
    )


def classification_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``contracts``, ``n_labels``, ``accuracy`` and ``macro_f1`` for each run.

    Macro F1 is the unweighted mean over all true and predicted labels, so a label that appears only
    in the predictions counts as 0.
    """
    return (
        _compute_per_label_metrics(predictions, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("contracts"),
            F.count("*").alias("n_labels"),
            F.expr("sum(hits) / sum(support) AS accuracy"),
            F.avg("f1").alias("macro_f1"),
        )
    )


def classification_report(
    predictions: DataFrame, by: Sequence[str] = (), labels: Sequence[str] = ()
) -> DataFrame:
    """Report per-label precision, recall, F1 and support, plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows.

    Any ``labels`` absent from the data are reported with zeros and excluded from the averages.
    """
    metrics = ("precision", "recall", "f1")

    def build_summary_row(name: str, sql_template: str) -> Column:
        metric_cols = (
            F.expr(sql_template.format(metric)).alias(metric) for metric in metrics
        )
        return F.struct(
            F.lit(name).alias("label"), *metric_cols, F.sum("support").alias("support")
        )

    summary_rows = F.array(
        build_summary_row("accuracy", "sum(hits) / sum(support)"),
        build_summary_row("macro avg", "avg({}) FILTER (WHERE occurs)"),
        build_summary_row("weighted avg", "sum({} * support) / sum(support)"),
    )
    report_rows = F.concat(
        F.sort_array(F.collect_list(F.struct("label", *metrics, "support"))),
        summary_rows,
    )
    reports = (
        _compute_per_label_metrics(predictions, by, labels)
        .groupBy(*by)
        .agg(report_rows.alias("lines"))
    )
    return reports.select(*by, F.inline("lines")).where("support IS NOT NULL")


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-zero cells, each with its share of the true label and its minimum ``filename`` as an example."""
    confusion_counts = predictions.groupBy(*by, "truth", "predicted").agg(
        F.count("*").alias("contracts"), F.min("filename").alias("example")
    )
    share = F.col("contracts") / F.sum("contracts").over(
        Window.partitionBy(*by, "truth")
    )
    return confusion_counts.select(
        *by, "truth", "predicted", "contracts", share.alias("share"), "example"
    )


def candidate_sort_key(
    metric: str, candidate: Column | str, greater_is_better: bool = True
) -> Column:
    """Build a best-first sort key, rounding away floating-point noise and breaking ties by lowest ``candidate``."""
    rounded_metric = F.round(metric, COMPARISON_DECIMALS)
    return F.struct(-rounded_metric if greater_is_better else rounded_metric, candidate)


def mark_best(candidates: DataFrame, sort_key: Column) -> DataFrame:
    """Add a ``best`` flag that is true for the row with the minimum ``sort_key``."""
    candidates = materialize(candidates)
    return candidates.withColumn(
        "best", sort_key == candidates.agg(F.min(sort_key)).scalar()
    )


def aggregate_by_clause(
    results: DataFrame,
    by: Sequence[str],
    *agg_exprs: Column,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Aggregate per ``clause``, with an ``ALL`` rollup row across clauses.

    Every row of ``groups`` gets an ``ALL`` row even if it has no results. This adds placeholder rows whose
    other columns are null, so ``agg_exprs`` should count a column rather than use ``count(*)``.
    """
    rows = results.withColumn("clause", F.explode(F.array("clause", F.lit(ALL))))
    if groups is not None:
        rows = rows.unionByName(
            groups.withColumn("clause", F.lit(ALL)), allowMissingColumns=True
        )
    return rows.groupBy(*by, "clause").agg(*agg_exprs)


def extraction_scores(
    results: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Compute ``pairs``, ``correct``, ``accuracy`` and ``unanswered`` per clause and overall.

    A pair with a null ``correct`` flag is unanswered. It counts towards ``pairs`` but is excluded from accuracy.
    """
    metric_exprs = (
        "count(is_pair) AS pairs",
        "count_if(correct) AS correct",
        "avg(int(correct)) AS accuracy",
        "count(is_pair) - count(correct) AS unanswered",
    )
    return aggregate_by_clause(
        results.withColumn("is_pair", F.lit(True)),
        by,
        *map(F.expr, metric_exprs),
        groups=groups,
    )


def ranking_scores(
    questions: DataFrame, hits: DataFrame, methods: Sequence[str], k: int
) -> DataFrame:
    """Compute ``questions``, precision at ``k``, ``mrr`` and mean ``chance`` per search method, by clause and overall.

    ``questions`` has ``query_id``, ``clause`` and ``chance``, and ``hits`` has ``method``, ``query_id``, ``rank`` and
    ``relevant``. Questions without a relevant hit score 0, including those with no hits at all.
    """
    join_keys = ["method", "query_id"]
    relevant_hit_stats = (
        hits.where("relevant")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n"), F.min("rank").alias("best"))
    )
    method_col = F.explode(F.lit(list(methods))).alias("method")
    return aggregate_by_clause(
        questions.select(method_col, "query_id", "clause", "chance").join(
            relevant_hit_stats, join_keys, "left"
        ),
        ["method"],
        F.count("chance").alias("questions"),
        F.expr(
            f"try_divide(coalesce(sum(n), 0), {k} * count(chance)) AS precision_at_{k}"
        ),
        F.expr("try_divide(coalesce(sum(1 / best), 0), count(chance)) AS mrr"),
        F.avg("chance").alias("chance"),
        groups=questions.sparkSession.range(1).select(method_col),
    )
