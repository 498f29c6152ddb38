"""Streaming jobs over the LLM call log. Calls are deduplicated no matter how late a duplicate arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clausemill.functions.answers import matches_gold
from clausemill.operators.questions import REQUEST_KEY, explode_by_clause
from clausemill.operators.replies import CALL_KEY, CALL_ORDER
from clausemill.operators.skew import salted_left_join
from clausemill.runtime import broadcast_if_small, materialize
from clausemill.sources.store import StoredTable
from clausemill.streaming.runner import AVAILABLE_NOW, MicroBatch, StreamOptions, start


def upsert_latest_replies(
    replies: DataFrame, output: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the call counts and latest successful reply per model and request into ``output/latest_replies``."""
    table = StoredTable(replies.sparkSession, f"{output}/latest_replies")
    reply_struct = F.struct(*CALL_ORDER, F.coalesce("reply", F.lit("")).alias("reply"))
    requests = (
        replies.dropDuplicates(["reply_id"])
        .groupBy(*CALL_KEY)
        .agg(
            F.count("*").alias("calls"),
            F.expr("count_if(status != 'ok') AS failed"),
            F.max(F.when(F.col("status") == "ok", reply_struct)).alias("latest"),
        )
        .select(*CALL_KEY, "calls", "failed", "latest.reply_id", "latest.reply")
    )
    return start(
        requests,
        lambda batch: table.merge(batch.rows, CALL_KEY, notes=batch.stamp),
        table,
        options,
        "update",
    )


def monitor_accuracy(
    replies: DataFrame,
    paragraphs: DataFrame,
    output: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep ``output/daily_accuracy`` current: calls, failures and accuracy per model and day.

    Replies are judged against the asked paragraphs as they are when the stream starts. Each batch
    adds its counts to the stored days, so late calls correct the day that they belong to.
    """
    table = StoredTable(replies.sparkSession, f"{output}/daily_accuracy")
    gold = materialize(
        explode_by_clause(paragraphs).selectExpr(
            *REQUEST_KEY, "questions[0].gold AS gold"
        )
    )
    is_scored = F.expr("status = 'ok' AND gold IS NOT NULL")
    metric_conditions = {
        "calls": F.lit(True),
        "failed": F.expr("status != 'ok'"),
        "scored": is_scored,
        "correct": is_scored
        & matches_gold(F.col("gold"), F.coalesce("reply", F.lit(""))),
    }

    def process_batch(batch: MicroBatch) -> None:
        calls = materialize(batch.rows)
        batch_gold = gold.join(
            broadcast_if_small(calls.select("article_id").distinct()),
            "article_id",
            "left_semi",
        )
        # Avoid a broadcast join: the gold answers grow with the batch size and would be collected on the driver.
        counts = salted_left_join(
            calls.hint("merge"), batch_gold, REQUEST_KEY, salt_by="reply_id"
        ).select(
            "model",
            F.to_date("requested_at").alias("day"),
            *(
                condition.cast("bigint").alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        if table.exists():
            counts = counts.unionByName(table.read().drop("accuracy"))
        daily_totals = counts.groupBy("model", "day").agg(
            *(F.sum(name).alias(name) for name in metric_conditions)
        )
        table.replace(
            daily_totals.withColumn("accuracy", F.try_divide("correct", "scored")),
            notes=batch.stamp,
        )

    return start(replies.dropDuplicates(["reply_id"]), process_batch, table, options)
