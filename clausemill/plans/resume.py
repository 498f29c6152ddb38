"""Resume an incomplete extraction run from its call log."""

from collections.abc import Callable
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.answers import matches_gold
from clausemill.functions.common import typed_literal
from clausemill.functions.prompts import extraction_request
from clausemill.models.interfaces import Generator
from clausemill.operators.metrics import extraction_scores
from clausemill.operators.questions import (
    PARAGRAPH_KEY,
    QUESTION_KEY,
    distinct_question_clauses,
    explode_by_question,
)
from clausemill.operators.replies import CALL_KEY, latest_replies, list_logged_models
from clausemill.plans.extract import question_prediction_columns
from clausemill.plans.generation import (
    DEFAULT_LIMITS,
    CallLimits,
    GenerationError,
    generate,
)
from clausemill.runtime import stage
from clausemill.sources.store import StoredTable

LOGGED = "logged"
NEW = "new"
UNANSWERED = "unanswered"


def resume_extractions(
    replies: DataFrame,
    paragraphs: DataFrame,
    generator_factory: Callable[[str], Generator],
    output: str,
    limits: CallLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Send the pending requests for each model in the ``replies`` log, and score both logged and new answers.

    ``generator_factory`` returns the generator for a model name. Models run sequentially, so ``limits`` apply to the
    whole job. New replies are stored per model, and a restart skips requests whose replies are logged or stored.

    Writes and returns ``results``, with one row per model and question. Its ``source`` is ``logged``, ``new`` or
    ``unanswered``; ``predicted`` and ``correct`` are null for unanswered rows. The ``unanswered`` table lists pending
    requests with their last error, and ``accuracy`` contains each model's score and unanswered count.

    A failed model run does not stop the other models: its rows are flagged ``run_failed``, and the job raises after
    writing all three tables. With strict limits, the job instead fails fast on the first failed call.
    """
    spark = replies.sparkSession
    models = list_logged_models(replies)
    model_col = F.explode(typed_literal(models, "array<string>")).alias("model")
    progress = stage(_build_paragraph_progress(paragraphs, replies, models), "progress")
    predicted = _logged_reply(F.col("model"), F.col("clause")).alias("predicted")
    pairs = (
        explode_by_question(progress)
        .select("*", model_col)
        .select("model", *QUESTION_KEY, "clause", "gold", predicted)
    )

    logged = pairs.where("predicted IS NOT NULL").selectExpr(
        "*", f"'{LOGGED}' AS source", "string(NULL) AS error"
    )
    prediction_dfs, errors = [], {}
    for model in models:
        calls_table = StoredTable(
            spark, f"{output}/calls/{sha256(model.encode()).hexdigest()[:16]}"
        )
        run = generate(
            _get_pending_paragraphs(progress, model),
            extraction_request,
            generator_factory(model),
            calls_table,
            limits,
        )
        prediction_dfs.append(
            _explode_predictions(run.checked() if limits.strict else run.rows)
        )
        if run.fault:
            errors[model] = run.fault

    flag_cols = {
        "correct": matches_gold(F.col("gold"), F.col("predicted")),
        "run_failed": F.col("model").isin(list(errors)),
    }
    resumed = stage(
        reduce(DataFrame.unionByName, prediction_dfs, logged.limit(0)), "resumed-pairs"
    )
    evaluated = logged.unionByName(resumed).withColumns(flag_cols)
    output_cols = ("model", *QUESTION_KEY, "clause", "source", "predicted", *flag_cols)
    results = StoredTable(spark, f"{output}/results").replace(
        evaluated.select(*output_cols)
    )
    unanswered = (
        resumed.where(F.col("source") == UNANSWERED)
        .select(*CALL_KEY, "error")
        .distinct()
    )
    StoredTable(spark, f"{output}/unanswered").replace(unanswered)
    scores = extraction_scores(
        results, ["model"], groups=spark.range(1).select(model_col)
    )
    StoredTable(spark, f"{output}/accuracy").replace(
        scores.withColumn("run_failed", flag_cols["run_failed"])
    )
    if errors:
        raise GenerationError(
            " ".join(
                f"The run of {model!r} failed: {error}"
                for model, error in errors.items()
            )
        )
    return results


def _build_paragraph_progress(
    paragraphs: DataFrame, replies: DataFrame, models: list[str]
) -> DataFrame:
    """Return each paragraph's ``questions`` and ``logged`` replies, plus its ``text`` if any request is pending.

    The log cannot distinguish paragraphs with the same key, so ``asked`` combines the questions of all duplicates.
    """
    reply_map = F.map_from_entries(
        F.collect_list(F.struct(F.struct("model", "clause"), "predicted"))
    )
    logged = (
        latest_replies(replies).groupBy(*PARAGRAPH_KEY).agg(reply_map.alias("logged"))
    )
    questions = F.expr(
        "transform(questions, qa -> struct(qa.qa_pos, qa.clause, qa.gold)) AS questions"
    )
    valid_paragraphs = paragraphs.dropna(subset=PARAGRAPH_KEY).select(
        *PARAGRAPH_KEY, "context", questions
    )
    all_questions = F.flatten(
        F.collect_list("questions").over(Window.partitionBy(*PARAGRAPH_KEY))
    )
    is_pending = F.exists(
        typed_literal(models, "array<string>"),
        lambda model: F.size(_pending_questions(model)) > 0,
    )
    joined = valid_paragraphs.join(logged, PARAGRAPH_KEY, "left").withColumn(
        "asked", all_questions
    )
    return joined.withColumn("text", F.when(is_pending, F.col("context"))).drop(
        "context"
    )


def _logged_reply(model: Column, clause: Column) -> Column:
    return F.col("logged")[F.struct(model.alias("model"), clause.alias("clause"))]


def _pending_questions(model: Column) -> Column:
    return F.filter("asked", lambda qa: _logged_reply(model, qa["clause"]).isNull())


def _get_pending_paragraphs(progress: DataFrame, model: str) -> DataFrame:
    """Return the model's pending ``questions`` per paragraph, with their clauses as ``topics`` and the ``text``."""
    model_col = F.lit(model)
    paragraphs = progress.select(
        model_col.alias("model"),
        *PARAGRAPH_KEY,
        "text",
        _pending_questions(model_col).alias("questions"),
    )
    return paragraphs.where("size(questions) > 0").withColumn(
        "topics", distinct_question_clauses()
    )


def _explode_predictions(requests: DataFrame) -> DataFrame:
    source = F.when(F.col("answered"), NEW).otherwise(UNANSWERED).alias("source")
    return requests.select(
        "model", *PARAGRAPH_KEY, *question_prediction_columns(), source, "error"
    )
