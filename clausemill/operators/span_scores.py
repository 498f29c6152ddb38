"""Span decoding and loss computation for start and end logits logged by an external model.

A logged row is valid if it matches a QA window of the input paragraphs and both arrays hold one finite
logit per token. Rows are deduplicated. Only paragraphs that appear in the log are tokenized.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import batch_udf, from_rows, to_rows
from clausemill.functions.vectors import argmax, is_finite, log_sum_exp
from clausemill.models.interfaces import Tokenizer
from clausemill.operators.metrics import mark_best, candidate_sort_key
from clausemill.operators.questions import PARAGRAPH_KEY, QUESTION_KEY
from clausemill.operators.windows import (
    WINDOW_KEY,
    best_of_windows,
    best_span,
    qa_windows,
    span_text,
)
from clausemill.runtime import materialize


def decode_first_windows(
    span_logits: DataFrame, paragraphs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Decode the first window's answer for each question and epoch, choosing start and end independently."""
    predictions = _filter_valid_logits(span_logits.where("window_no = 0")).select(
        *WINDOW_KEY,
        "epoch_no",
        "n_tokens",
        argmax("start_logits").alias("start"),
        argmax("end_logits").alias("end"),
    )
    start, end = F.col("start"), F.col("end")
    return _join_qa_windows(predictions, paragraphs, tokenizer).select(
        *QUESTION_KEY,
        "epoch_no",
        start.alias("start_position"),
        end.alias("end_position"),
        span_text(start, end).alias("predicted"),
    )


def decode_best_spans(
    span_logits: DataFrame, paragraphs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Decode the best span across windows for each question and epoch, unless "no answer" scores at least as high."""
    span = batch_udf(_best_spans, "array<int>", batch_size=1_024)(
        "start_logits", "end_logits", "context_start"
    )
    spans = _join_qa_windows(
        _filter_valid_logits(span_logits), paragraphs, tokenizer
    ).withColumn("span", span)
    candidates = spans.select(
        *WINDOW_KEY,
        "epoch_no",
        F.expr("double(start_logits[span[0]]) + end_logits[span[1]] AS score"),
        F.expr("double(start_logits[0]) + end_logits[0] AS null_score"),
        span_text(F.col("span")[0], F.col("span")[1]).alias("wording"),
    )
    return best_of_windows(candidates, [*QUESTION_KEY, "epoch_no"])


def compute_loss_per_epoch(
    span_logits: DataFrame, paragraphs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Compute each epoch's mean cross-entropy loss over all windows, and flag the lowest as ``best``."""
    start_loss = log_sum_exp("start_logits") - F.expr("start_logits[start_position]")
    end_loss = log_sum_exp("end_logits") - F.expr("end_logits[end_position]")
    epoch_losses = (
        _join_qa_windows(_filter_valid_logits(span_logits), paragraphs, tokenizer)
        .groupBy("epoch_no")
        .agg(
            F.count("*").alias("windows"),
            F.avg((start_loss + end_loss) / 2).alias("loss"),
        )
    )
    return mark_best(
        epoch_losses, candidate_sort_key("loss", "epoch_no", greater_is_better=False)
    )


def _filter_valid_logits(span_logits: DataFrame) -> DataFrame:
    n_tokens = F.size("start_logits")
    valid_logits = span_logits.where(
        is_finite("start_logits", n_tokens) & is_finite("end_logits", n_tokens)
    )
    return valid_logits.withColumn("n_tokens", n_tokens)


def _join_qa_windows(
    scores: DataFrame, paragraphs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    scores = materialize(scores.dropDuplicates([*WINDOW_KEY, "epoch_no"]))
    scored_paragraphs = paragraphs.join(
        scores.select(*PARAGRAPH_KEY).distinct(), PARAGRAPH_KEY, "left_semi"
    )
    return qa_windows(scored_paragraphs, tokenizer).join(
        scores, [*WINDOW_KEY, "n_tokens"]
    )


def _best_spans(
    start_logits: pa.Array, end_logits: pa.Array, context_starts: pa.Array
) -> pa.Array:
    windows = zip(
        to_rows(start_logits), to_rows(end_logits), context_starts.to_pylist()
    )
    return from_rows([best_span(*window) for window in windows], np.int32)
