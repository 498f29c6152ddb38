"""Run batch inference on DataFrames with caller-supplied encoders, sequence classifiers and span models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import (
    batch_udf,
    from_rows,
    build_model_inputs,
    pad_sequences,
    to_rows,
)
from clausemill.functions.text import SlidingWindow
from clausemill.functions.vectors import argmax, top_probability
from clausemill.models.interfaces import (
    CountingEncoder,
    Encoder,
    SequenceClassifier,
    SpanModel,
    Tokenizer,
)
from clausemill.operators.contracts import Contracts
from clausemill.operators.labels import decode_label
from clausemill.operators.questions import QUESTION_KEY
from clausemill.operators.tokens import MAX_LENGTH
from clausemill.operators.windows import (
    QA_WINDOW,
    WINDOW_KEY,
    best_of_windows,
    best_span,
    qa_windows,
    span_text,
)

BATCH_SIZE = 16
ENCODER_BATCH_SIZE = 64


def embed_text(
    text: Column | str, encoder: Encoder, batch_size: int = ENCODER_BATCH_SIZE
) -> Column:
    """Embed non-null text as a double-precision vector for comparison."""
    return _encode(text, encoder, batch_size, np.float64, "array<double>")


def embedding(
    text: Column | str, encoder: Encoder, batch_size: int = ENCODER_BATCH_SIZE
) -> Column:
    """Embed non-null text as a single-precision vector for storage."""
    return _encode(text, encoder, batch_size, np.float32, "array<float>")


def embed_text_with_count(
    text: Column | str, encoder: Encoder, batch_size: int = ENCODER_BATCH_SIZE
) -> Column:
    """Encode non-null text as ``struct<n_known, embedding>`` in one call. ``n_known`` is null if unsupported."""
    supports_counts = isinstance(encoder, CountingEncoder)

    def encode_and_count(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        vectors, counts = (
            encoder.encode_and_count(texts)
            if supports_counts
            else (encoder.encode(texts), [None] * len(texts))
        )
        fields = [pa.array(counts, pa.int64()), from_rows(vectors, np.float32)]
        return pa.StructArray.from_arrays(fields, ["n_known", "embedding"])

    return batch_udf(
        encode_and_count, "struct<n_known: bigint, embedding: array<float>>", batch_size
    )(text)


def _encode(
    text: Column | str, encoder: Encoder, batch_size: int, dtype: type, return_type: str
) -> Column:
    def encode_texts(texts: pa.Array) -> pa.Array:
        return from_rows(encoder.encode(texts.to_pylist()), dtype)

    return batch_udf(encode_texts, return_type, batch_size)(text)


def classify_texts(
    texts: DataFrame,
    tokenizer: Tokenizer,
    classifier: SequenceClassifier,
    batch_size: int = BATCH_SIZE,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Replace ``text`` with the ``predicted`` label and ``probability``, truncating inputs to ``max_length`` tokens."""

    def predict_logits(batch: pa.Array) -> pa.Array:
        sequences = [ids[: max_length - 2] for ids in tokenizer.ids(batch.to_pylist())]
        return from_rows(
            classifier.logits(*build_model_inputs(sequences, tokenizer.special)),
            np.float64,
        )

    scored_texts = texts.withColumn(
        "logits", batch_udf(predict_logits, "array<double>", batch_size)("text")
    )
    prediction_cols = {
        "predicted": decode_label(argmax("logits"), list(classifier.labels)),
        "probability": top_probability("logits"),
    }
    return scored_texts.withColumns(prediction_cols).drop("text", "logits")


def classify_contracts(
    contracts: Contracts,
    tokenizer: Tokenizer,
    classifier: SequenceClassifier,
    batch_size: int = BATCH_SIZE,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Run ``classify_texts`` on contracts of any size, truncating first so excess text stays in the JVM."""
    return classify_texts(
        contracts.openings(max_length), tokenizer, classifier, batch_size, max_length
    )


def extract_spans(
    paragraphs: DataFrame,
    tokenizer: Tokenizer,
    model: SpanModel,
    batch_size: int = BATCH_SIZE,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Extract each question's answer from its first window, returning ``clause``, ``gold`` and ``predicted``.

    Start and end positions are chosen independently, each as the argmax of its logits.
    """

    def predict_span_positions(sequences: pa.Array) -> pa.Array:
        positions = np.zeros((len(sequences), 2), np.int32)
        if sequences.null_count < len(sequences):
            input_ids, mask = pad_sequences(
                to_rows(sequences.drop_null()), tokenizer.special.padding
            )
            masked_logits = np.where(mask == 1, model.logits(input_ids, mask), -np.inf)
            positions[sequences.is_valid().to_numpy(zero_copy_only=False)] = (
                masked_logits.argmax(axis=-1).T
            )
        return from_rows(positions, np.int32)

    windows = qa_windows(
        paragraphs, tokenizer, SlidingWindow(max_length, overlap=0), keep_skipped=True
    )
    first_windows = windows.where("window_no IS NULL OR window_no = 0")
    spans = first_windows.withColumn(
        "span", batch_udf(predict_span_positions, "array<int>", batch_size)("sequence")
    )
    predicted = span_text(F.col("span")[0], F.col("span")[1])
    return spans.select(*QUESTION_KEY, "clause", "gold", predicted.alias("predicted"))


def extract_spans_all_windows(
    paragraphs: DataFrame,
    tokenizer: Tokenizer,
    model: SpanModel,
    batch_size: int = BATCH_SIZE,
    window: SlidingWindow = QA_WINDOW,
) -> DataFrame:
    """Like ``extract_spans``, but select the best span across all windows to support contexts of any length.

    Logits stay local to the task that computes them; only each window's best span is shuffled.
    """

    def predict_best_spans(sequences: pa.Array, context_starts: pa.Array) -> pa.Array:
        scored_spans = np.zeros((len(sequences), 4))
        if sequences.null_count < len(sequences):
            inputs = to_rows(sequences.drop_null())
            logits = model.logits(*pad_sequences(inputs, tokenizer.special.padding))
            valid_indices = np.flatnonzero(sequences.is_valid())
            for row_idx, ids, start_logits, end_logits in zip(
                valid_indices, inputs, *logits
            ):
                start, end = best_span(
                    start_logits[: len(ids)],
                    end_logits[: len(ids)],
                    context_starts[row_idx].as_py(),
                )
                scored_spans[row_idx] = (
                    start,
                    end,
                    start_logits[start] + end_logits[end],
                    start_logits[0] + end_logits[0],
                )
        return pa.StructArray.from_arrays(
            list(scored_spans.T), ["start", "end", "score", "null_score"]
        )

    return_type = (
        "struct<start: double, end: double, score: double, null_score: double>"
    )
    span = batch_udf(predict_best_spans, return_type, batch_size)(
        "sequence", "context_start"
    )
    windows = qa_windows(paragraphs, tokenizer, window, keep_skipped=True).withColumn(
        "span", span
    )
    wording = span_text(
        F.col("span.start").cast("int"), F.col("span.end").cast("int")
    ).alias("wording")
    candidates = windows.select(
        *WINDOW_KEY, "clause", "gold", "span.score", "span.null_score", wording
    )
    question_cols = [*QUESTION_KEY, "clause", "gold"]
    return best_of_windows(candidates, question_cols).select(
        *question_cols, "predicted"
    )
