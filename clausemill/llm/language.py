"""Word-level language identification with a linear-chain conditional random field (CRF)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal
from clausemill.llm.arrays import (
    LETTER,
    MARK,
    byte_classes,
    character_classes,
    to_binary_array,
    find_runs,
    to_utf8_buffer,
    sanitize_text,
    with_arrow_columns,
)
from clausemill.llm.crf import forward_backward
from clausemill.llm.relational import stage_narrow
from clausemill.operators.skew import top_n_per_group
from clausemill.runtime import collect_bounded, stage

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_PREDICTION_SCHEMA = """lang_pred string, score double, n_words int,
    lang_spans array<struct<start: int, end: int, lang: string>>"""
_HASH_BITS = 16
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_LONGEST_LEXICON_WORD = 40
_WORDS_PER_RUN, _RUNS_PER_SEQUENCE = 40, 4
_SEQUENCES_TIMES_LANGUAGES = 2048
_SEQUENCES_PER_TASK = 512
_MAX_GRADIENT_BYTES = 64 << 20
_WORD_RATE = 0.05
_TRANSITION_RATE = 0.5
_PENALTY = 0.1
_BATCH_BYTES_TIMES_LANGUAGES = 2 << 20


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """CRF log-potentials: ``weights`` per language and feature, ``transitions`` between adjacent words' languages."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 4000,
    examples_per_language: int = 1000,
    lexicon_size: int = 300,
    epochs: int = 3,
    n_batches: int = 6,
) -> LanguageModel:
    """Train the CRF on the full texts of a bounded sample of labelled rows (``doc_id``, ``text``, ``lang``).

    Randomly samples up to ``max_examples`` rows that have a language and at least one letter, round-robin across
    languages and capped at ``examples_per_language`` each. The id is only used to seed the sampling. Labels are
    per document, so texts are split into runs of words and recombined into code-switched sequences, which lets the
    model learn transitions too. The sequences are never collected to the driver. Each epoch takes ``n_batches``
    Adagrad steps to maximize the conditional likelihood, with gradients summed across all tasks.

    Duplicate rows count once, and other columns are ignored. If no row is usable, the model has no languages.
    More than ``MAX_LANGUAGES`` languages raises an error.
    """
    if min(max_examples, examples_per_language, epochs, n_batches) < 1:
        raise ValueError(
            "The sample's bounds, the epochs and the batches must each be at least 1."
        )
    runs, n_runs, languages = _sample_training_runs(
        labelled, max_examples, examples_per_language
    )
    lexicons = _build_lexicons(runs, languages, lexicon_size)
    n_languages = len(languages)
    n_features = (1 << _HASH_BITS) + sum(len(lexicon) + 1 for lexicon in lexicons)
    model = LanguageModel(
        languages,
        lexicons,
        *(
            np.zeros((n_languages, size), np.float32)
            for size in (n_features, n_languages)
        ),
    )
    if n_languages > 1:
        max_tasks = max(_MAX_GRADIENT_BYTES // model.weights.nbytes, 1)
        _maximize_likelihood(
            model, _build_training_batches(runs, n_runs, n_batches, max_tasks) * epochs
        )
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each word's language with forward-backward and aggregate per ``text``, without a shuffle.

    A word is a run of letters, including any combining marks that follow them. Adds ``n_words``; ``lang_pred``, the
    language with the largest expected fraction of words, with ties broken by code point order; ``score``, that
    fraction; and ``lang_spans``, the single-language spans as zero-based, end-exclusive code point ranges.
    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Each prediction uses only that row's full text. The four columns overwrite any with the same name,
    and all others are preserved. Empty input returns no rows.
    """
    classes = character_classes(MARK)

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        words = _LetterWords(texts, classes)
        word_counts = np.diff(words.bounds)
        label_names = pa.array([*model.languages, UNDETERMINED])
        predictions = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        labels = np.full(len(words.codes), len(model.languages))
        text_starts = words.bounds[:-1][word_counts > 0]
        is_first = np.bincount(text_starts, minlength=len(labels)) > 0
        if len(labels) and model.languages:
            emissions = _emissions(
                model, *_features(words.distinct, model.lexicons)
            ).take(words.codes, axis=1)
            posterior = forward_backward(
                emissions, np.exp(model.transitions), is_first
            ).labels
            fractions = (
                np.add.reduceat(posterior, text_starts, axis=1, dtype=np.float64)
                / word_counts[word_counts > 0]
            )
            predictions[word_counts > 0], scores[word_counts > 0] = fractions.argmax(
                axis=0
            ), fractions.max(axis=0).round(4)
            labels = posterior.argmax(axis=0)
        return [
            label_names.take(predictions),
            pa.array(scores),
            pa.array(word_counts, pa.int32()),
            words.spans(labels, is_first, label_names),
        ]

    batch_bytes = _BATCH_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)
    return with_arrow_columns(
        documents,
        [sanitize_text("text")],
        predict_batch,
        _PREDICTION_SCHEMA,
        batch_bytes=batch_bytes,
    )


class _LetterWords:
    """The lowercased, dictionary-encoded words of a batch of texts. Word ``i`` is ``distinct[codes[i]]``."""

    def __init__(self, texts: pa.Array, classes: np.ndarray):
        self._data, self._byte_bounds = to_utf8_buffer(pc.utf8_lower(texts))
        categories = byte_classes(self._data, classes)
        in_word = (categories == LETTER) | (categories == MARK)
        mark_starts, mark_ends = find_runs(categories == MARK, self._byte_bounds)
        is_orphan_mark = (categories[mark_starts - 1] != LETTER) | np.isin(
            mark_starts, self._byte_bounds
        )
        in_word[categories == MARK] = np.repeat(
            ~is_orphan_mark, mark_ends - mark_starts
        )
        self._starts, self._ends = find_runs(in_word, self._byte_bounds)
        self.bounds = np.searchsorted(self._starts, self._byte_bounds)
        encoded = pc.dictionary_encode(
            to_binary_array(
                self._data[in_word], np.append(0, np.cumsum(self._ends - self._starts))
            )
        )
        self.distinct = encoded.dictionary.cast(pa.string())
        self.codes = encoded.indices.to_numpy()

    def spans(
        self, labels: np.ndarray, is_first: np.ndarray, label_names: pa.Array
    ) -> pa.Array:
        """Return each text's spans of consecutive words with the same label."""
        is_span_start = is_first | (np.diff(labels, prepend=-1) != 0)
        first_words = np.flatnonzero(is_span_start)
        last_words = np.flatnonzero(np.roll(is_span_start, -1))
        bounds = np.searchsorted(first_words, self.bounds)
        continuation_offsets = np.flatnonzero(self._data >> 6 == 0b10)
        text_start, start, end = (
            (offsets - np.searchsorted(continuation_offsets, offsets)).astype(np.int32)
            for offsets in (
                np.repeat(self._byte_bounds[:-1], np.diff(bounds)),
                self._starts[first_words],
                self._ends[last_words],
            )
        )
        fields = [
            start - text_start,
            end - text_start,
            label_names.take(labels[first_words]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return pa.ListArray.from_arrays(bounds.astype(np.int32), spans)


def _sample_training_runs(
    labelled: DataFrame, max_examples: int, max_per_language: int
) -> tuple[DataFrame, int, list[str]]:
    """Return the sampled word runs (``run``, ``lang``, random sort key ``lot``), their count, and their languages.

    Each language is sampled at a rate that yields about twice the rows it needs, so the input to the ranking
    step does not grow with the corpus.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    lang_counts = collect_bounded(
        labelled.select("lang").groupBy("lang").count(), MAX_LANGUAGES, "languages"
    ).to_pylist()
    sample_rates = typed_literal(
        {row["lang"]: 2 * max_per_language / row["count"] for row in lang_counts},
        "map<string, double>",
    )
    all_runs = F.regexp_extract_all(
        "text", F.lit(rf"(?:\S++\s*+){{1,{_WORDS_PER_RUN}}}"), 0
    )
    sampled = (
        labelled.select(
            "lang",
            sanitize_text("text").alias("text"),
            F.xxhash64("doc_id", "text").alias("lot"),
        )
        .where(
            (F.col("lot") / 2.0**64 + 0.5 < sample_rates[F.col("lang")])
            & F.col("text").rlike(r"\p{L}")
        )
        .distinct()
        .select("lang", "lot", all_runs.alias("runs"))
    )
    sampled = stage_narrow(
        sampled.withColumn("n_runs", F.size("runs")), "language-sample"
    )
    ranked = top_n_per_group(
        sampled.drop("runs"), ["lang"], ["lot"], max_per_language
    ).orderBy("rank", "lang")
    quotas = sorted(
        ranked.limit(max_examples)
        .groupBy("lang")
        .agg(F.max("lot"), F.sum("n_runs"))
        .collect()
    )
    hash_cutoffs = typed_literal(
        {lang: cutoff for lang, cutoff, _ in quotas}, "map<string, bigint>"
    )
    selected = sampled.where(F.col("lot") <= hash_cutoffs[F.col("lang")])
    runs = selected.select("lang", "lot", F.posexplode("runs").alias("place", "run"))
    runs = runs.select("lang", F.xxhash64("lot", "place").alias("lot"), "run")
    return runs, sum(count for _, _, count in quotas), [lang for lang, _, _ in quotas]


def _build_lexicons(
    runs: DataFrame, languages: list[str], lexicon_size: int
) -> list[pa.Array]:
    """Return the ``lexicon_size`` most frequent words for each language."""
    word = F.explode(
        F.regexp_extract_all(F.lower("run"), F.lit(r"\p{L}[\p{L}\p{M}]*+"), 0)
    ).alias("word")
    counts = (
        runs.select("lang", word)
        .where(F.length("word") <= _LONGEST_LEXICON_WORD)
        .groupBy("lang", "word")
        .count()
    )
    top_words = top_n_per_group(
        counts, ["lang"], [F.desc("count"), "word"], lexicon_size
    )
    words_by_lang = dict(
        top_words.groupBy("lang").agg(F.sort_array(F.collect_list("word"))).collect()
    )
    return [
        pa.array(words_by_lang.get(language, []), pa.string()) for language in languages
    ]


def _build_training_batches(
    runs: DataFrame, n_runs: int, n_batches: int, max_tasks: int
) -> list[DataFrame]:
    """Build batches of sequences, each a list of ``runs``. Grouping is by hash, independent of partitioning."""
    n_sequences = math.ceil(n_runs / _RUNS_PER_SEQUENCE)
    sorted_runs = F.sort_array(F.collect_list(F.struct("lot", "lang", "run"))).alias(
        "runs"
    )
    sequences = runs.groupBy(F.pmod("lot", F.lit(n_sequences)).alias("sequence")).agg(
        sorted_runs
    )
    n_tasks = min(math.ceil(n_sequences / n_batches / _SEQUENCES_PER_TASK), max_tasks)
    sequences = stage(sequences.coalesce(n_tasks), "language-sequences").coalesce(
        n_tasks
    )
    return [
        sequences.where(F.col("sequence") % n_batches == batch_id).select("runs")
        for batch_id in range(n_batches)
    ]


def _features(
    words: pa.Array, lexicons: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel word and feature indices for hashed n-grams and affixes, lexicon entries and membership."""
    code_points = np.frombuffer(
        to_utf8_buffer(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy()
    ends = np.cumsum(lengths)
    char_to_word = np.repeat(np.arange(len(words)), lengths)
    word_ids, feature_ids = [], []

    def add_hashed_features(
        feature_type: int, positions: np.ndarray, ngram_hashes: np.ndarray
    ) -> None:
        word_ids.append(char_to_word[positions])
        feature_ids.append(
            (ngram_hashes[positions] + np.uint32(feature_type)) * np.uint32(0x85EBCA6B)
            >> np.uint32(32 - _HASH_BITS)
        )

    ngram_hashes = np.ones_like(code_points)
    for size in range(1, _LONGEST_AFFIX + 1):
        last_chars = code_points[size - 1 :]
        ngram_hashes = (ngram_hashes[: len(last_chars)] ^ last_chars) * np.uint32(
            0x9E3779B1
        )
        if size <= _LONGEST_NGRAM:
            add_hashed_features(
                0,
                np.flatnonzero(
                    char_to_word[size - 1 :] == char_to_word[: len(ngram_hashes)]
                ),
                ngram_hashes,
            )
        add_hashed_features(1, (ends - lengths)[lengths >= size], ngram_hashes)
        add_hashed_features(2, ends[lengths >= size] - size, ngram_hashes)

    offset = 1 << _HASH_BITS
    for lexicon in lexicons:
        entry_ids = pc.index_in(words, lexicon).fill_null(-1).to_numpy()
        matched_ids = np.flatnonzero(entry_ids >= 0)
        word_ids += [matched_ids, matched_ids]
        feature_ids += [
            np.full(len(matched_ids), offset),
            offset + 1 + entry_ids[matched_ids],
        ]
        offset += len(lexicon) + 1
    return np.concatenate(word_ids), np.concatenate(feature_ids)


def _emissions(
    model: LanguageModel, word_ids: np.ndarray, feature_ids: np.ndarray
) -> np.ndarray:
    """Compute emission potentials per language and distinct word, clipped above zero so no language is ruled out."""
    scores = np.array(
        [np.bincount(word_ids, weights[feature_ids]) for weights in model.weights],
        np.float32,
    )
    return np.exp(np.maximum(scores - scores.max(axis=0), -30))


def _gradient(
    model: LanguageModel, sequences: pa.Array, classes: np.ndarray
) -> np.ndarray | float:
    """Compute the log-likelihood gradient per language: observed minus expected feature, then transition, counts."""
    _, langs, texts = sequences.flatten().flatten()
    words, (n_languages, n_features) = _LetterWords(texts, classes), model.weights.shape
    if not len(words.codes):
        return 0.0
    run_metadata = (
        pc.index_in(langs, pa.array(model.languages)),
        pc.list_parent_indices(sequences),
    )
    true_labels, sequence_ids = (
        np.repeat(values.to_numpy(), np.diff(words.bounds)) for values in run_metadata
    )
    is_first, (word_ids, feature_ids) = np.diff(
        sequence_ids, prepend=-1
    ) > 0, _features(words.distinct, model.lexicons)

    emissions = _emissions(model, word_ids, feature_ids).take(words.codes, axis=1)
    posterior = forward_backward(emissions, np.exp(model.transitions), is_first)
    errors = (
        np.bincount(words.codes, (true_labels == label) - posterior.labels[label])
        for label in range(n_languages)
    )
    observed_transitions = np.zeros((n_languages, n_languages))
    np.add.at(observed_transitions, (true_labels[:-1], true_labels[1:]), ~is_first[1:])
    return np.hstack(
        [
            [np.bincount(feature_ids, error[word_ids], n_features) for error in errors],
            observed_transitions - posterior.moves,
        ]
    )


def _maximize_likelihood(model: LanguageModel, batches: list[DataFrame]) -> None:
    """Apply one Adagrad step per batch in place. Each task returns one model-sized array, regardless of text length."""
    classes, (n_languages, n_features) = character_classes(MARK), model.weights.shape
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    chunk_size = max(_SEQUENCES_TIMES_LANGUAGES // n_languages, 1)

    def sum_gradients(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_languages, n_features + n_languages))
        for record_batch in record_batches:
            for start in range(0, record_batch.num_rows, chunk_size):
                total += _gradient(
                    model, record_batch["runs"].slice(start, chunk_size), classes
                )
        yield pa.record_batch({"gradient": [total.astype(np.float32).tobytes()]})

    def apply_adagrad_step(
        params: np.ndarray,
        gradient: np.ndarray,
        accumulator: np.ndarray,
        learning_rate: float,
    ) -> None:
        gradient = gradient - _PENALTY * params
        accumulator += gradient**2
        params += learning_rate * gradient / np.sqrt(accumulator)

    for batch in batches:
        task_gradients = batch.mapInArrow(sum_gradients, "gradient binary").collect()
        batch_gradient = sum(
            (np.frombuffer(row.gradient, np.float32) for row in task_gradients),
            np.zeros(n_languages * (n_features + n_languages)),
        )
        weight_gradient, transition_gradient = np.hsplit(
            batch_gradient.reshape(n_languages, -1), [n_features]
        )
        apply_adagrad_step(
            model.weights, weight_gradient, weight_accumulator, _WORD_RATE
        )
        apply_adagrad_step(
            model.transitions,
            transition_gradient,
            transition_accumulator,
            _TRANSITION_RATE,
        )
