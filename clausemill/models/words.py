"""Word-level models built from a vocabulary table: tokenizer, encoder, classifier and span model."""

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import flatten_lists, build_question_context_masks
from clausemill.functions.vectors import DIMENSIONS, is_finite
from clausemill.models.interfaces import SpecialIds, Tokens, fingerprint
from clausemill.runtime import collect_bounded

MAX_VOCABULARY = 250_000
MAX_LABELS = 10_000
_MAX_REMEMBERED_WORDS = 100_000
_MAX_REMEMBERED_CHARS = 64
_NOT_ALPHANUMERIC = re.compile(r"[\W_]+")
# No code point above U+3000 is whitespace, so higher code points can be clipped to the last entry.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])


class _WordIdCache(dict):
    """A lazily populated cache from raw word to token id, which avoids repeatedly normalising common words.

    Distinct names and numbers grow with the corpus, so the cache is cleared when full and skips long words.
    """

    def __init__(self, vocabulary: Mapping[str, int], unknown_id: int):
        self.vocabulary = vocabulary
        self.unknown = unknown_id

    def __missing__(self, word: str) -> int:
        token_id = self.vocabulary.get(
            _NOT_ALPHANUMERIC.sub("", word.lower()), self.unknown
        )
        if len(self) >= _MAX_REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _MAX_REMEMBERED_CHARS:
            self[word] = token_id
        return token_id


class WordTokenizer:
    """Maps each word to one token, after lowercasing it and removing non-alphanumeric characters."""

    special = SpecialIds()

    def __init__(self, vocabulary: Mapping[str, int] | None = None):
        self._word_ids = _WordIdCache(vocabulary or {}, self.special.unknown)
        self.name = fingerprint(self, sorted((vocabulary or {}).items()))

    @classmethod
    def from_table(cls, token_vocab: DataFrame) -> "WordTokenizer":
        table = collect_bounded(
            token_vocab.select("token", "token_id"), MAX_VOCABULARY, "tokens"
        )
        return cls(dict(zip(table["token"].to_pylist(), table["token_id"].to_pylist())))

    def ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [
            np.fromiter(map(self._word_ids.__getitem__, text.split()), np.int64)
            for text in texts
        ]

    def tokens(self, texts: Sequence[str]) -> list[Tokens]:
        return [
            Tokens(ids, *_word_offsets(text))
            for ids, text in zip(self.ids(texts), texts)
        ]


def _word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    is_space = _IS_SPACE.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), mode="clip"
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[0::2], boundaries[1::2]


class WordVectors:
    """Encodes a text as the L2-normalised sum of its word embeddings."""

    def __init__(
        self, tokens: Sequence[str], token_ids: Sequence[int], embeddings: np.ndarray
    ):
        order = np.argsort(token_ids)
        self.tokenizer = WordTokenizer(dict(zip(tokens, token_ids)))
        self.dimensions = embeddings.shape[1]
        # Append an all-zero sentinel row for ids that have no embedding.
        self.token_ids = np.append(
            np.asarray(token_ids, np.int64)[order], np.iinfo(np.int64).max
        )
        self.embeddings = np.vstack(
            [embeddings[order], np.zeros(self.dimensions)], dtype=np.float32
        )
        self.name = fingerprint(self, self.tokenizer.name, self.embeddings)

    @classmethod
    def from_table(
        cls, token_vocab: DataFrame, dimensions: int = DIMENSIONS
    ) -> "WordVectors":
        """Load ``(token, token_id, embedding)`` rows. Tokens with invalid embeddings are treated as unknown."""
        table = collect_bounded(
            token_vocab.where(is_finite("embedding", dimensions)),
            MAX_VOCABULARY,
            "tokens",
        )
        embeddings = flatten_lists(table["embedding"])[0].reshape(-1, dimensions)
        return cls(
            table["token"].to_pylist(), table["token_id"].to_pylist(), embeddings
        )

    def rows(self, ids: np.ndarray) -> np.ndarray:
        """Return each token id's row index in ``embeddings``."""
        indices = self.token_ids.searchsorted(ids)
        return np.where(
            self.token_ids[indices] == ids, indices, len(self.token_ids) - 1
        )

    def totals(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Sum each sequence's embeddings by multiplying its token counts by the batch's distinct embeddings."""
        embeddings, columns = self.distinct_embeddings(np.concatenate(sequences))
        rows = np.repeat(np.arange(len(sequences)), [len(ids) for ids in sequences])
        counts = np.bincount(
            rows * len(embeddings) + columns, minlength=len(sequences) * len(embeddings)
        )
        return counts.reshape(len(sequences), -1).astype(np.float64) @ embeddings

    def distinct_embeddings(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the float64 embeddings of the distinct ids, and each input id's index into them."""
        encoded = pa.array(ids).dictionary_encode()
        return (
            self.embeddings[self.rows(encoded.dictionary.to_numpy())].astype(
                np.float64
            ),
            encoded.indices.to_numpy(),
        )

    def unit_vectors(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        sums = self.totals(sequences)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return sums / np.where(norms > 0, norms, 1)

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        return self.unit_vectors(self.tokenizer.ids(texts))

    def encode_and_count(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        sequences = self.tokenizer.ids(texts)
        unknown_id = self.tokenizer.special.unknown
        return self.unit_vectors(sequences), np.array(
            [np.count_nonzero(ids != unknown_id) for ids in sequences]
        )


class LinearClassifier:
    """A sequence classifier that applies one linear layer to the sequence's pooled word embeddings."""

    def __init__(
        self,
        vectors: WordVectors,
        labels: Sequence[str],
        weights: np.ndarray,
        biases: np.ndarray,
    ):
        self.vectors = vectors
        self.labels = list(labels)
        self.weights = weights
        self.biases = biases

    @classmethod
    def from_table(
        cls, head_weights: DataFrame, vectors: WordVectors
    ) -> "LinearClassifier":
        """Load ``(contract_type, bias, weights)`` rows, dropping invalid ones. Labels are sorted by name."""
        valid_df = head_weights.where(
            is_finite("weights", vectors.dimensions) & is_finite(F.array("bias"), 1)
        )
        table = collect_bounded(valid_df, MAX_LABELS, "classes").sort_by(
            "contract_type"
        )
        weights = (
            flatten_lists(table["weights"])[0]
            .reshape(-1, vectors.dimensions)
            .astype(np.float64)
        )
        return cls(
            vectors,
            table["contract_type"].to_pylist(),
            weights,
            table["bias"].to_numpy(),
        )

    def logits(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        # Sum row by row, so that floating-point rounding does not depend on the rest of the batch.
        vectors = self.vectors.unit_vectors(input_ids)
        return (
            np.array([(self.weights * vector).sum(axis=1) for vector in vectors])
            + self.biases
        )


class SimilaritySpanModel:
    """A span model that scores context words by their embedding similarity to the question.

    A word's start score sums the similarity of that word and the next ``reach`` words; its end score uses
    the preceding words instead. The model abstains unless both maximum scores exceed ``threshold``.
    """

    def __init__(self, vectors: WordVectors, reach: int = 5, threshold: float = 15.0):
        self.vectors = vectors
        self.reach = reach
        self.threshold = threshold
        self.name = fingerprint(self, vectors.name, reach, threshold)

    def logits(
        self, input_ids: np.ndarray, attention_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_question, in_context = build_question_context_masks(
            input_ids, attention_mask, self.vectors.tokenizer.special
        )
        question_vectors = self.vectors.totals(
            [ids[mask] for ids, mask in zip(input_ids, in_question)]
        )
        embeddings, columns = self.vectors.distinct_embeddings(input_ids[in_context])
        similarities = np.zeros(input_ids.shape)
        similarities[in_context] = (question_vectors @ embeddings.T)[
            in_context.nonzero()[0], columns
        ]

        scores = np.stack([similarities, similarities])
        for offset in range(1, self.reach + 1):
            scores[0, :, :-offset] += similarities[:, offset:]
            scores[1, :, offset:] += similarities[:, :-offset]
        scores = np.where(in_context, scores, -np.inf)
        scores[:, scores.max(axis=2).min(axis=0) <= self.threshold] = -np.inf
        scores[:, :, 0] = self.threshold
        return scores[0], scores[1]
