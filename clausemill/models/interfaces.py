"""Interfaces that models passed to the jobs must implement.

Models are pickled and sent to the executors. A model with large weights or a network client should
store only a path or settings and load the rest lazily, which also keeps credentials out of query plans.

A model whose output is stored has a ``name``, which must change whenever its weights or settings do.
Stored vectors, predictions and replies are reused only for a model of the same name.
"""

from collections.abc import Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple, Protocol, runtime_checkable

import numpy as np

Weights = dict[str, np.ndarray]
Batch = Mapping[str, np.ndarray]


def fingerprint(model: object, *state: object) -> str:
    """Build an identifier from the model's class name and a hash of its arrays and settings."""
    digests = [
        sha256(part.tobytes() if isinstance(part, np.ndarray) else repr(part).encode())
        for part in state
    ]
    return f"{type(model).__name__}-{sha256(b''.join(digest.digest() for digest in digests)).hexdigest()[:16]}"


class SpecialIds(NamedTuple):
    """Special token ids. ``separators`` is the number of separator tokens between a question and its context."""

    start: int = 0
    padding: int = 1
    separator: int = 2
    unknown: int = 3
    separators: int = 2


class Tokens(NamedTuple):
    """A text's token ids with their code point offsets; end offsets are exclusive."""

    ids: Sequence[int]
    starts: Sequence[int]
    ends: Sequence[int]


class Tokenizer(Protocol):
    """Tokenizes whole texts. The jobs handle truncation, special tokens and padding."""

    name: str
    special: SpecialIds

    def ids(self, texts: Sequence[str]) -> list[Sequence[int]]: ...

    def tokens(self, texts: Sequence[str]) -> list[Tokens]: ...


class Encoder(Protocol):
    name: str
    dimensions: int

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return one vector per text. A text with no recognised content gets the zero vector."""


@runtime_checkable
class CountingEncoder(Encoder, Protocol):
    """An encoder that also reports each text's vocabulary coverage."""

    def encode_and_count(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors and the number of in-vocabulary words in each text."""


class SequenceClassifier(Protocol):
    labels: Sequence[str]

    def logits(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        """Return logits with one row per sequence and one column per label."""


class SpanModel(Protocol):
    name: str

    def logits(
        self, input_ids: np.ndarray, attention_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end logits per position. Predicting position 0 for both means "no answer"."""


class Generator(Protocol):
    """A chat model."""

    name: str

    def reply(
        self, messages: list[dict[str, str]], temperature: float, max_tokens: int
    ) -> str | None:
        """Return the reply to ``{"role", "content"}`` messages. Raise if the call fails."""
