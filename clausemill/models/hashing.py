"""An encoder based on signed feature hashing (Weinberger et al., ICML 2009), with no learned weights."""

from collections.abc import Sequence
from hashlib import md5

import numpy as np
import pyarrow as pa

from clausemill.functions.ngrams import count_terms, split_tokens
from clausemill.functions.vectors import DIMENSIONS


class HashingEncoder:
    """Adds 1 or -1 to a hash bucket for each distinct unigram and bigram. Purely lexical, so language-agnostic."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.name = f"HashingEncoder({dimensions})"

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        term_counts = count_terms(split_tokens(pa.array(texts, pa.string())))
        terms = term_counts.terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(
            [md5(term, usedforsecurity=False).digest() for term in terms]
        )
        hashes = np.frombuffer(digests, ">u4")[::4].astype(np.int64)[
            term_counts.columns
        ]
        buckets = term_counts.rows * self.dimensions + hashes // 2 % self.dimensions
        sums = np.bincount(
            buckets, hashes % 2 * 2 - 1, len(texts) * self.dimensions
        ).reshape(len(texts), -1)
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1.0)
