"""Count unigrams and bigrams in a batch of texts.

A token is a run of two or more letters, numbers or underscores in the lowercased text. Terms are
single tokens and pairs of consecutive tokens. The regex runs once per distinct word and counting
uses dictionary-encoded integers, which avoids allocating a string per occurrence.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TOKEN = re.compile(r"\w{2,}")


class TokenStream(NamedTuple):
    """A batch's tokens in order: token ``i`` is ``spellings[codes[i]]`` and belongs to text ``rows[i]``."""

    spellings: pa.Array
    codes: np.ndarray
    rows: np.ndarray


class TermCounts(NamedTuple):
    """A sorted sparse COO matrix: term ``terms[columns[i]]`` occurs ``counts[i]`` times in text ``rows[i]``."""

    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def split_tokens(texts: pa.Array) -> TokenStream:
    words = pc.ascii_split_whitespace(texts)
    encoded_words = words.flatten().dictionary_encode()
    word_tokens = pa.array(
        [_TOKEN.findall(word.lower()) for word in encoded_words.dictionary.to_pylist()],
        pa.list_(pa.string()),
    )
    encoded_tokens = word_tokens.flatten().dictionary_encode()
    tokens = pa.ListArray.from_arrays(word_tokens.offsets, encoded_tokens.indices).take(
        encoded_words.indices
    )
    rows = pc.list_parent_indices(words).take(pc.list_parent_indices(tokens))
    return TokenStream(
        encoded_tokens.dictionary,
        tokens.flatten().to_numpy().astype(np.int64),
        rows.to_numpy(),
    )


def count_terms(tokens: TokenStream, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count terms per text. If ``vocabulary`` is given, count only its terms and use their indices as columns."""
    unigrams, codes, rows = tokens
    is_same_row = rows[1:] == rows[:-1]
    bigrams = pa.array(
        (codes[:-1] * len(unigrams) + codes[1:])[is_same_row]
    ).dictionary_encode()
    first, second = np.divmod(bigrams.dictionary.to_numpy(), len(unigrams))
    terms = pa.concat_arrays(
        [
            unigrams,
            pc.binary_join_element_wise(
                unigrams.take(first), unigrams.take(second), " "
            ),
        ]
    )
    columns = np.concatenate([codes, bigrams.indices.to_numpy() + len(unigrams)])
    rows = np.concatenate([rows, rows[1:][is_same_row]])
    if vocabulary is not None:
        terms, columns = (
            vocabulary,
            pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[columns],
        )
    flat_indices, counts = np.unique(
        (rows * len(terms) + columns)[columns >= 0], return_counts=True
    )
    return TermCounts(terms, *np.divmod(flat_indices, len(terms)), counts)
