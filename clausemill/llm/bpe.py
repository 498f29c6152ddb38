"""Byte-level BPE for DataFrames: encoding with a streaming transducer, decoding with an incremental state machine."""

import codecs
import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import flatten_lists
from clausemill.llm.arrays import (
    SPACE,
    byte_classes,
    character_classes,
    to_binary_array,
    to_utf8_buffer,
    sanitize_text,
    with_arrow_columns,
)

WINDOW_BYTES = 2 << 20
_BATCH_BYTES = 1 << 20
# English contraction suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Detecting a piece boundary takes fewer than this many bytes of context on either side.
_SPLIT_CONTEXT = 16


def encode_texts(
    df: DataFrame, vocabulary: "Vocabulary", window: int = WINDOW_BYTES
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without truncating, padding or adding special tokens.

    The text is streamed through the transducer ``window`` bytes at a time, so its working memory is independent of
    text and word length. Strings that match added tokens are encoded as those tokens. Null or empty text yields no
    tokens. Rows are encoded independently, without a shuffle. An existing ``token_ids`` column is overwritten, all
    other columns are preserved, and empty input returns no rows.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [_encode(texts, vocabulary, window)]

    return with_arrow_columns(
        df,
        [sanitize_text("text")],
        encode,
        "token_ids array<int>",
        ["text"],
        _BATCH_BYTES,
    )


def decode_tokens(
    df: DataFrame, vocabulary: "Vocabulary", window: int = WINDOW_BYTES
) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, including special tokens.

    Invalid UTF-8 becomes U+FFFD. Null and unknown ids are skipped, and a null array decodes to an empty string.
    An existing ``text`` column is overwritten, and all other columns are preserved.
    """

    def decode(token_ids: pa.Array) -> list[pa.Array]:
        return [_decode(token_ids, vocabulary, window)]

    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, len(vocabulary.lengths) - 1)
    )
    return with_arrow_columns(df, [valid_ids], decode, "text string", ["token_ids"])


def round_trip(
    df: DataFrame, vocabulary: "Vocabulary", window: int = WINDOW_BYTES
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and their ``decoded`` text, in a single pass through Python."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = _encode(texts, vocabulary, window)
        return [token_ids, _decode(token_ids, vocabulary, window)]

    schema = "token_ids array<int>, decoded string"
    return with_arrow_columns(
        df, [sanitize_text("text")], encode_and_decode, schema, ["text"], _BATCH_BYTES
    )


def ids_digest(token_ids: Column | str) -> Column:
    """Return the SHA-256 of the token ids formatted as comma-separated decimal integers."""
    return F.sha2(F.btrim(F.to_json(token_ids), F.lit("[]")), 256)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A byte-level BPE vocabulary as arrays. Merge ``r`` combines the ids packed in ``pairs[r]`` into ``merged[r]``.

    ``joinable[a, b]`` is true if any merge joins a token ending in byte ``a`` to one starting with byte ``b``.
    """

    tokens: pa.Array
    lengths: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    joinable: np.ndarray
    added: dict[bytes, int]
    lookahead: int
    classes: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the total number of merges for a pair with no merge rule."""
        indices = self.pairs.get_indexer(
            left.astype(np.int64) * len(self.lengths) + right
        )
        return np.where(indices < 0, len(self.merged), indices).astype(np.int32)


def load_vocabulary(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> Vocabulary:
    """Load a ``tokenizers`` JSON file from ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
    config = json.loads(
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
    )
    _validate_byte_level_bpe(config)
    vocab = config["model"]["vocab"]
    merges = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    ]
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    alphabet = _byte_alphabet()
    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
    id_to_token = {
        idx: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, idx in vocab.items()
    }
    id_to_token |= {idx: token for token, idx in added_tokens.items()}
    tokens = [id_to_token.get(idx, b"") for idx in range(max(id_to_token) + 1)]
    joinable = np.zeros((256, 256), bool)
    for left, right in merges:
        joinable[tokens[vocab[left]][-1], tokens[vocab[right]][0]] = True
    return Vocabulary(
        tokens=pa.array(tokens, pa.large_binary()),
        lengths=np.array([len(token) for token in tokens], np.int32),
        byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
        pairs=pd.Index(
            [vocab[left] * len(tokens) + vocab[right] for left, right in merges],
            dtype=np.int64,
        ),
        merged=np.array([vocab[left + right] for left, right in merges], np.int32),
        joinable=joinable,
        added=added_tokens,
        lookahead=max([compute_lookahead(merges), *map(len, added_tokens)]),
        classes=character_classes(),
    )


def compute_lookahead(merges: list[list[str]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Further input can only affect earlier tokens through a chain of merges of increasing rank. A merge ``(a, b)``
    that applies only with that input propagates the change left to ``a``; a later merge propagates it further if
    its right token was built from ``a``. The longest such chain, in bytes, is found by scanning the merges in
    reverse (see Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """
    left_child: dict[str, str] = {}
    for left, right in merges:
        if left + right in left_child or any(
            len(part) > 1 and part not in left_child for part in (left, right)
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} repeats a token or precedes one of its parts."
            )
        left_child[left + right] = left
    max_chain_bytes: dict[str, int] = {}
    for left, right in reversed(merges):
        chain_bytes = len(left) + max_chain_bytes.get(left, 0)
        while right:
            max_chain_bytes[right] = max(max_chain_bytes.get(right, 0), chain_bytes)
            right = left_child.get(right)
    return max(max_chain_bytes.values(), default=0)


class Transducer:
    """Encodes a byte stream into tokens, buffering at most the lookahead plus one token."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pending = np.empty(0, np.uint8)

    def feed(
        self, data: np.ndarray, is_piece_start: np.ndarray, is_last: bool
    ) -> np.ndarray:
        """Consume a chunk and return the stable tokens: those in complete pieces or followed by a full lookahead."""
        starts = np.append(0, np.flatnonzero(is_piece_start) + len(self.pending))
        data = np.append(self.pending, data)
        token_ids = _encode_pieces(
            to_binary_array(data, np.append(starts, len(data))), self.vocabulary
        )
        stable_end = (
            len(data)
            if is_last
            else max(starts[-1], len(data) - self.vocabulary.lookahead)
        )
        token_ends = np.cumsum(self.vocabulary.lengths[token_ids])
        n_stable = np.searchsorted(token_ends, stable_end, "right")
        self.pending = data[token_ends[n_stable - 1] if n_stable else 0 :].copy()
        return token_ids[:n_stable]


class Detokenizer:
    """Decodes a token stream into text, buffering only the bytes of one incomplete character."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pending = b""

    def feed(self, token_ids: np.ndarray, is_last: bool) -> str:
        data = (
            self.pending
            + to_utf8_buffer(self.vocabulary.tokens.take(token_ids))[0].tobytes()
        )
        text, n_consumed = codecs.utf_8_decode(data, "replace", is_last)
        self.pending = data[n_consumed:]
        return text


def _encode(texts: pa.Array, vocabulary: Vocabulary, window: int) -> pa.Array:
    """Stream a batch through one transducer. Pieces never span texts, so the tokens split back into rows exactly."""
    data, offsets = to_utf8_buffer(texts)
    added_spans = _find_added_token_spans(data, offsets, vocabulary)
    boundaries = np.union1d(offsets, added_spans)
    transducer = Transducer(vocabulary)
    emitted = [np.empty(0, np.int32)]
    for start in range(0, len(data), window):
        low = max(start - _SPLIT_CONTEXT, 0)
        high = min(start + window + _SPLIT_CONTEXT, len(data))
        window_boundaries = boundaries[
            np.searchsorted(boundaries, low) : np.searchsorted(boundaries, high)
        ]
        is_piece_start = _find_piece_starts(
            data[low:high], window_boundaries - low, vocabulary.classes
        )
        for span_start, span_end in (
            added_spans[(added_spans[:, 1] > low) & (added_spans[:, 0] < high)] - low
        ):
            is_piece_start[max(span_start + 1, 0) : span_end] = False
        chunk = data[start : start + window]
        emitted.append(
            transducer.feed(
                chunk,
                is_piece_start[start - low :][: len(chunk)],
                start + window >= len(data),
            )
        )
    token_ids = np.concatenate(emitted)
    token_offsets = np.searchsorted(
        np.cumsum(vocabulary.lengths[token_ids]), offsets, "right"
    )
    return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)


def _decode(token_lists: pa.Array, vocabulary: Vocabulary, window: int) -> pa.Array:
    token_ids, offsets = flatten_lists(token_lists)
    detokenizer = Detokenizer(vocabulary)

    def decode_row(row: np.ndarray) -> str:
        starts = range(0, len(row), window)
        return "".join(
            detokenizer.feed(row[start : start + window], start + window >= len(row))
            for start in starts
        )

    return pa.array(
        [decode_row(token_ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.string(),
    )


def _find_added_token_spans(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the byte spans of added tokens, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True)))
        or b"(?!)"
    )
    spans = [
        match.span()
        for start, end in pairwise(offsets.tolist())
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_piece_starts(
    data: np.ndarray, boundaries: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a piece (pre-token). Merges only apply within a piece.

    Text on either side of a boundary is pre-tokenized independently. A piece is a contraction; a run of letters,
    of numbers or of other symbols, with an optional leading space; or a run of whitespace, whose last character
    is split off if more text follows.
    """
    size = len(data)
    class_ids = byte_classes(data, classes)
    is_boundary = np.zeros(size + 3, bool)
    is_boundary[boundaries] = is_boundary[size:] = True
    is_start = is_boundary.copy()
    is_start[1:size] |= (class_ids[1:] != class_ids[:-1]) & (data[:-1] != ord(" "))
    last_spaces = np.flatnonzero(
        (class_ids[:-1] == SPACE) & (class_ids[1:] != SPACE) & ~is_boundary[1:size]
    )
    for _ in range(2):
        last_spaces -= data[last_spaces] >> 6 == 0b10
    is_start[last_spaces] = True
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:size])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[:size]


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the concatenated token ids of all pieces, encoding each distinct piece only once.

    Pieces are split into independent segments between bytes that no merge joins, so even long words take few passes.
    """
    dict_array = pc.dictionary_encode(pieces)
    data, offsets = to_utf8_buffer(dict_array.dictionary)
    token_ids = vocabulary.byte_ids[data]
    added_idx = (
        pc.index_in(
            dict_array.dictionary, pa.array(vocabulary.added, pa.large_binary())
        )
        .fill_null(-1)
        .to_numpy()
    )
    added_token_ids = list(vocabulary.added.values())
    for i in np.flatnonzero(added_idx >= 0):
        token_ids[offsets[i]], token_ids[offsets[i] + 1 : offsets[i + 1]] = (
            added_token_ids[added_idx[i]],
            -1,
        )
    is_segment_start = np.zeros(len(data) + 1, bool)
    is_segment_start[1:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
    is_segment_start[offsets] = True
    _apply_merges(token_ids, np.cumsum(is_segment_start, dtype=np.int32), vocabulary)
    starts = np.flatnonzero(token_ids >= 0)
    token_lists = pa.LargeListArray.from_arrays(
        np.searchsorted(starts, offsets), token_ids[starts]
    )
    return token_lists.take(dict_array.indices).flatten().to_numpy()


def _apply_merges(
    token_ids: np.ndarray, segment_ids: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Apply merges in place. ``token_ids`` holds each token's id at its first byte and -1 at its remaining bytes.

    Each pass applies every segment's lowest-ranked merge, left to right. Segments with no applicable merge are
    excluded from later passes.
    """
    no_merge = len(vocabulary.merged)
    starts = np.flatnonzero(token_ids >= 0)
    ranks = np.full(len(starts), no_merge, np.int32)
    changed = np.arange(len(starts))
    while len(starts):
        segments = segment_ids[starts]
        has_next = np.append(segments[1:] == segments[:-1], False)
        ranks[changed] = no_merge
        changed = changed[has_next[changed]]
        ranks[changed] = vocabulary.ranks(
            token_ids[starts[changed]], token_ids[starts[changed + 1]]
        )

        offsets = np.append(0, np.flatnonzero(~has_next) + 1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
        )
        is_active = min_ranks != no_merge
        matches = np.flatnonzero((ranks == min_ranks) & is_active)
        # Pairs overlap in a run of identical tokens, so merge only every other pair.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(matches, prepend=-2) > 1, matches, 0)
        )
        matches = matches[(matches - run_starts) & 1 == 0]
        token_ids[starts[matches]], token_ids[starts[matches + 1]] = (
            vocabulary.merged[ranks[matches]],
            -1,
        )
        ranks[matches], is_active[matches + 1] = -1, False
        active = np.flatnonzero(is_active)
        starts, ranks = starts[active], ranks[active]
        merged = np.flatnonzero(ranks < 0)
        changed = np.append(merged - 1, merged)


def _byte_alphabet() -> list[str]:
    """Return each byte's character in vocabulary files: visible Latin-1 maps to itself, the rest to U+0100 onward."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("ignore_merges")
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")
