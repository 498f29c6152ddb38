"""Deduplicate passages across documents using content-defined chunking with a gear rolling hash."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.batches import flatten_lists
from clausemill.llm.arrays import (
    Words,
    character_classes,
    hash_sequences,
    positions_in_runs,
    splitmix64,
    sanitize_text,
    with_arrow_columns,
)
from clausemill.llm.relational import (
    enrich_from_lookup,
    alias_columns,
    row_identity,
    get_shuffle_partitions,
)
from clausemill.runtime import stage

_MAX_DOC_ID = 2**63 - 1
_MIN_FREQUENT_DIGESTS = 4096
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
# A word range is packed into one long: the start in the upper 32 bits and the length in the lower 32.
# A piece has a digest if it needs a corpus-wide comparison, or ``repeats`` if it was classified within its batch.
_CHUNKS_SCHEMA = (
    "pieces array<struct<range: long, digest: long, context: long, repeats: boolean>>"
)
_WINDOWS_SCHEMA = "pieces array<struct<range: long, digest: long, repeats: boolean>>"


def drop_repeated_passages(
    documents: DataFrame, min_words: int = 50, scout_every: int = 128
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller id.

    Texts are split into chunks of at most a third of ``min_words``. Boundaries depend only on nearby words, so an
    insertion only shifts boundaries locally. Chunks are compared by digest, ignoring whitespace between words.
    A chunk's context is the union of all ``min_words`` windows that contain it. If an earlier document has the
    same chunk and context, the context is removed, which handles exact copies and the interior of long duplicates.
    Individual windows are compared only along runs of ambiguous chunks, those that occur in multiple contexts.
    This finds the exact ends of a duplicate and preserves shorter matches. Repeats within a document are kept.

    To avoid skew from boilerplate, one in ``scout_every`` documents is sampled first and counted with partial
    aggregation, giving an early reference document for each of the most frequent digests. Later occurrences are
    resolved map-side against that reference, so only about ``scout_every`` rows per frequent digest are shuffled.
    Sampling never affects the result.

    Returns ``documents`` (``doc_id``, ``text``) with the remaining ``text``, ``removed_words`` and
    ``removed_spans`` (zero-based, end-exclusive code point ranges in the original text). These replace columns of
    the same name, and all other columns are preserved. Null and empty texts are unchanged. Rows with the same id
    are treated as one document, and all rows with a null id as the last document. Texts are never truncated.
    Empty input returns no rows.
    """
    if min_words < 3 or scout_every < 1:
        raise ValueError(
            "A passage must be at least three words long, and some documents must be scouts."
        )
    char_classes = character_classes()
    frequent_digests = _sample_frequent_digests(documents, min_words, scout_every)
    chunked = _with_ranges(
        documents,
        _flag_duplicate_chunks(
            _resolve_and_repartition(
                _extract_chunks(documents, min_words), frequent_digests
            )
        ),
    )
    flagged = _with_ranges(
        documents,
        _flag_duplicate_windows(
            _resolve_and_repartition(
                _extract_candidate_windows(chunked, min_words), frequent_digests
            )
        ),
    )

    def remove_duplicate_ranges(texts: pa.Array, ranges: pa.Array) -> list[pa.Array]:
        remaining = texts.to_pylist()
        removed_counts = np.zeros(len(texts), np.int64)
        spans = [[]] * len(texts)
        duplicates = _Ranges.unpack(ranges).merged()
        np.add.at(removed_counts, duplicates.rows, duplicates.sizes)
        for row, first, count in zip(
            *np.unique(duplicates.rows, return_index=True, return_counts=True)
        ):
            row_ranges = duplicates[first : first + count]
            remaining[row], spans[row] = _remove_word_spans(
                texts.slice(row, 1), row_ranges.starts, row_ranges.ends, char_classes
            )
        return [
            pa.array(remaining, pa.string()),
            pa.array(removed_counts),
            pa.array(spans, _SPANS_TYPE),
        ]

    schema = "text string, removed_words long, removed_spans array<struct<start: int, end: int>>"
    return with_arrow_columns(
        flagged,
        [F.make_valid_utf8("text"), F.col("removed_spans.repeated")],
        remove_duplicate_ranges,
        schema,
    )


def chunk_bounds(
    word_hashes: np.ndarray, text_bounds: np.ndarray, window: int
) -> np.ndarray:
    """Return chunk boundaries as word offsets into concatenated texts, given a pseudorandom hash for each word.

    The gear hash is updated as ``hash = (hash << 32) + word_hash``, so a word is shifted out of the 64 bits after
    two more words. A chunk ends wherever the hash is the minimum of some ``window`` consecutive words in a text,
    taking the last on ties. Unlike a bitmask test, this needs no forced boundaries, which an insertion would shift.
    """
    rolling = word_hashes.copy()
    rolling[1:] += word_hashes[:-1] << np.uint64(32)
    sizes = np.diff(text_bounds)
    text_starts = text_bounds[:-1][sizes > 0]
    rolling[text_starts] = word_hashes[text_starts]
    reverse_positions = np.arange(len(word_hashes), 0, -1, dtype=np.uint64)
    minima = rolling >> np.uint64(32) << np.uint64(32) | reverse_positions
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    is_within_text = (positions_in_runs(sizes) + window <= np.repeat(sizes, sizes))[
        : len(minima)
    ]
    is_bound = np.zeros(len(word_hashes) + 1, bool)
    is_bound[
        len(word_hashes)
        + 1
        - (minima[is_within_text] & np.uint64(0xFFFFFFFF)).view(np.int64)
    ] = is_bound[text_bounds] = True
    return np.flatnonzero(is_bound)


@dataclass(frozen=True)
class _Ranges:
    """Word ranges in a batch. ``rows`` indexes each range's text; ``starts`` and ``ends`` are offsets within it."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def unpack(cls, packed_ranges: pa.Array) -> "_Ranges":
        values, bounds = flatten_lists(packed_ranges)
        starts, sizes = np.divmod(values, 1 << 32)
        return cls(
            np.repeat(np.arange(len(packed_ranges)), np.diff(bounds)),
            starts,
            starts + sizes,
        )

    def __getitem__(self, index: np.ndarray | slice) -> "_Ranges":
        return _Ranges(self.rows[index], self.starts[index], self.ends[index])

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts

    def widened(
        self, before: np.ndarray | int, after: np.ndarray | int, lengths: np.ndarray
    ) -> "_Ranges":
        """Extend each range by ``before`` and ``after`` words, clipped to texts of the given ``lengths``."""
        ends = np.minimum(self.ends + after, lengths[self.rows])
        return _Ranges(self.rows, np.maximum(self.starts - before, 0), ends)

    def contexts(self, window: int, lengths: np.ndarray) -> "_Ranges":
        """Return the union of the windows containing each range. Ranges of at least ``window`` words are unchanged."""
        padding = np.maximum(window - self.sizes, 0)
        return self.widened(padding, padding, lengths)

    def merged(self, group_ids: np.ndarray | None = None) -> "_Ranges":
        """Merge adjacent or overlapping ranges per text, or per group if ``group_ids`` subdivides the texts."""
        offsets = (self.rows if group_ids is None else group_ids).astype(np.int64) << 32
        order = np.argsort(offsets + self.starts)
        max_ends = np.maximum.accumulate((offsets + self.ends)[order])
        is_run_start = (offsets + self.starts)[order] > np.append(-1, max_ends)[:-1]
        first_indices = order[is_run_start]
        return _Ranges(
            self.rows[first_indices],
            self.starts[first_indices],
            max_ends[np.roll(is_run_start, -1)] - offsets[first_indices],
        )

    def pieces(self, **fields: np.ndarray | pa.Array) -> pa.Table:
        return pa.table(
            {"row": self.rows, "range": self.starts << 32 | self.sizes, **fields}
        )

    def decided(self, is_duplicate: bool) -> pa.Table:
        merged_ranges = self.merged()
        return merged_ranges.pieces(
            repeats=np.full(len(merged_ranges.rows), is_duplicate)
        )


def _document_keys() -> dict[str, Column]:
    return {
        **row_identity(),
        "doc_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)),
    }


def _extract_chunks(documents: DataFrame, min_words: int) -> DataFrame:
    """Chunk all texts of at least ``min_words`` words, emitting at most one row per digest per batch.

    A chunk with multiple unresolved occurrences in a batch is already ambiguous. Its single digest row has a null
    context, which marks it as ambiguous for the other batches too.
    """
    char_classes = character_classes()

    def chunk_batch(texts: pa.Array, doc_ids: pa.Array) -> list[pa.Array]:
        words = Words(texts, char_classes)
        word_hashes = words.hashes()
        lengths = np.diff(words.bounds)
        chunks, digests, contexts = _hash_chunks(
            words, word_hashes, _window_digests(word_hashes, min_words), min_words
        )
        context_ranges = chunks.contexts(min_words, lengths)
        is_duplicate = _has_earlier_occurrence(
            contexts, doc_ids.to_numpy()[chunks.rows]
        )

        unresolved = np.flatnonzero(~is_duplicate)
        _, first_indices, counts = np.unique(
            digests[unresolved], return_index=True, return_counts=True
        )
        distinct = unresolved[first_indices]
        ambiguous = np.delete(unresolved, first_indices)
        candidates = chunks[distinct].pieces(
            digest=digests[distinct],
            context=pa.array(contexts[distinct], mask=counts > 1),
        )
        return [
            _group_pieces_by_text(
                len(texts),
                candidates,
                context_ranges[is_duplicate].decided(True),
                chunks[ambiguous].decided(False),
            )
        ]

    keyed = documents.select(*alias_columns(_document_keys()), "text")
    return _explode_pieces(
        with_arrow_columns(
            keyed,
            [sanitize_text("text"), F.col("doc_id")],
            chunk_batch,
            _CHUNKS_SCHEMA,
            ["text"],
        )
    )


def _hash_chunks(
    words: Words, word_hashes: np.ndarray, window_digests: np.ndarray, min_words: int
) -> tuple[_Ranges, np.ndarray, np.ndarray]:
    """Return the chunk ranges, chunk digests and context digests for texts of at least ``min_words`` words."""
    lengths = np.diff(words.bounds)
    bounds = chunk_bounds(word_hashes, words.bounds, min_words // 3)
    rows = np.searchsorted(words.bounds, bounds[:-1], "right") - 1
    is_long_enough = lengths[rows] >= min_words
    chunks = _Ranges(
        rows, bounds[:-1] - words.bounds[rows], bounds[1:] - words.bounds[rows]
    )[is_long_enough]
    context_ranges = chunks.contexts(min_words, lengths)
    text_starts = words.bounds[chunks.rows]
    first_digests = window_digests[text_starts + context_ranges.starts]
    last_digests = window_digests[text_starts + context_ranges.ends - min_words]
    contexts = (
        splitmix64(first_digests + context_ranges.sizes.astype(np.uint64))
        + last_digests
    )
    return (
        chunks,
        hash_sequences(word_hashes, np.diff(bounds)).view(np.int64)[is_long_enough],
        contexts.view(np.int64),
    )


def _flag_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Set ``repeats`` to true if an earlier document has this chunk and context, else false if other contexts exist."""
    by_digest = Window.partitionBy("digest")
    by_context = Window.partitionBy("digest", "context")
    counted = chunks.withColumns(
        {
            "first_id": F.min("doc_id").over(by_context),
            "alike": F.count("context").over(by_context),
        }
    )
    is_duplicate = F.col("context").isNotNull() & (F.col("doc_id") > F.col("first_id"))
    duplicate_flag = F.when(is_duplicate, True).when(
        F.count("alike").over(by_digest) > F.col("alike"), False
    )
    return counted.withColumn("repeats", F.coalesce("repeats", duplicate_flag))


def _extract_candidate_windows(chunked: DataFrame, min_words: int) -> DataFrame:
    """Return confirmed duplicate ranges and the candidate ``min_words`` windows around ambiguous chunks.

    The gear hashes of all copies of a passage match from its second word on. Their first shared boundary is
    therefore within ``chunk_words + 1`` words of the start, and their last within ``chunk_words - 1`` of the end.
    If no chunk between these boundaries confirms a duplicate window, all of them are ambiguous, both in that
    document and in the first document containing the window.
    """
    char_classes = character_classes()
    chunk_words = min_words // 3

    def list_windows(
        texts: pa.Array,
        doc_ids: pa.Array,
        duplicate_ranges: pa.Array,
        ambiguous_ranges: pa.Array,
    ) -> list[pa.Array]:
        confirmed = _Ranges.unpack(duplicate_ranges)
        ambiguous = _Ranges.unpack(ambiguous_ranges).merged()
        ambiguous = ambiguous[ambiguous.sizes + 2 * chunk_words >= min_words]
        has_ranges = (
            np.bincount(np.append(confirmed.rows, ambiguous.rows), minlength=len(texts))
            > 0
        )
        words = Words(pc.if_else(has_ranges, texts, ""), char_classes)
        lengths = np.diff(words.bounds)
        all_digests = _window_digests(words.hashes(), min_words).view(np.int64)

        def get_digests(ranges: _Ranges) -> np.ndarray:
            return all_digests[words.bounds[ranges.rows] + ranges.starts]

        ambiguous = ambiguous.widened(chunk_words + 1, chunk_words - 1, lengths)
        counts = np.maximum(ambiguous.sizes - min_words + 1, 0)
        starts = np.repeat(ambiguous.starts, counts) + positions_in_runs(counts)
        windows = _Ranges(np.repeat(ambiguous.rows, counts), starts, starts + min_words)
        is_duplicate = _has_earlier_occurrence(
            get_digests(windows), doc_ids.to_numpy()[windows.rows]
        )
        # Identical windows in periodic text overlap and get the same result, so merge them before the shuffle.
        candidates = windows[~is_duplicate]
        candidates = candidates.merged(
            _factorize_digests(get_digests(candidates) + candidates.rows)
        )
        resolved = [
            confirmed.contexts(min_words, lengths).decided(True),
            windows[is_duplicate].decided(True),
        ]
        return [
            _group_pieces_by_text(
                len(texts), candidates.pieces(digest=get_digests(candidates)), *resolved
            )
        ]

    # Pass all rows and columns through so that Spark reuses this shuffle of the texts when removing passages.
    ranges = F.col("removed_spans")
    inputs = [
        sanitize_text(F.when(ranges.isNotNull(), F.col("text"))),
        F.col("doc_id"),
        ranges.repeated,
        ranges.doubted,
    ]
    keyed = chunked.withColumns(_document_keys())
    return _explode_pieces(
        with_arrow_columns(
            keyed, inputs, list_windows, _WINDOWS_SCHEMA, ["text", "removed_spans"]
        )
    )


def _flag_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Set ``repeats`` to true if an earlier document contains the same window."""
    is_duplicate = F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("digest"))
    return windows.withColumn(
        "repeats", F.coalesce("repeats", F.when(is_duplicate, True))
    )


def _explode_pieces(df: DataFrame) -> DataFrame:
    return df.select(*_document_keys(), F.inline("pieces"))


def _sample_frequent_digests(
    documents: DataFrame, min_words: int, scout_every: int
) -> DataFrame:
    """Return the most frequent chunk and window digests in a sample, each with its earliest sampled document.

    A window is its own context. The result has a fixed row limit of at least one digest per shuffle partition, so
    it can be broadcast and no omitted digest accounts for much more than one partition's share of the sampled pieces.
    """
    char_classes = character_classes()

    def extract_digests(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts, char_classes)
        word_hashes = words.hashes()
        window_digests = _window_digests(word_hashes, min_words)
        chunks, digests, contexts = _hash_chunks(
            words, word_hashes, window_digests, min_words
        )
        counts = np.maximum(np.diff(words.bounds) - min_words + 1, 0)
        rows = np.repeat(np.arange(len(texts)), counts)
        windows = window_digests[words.bounds[rows] + positions_in_runs(counts)].view(
            np.int64
        )
        column_sets = ((chunks.rows, digests, contexts), (rows, windows, windows))
        return [
            _group_pieces_by_text(
                len(texts),
                *(
                    pa.table(list(columns), names=["row", "digest", "context"])
                    for columns in column_sets
                )
            )
        ]

    keyed = documents.select(_document_keys()["doc_id"].alias("doc_id"), "text")
    sampled = keyed.where(F.pmod(F.xxhash64("doc_id"), F.lit(scout_every)) == 0)
    schema = "pieces array<struct<digest: long, context: long>>"
    digest_stats = (
        with_arrow_columns(
            sampled, [sanitize_text("text")], extract_digests, schema, ["text"]
        )
        .select("doc_id", F.inline("pieces"))
        .groupBy("digest")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("min(doc_id) AS witness_id"),
            F.expr("min_by(context, doc_id) AS witness_context"),
            F.expr("min(context) != max(context) AS varies"),
            F.expr("max(doc_id) AS last_id"),
        )
    )
    frequent_digests = (
        digest_stats.where("last_id > witness_id")
        .orderBy(F.desc("count"), "digest")
        .drop("count", "last_id")
    )
    return stage(
        frequent_digests.limit(
            max(get_shuffle_partitions(documents), _MIN_FREQUENT_DIGESTS)
        ),
        "witnesses",
    )


def _resolve_and_repartition(
    pieces: DataFrame, frequent_digests: DataFrame
) -> DataFrame:
    """Classify pieces against the broadcast ``frequent_digests`` and repartition the rest by digest.

    Classified pieces are distributed by document and 1,024-word block instead. A chunk with multiple contexts in
    the sample is marked ambiguous unless its reference document confirms it as a duplicate.
    """
    context = F.col("context" if "context" in pieces.columns else "digest")
    is_duplicate = (F.col("doc_id") > F.col("witness_id")) & (
        context == F.col("witness_context")
    )
    duplicate_flag = F.coalesce(
        "repeats", F.when(is_duplicate, True).when(F.col("varies"), False)
    )
    flagged = (
        pieces.join(F.broadcast(frequent_digests), "digest", "left")
        .withColumn("repeats", duplicate_flag)
        .select(*pieces.columns)
    )
    block_key = F.xxhash64(*_document_keys(), F.shiftright("range", 32 + 10))
    rekeyed = flagged.withColumn(
        "digest", F.when(F.isnull("repeats"), F.col("digest")).otherwise(block_key)
    )
    return rekeyed.repartition("digest")


def _with_ranges(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Attach duplicate (``repeated``) and ambiguous (``doubted``) ranges as ``removed_spans``, overwritten later."""
    join_keys = _document_keys()
    is_duplicate = F.col("repeats")
    conditions = {"repeated": is_duplicate, "doubted": ~is_duplicate}
    range_sets = F.struct(
        *alias_columns(
            {
                name: F.collect_set(F.when(condition, F.col("range")))
                for name, condition in conditions.items()
            }
        )
    )
    lookup = (
        pieces.where(is_duplicate.isNotNull())
        .groupBy(*join_keys)
        .agg(range_sets.alias("ranges"))
    )
    return enrich_from_lookup(
        documents, lookup, join_keys, lambda matched: {"removed_spans": matched.ranges}
    )


def _window_digests(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` words by repeatedly doubling the window width."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
        width = width + step
    return hashes


def _factorize_digests(digests: np.ndarray) -> np.ndarray:
    """Dictionary-encode digests as zero-based integer codes."""
    return pa.array(digests).dictionary_encode().indices.to_numpy()


def _has_earlier_occurrence(digests: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the digests that also occur with a smaller document id."""
    codes = _factorize_digests(digests)
    first_ids = np.full(len(digests), _MAX_DOC_ID)
    np.minimum.at(first_ids, codes, doc_ids)
    return doc_ids > first_ids[codes]


def _group_pieces_by_text(num_texts: int, *tables: pa.Table) -> pa.Array:
    """Group pieces into one list per text. Fields missing from a table are filled with nulls."""
    pieces = pa.concat_tables(tables, promote_options="default").sort_by("row")
    rows, *fields = (column.combine_chunks() for column in pieces.columns)
    bounds = np.searchsorted(rows.to_numpy(), np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields, pieces.column_names[1:])
    )


def _remove_word_spans(
    single_text: pa.Array,
    starts: np.ndarray,
    ends: np.ndarray,
    char_classes: np.ndarray,
) -> tuple[str, list[tuple]]:
    """Remove the given word ranges and return the remaining text and the removed code point spans."""
    words = Words(single_text, char_classes)
    text = single_text[0].as_py()
    offsets = np.column_stack([words.starts[starts], words.ends[ends - 1]])
    spans = (
        offsets - np.searchsorted(np.flatnonzero(words.data >> 6 == 0b10), offsets)
    ).tolist()
    gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
    return "".join(text[end:start] for (_, end), (start, _) in gaps), list(
        map(tuple, spans)
    )
