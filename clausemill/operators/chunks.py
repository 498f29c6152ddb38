"""Split text into overlapping word chunks for search and character pieces for prompts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.common import let, ordered_concat
from clausemill.functions.text import (
    SlidingWindow,
    character_windows,
    count_windows,
    words,
)
from clausemill.operators.contracts import Contracts
from clausemill.operators.skew import with_offsets

CHUNK = SlidingWindow(size=500, overlap=50)
PIECE = SlidingWindow(size=8_000, overlap=800)
MIN_CHUNK_CHARS = 50


def word_chunks(text: Column | str, window: SlidingWindow = CHUNK) -> Column:
    """Split text into ``array<struct<word_offset, n_words, text>>``, dropping chunks too short to search.

    A chunk starts at every step up to the last word, so the final chunk may be fully contained in the previous one.
    """

    def build_chunks(all_words: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            return F.struct(
                offset.alias("word_offset"),
                F.least(F.size(all_words) - offset, F.lit(window.size)).alias(
                    "n_words"
                ),
                F.concat_ws(" ", F.slice(all_words, offset + 1, window.size)).alias(
                    "text"
                ),
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(all_words), F.lit(window.step)), build_chunk
        )

    chunks = let(words(F.coalesce(text, F.lit(""))), build_chunks)
    return F.filter(chunks, lambda chunk: _is_long_enough(chunk["text"]))


def chunk_texts(texts: DataFrame, window: SlidingWindow = CHUNK) -> DataFrame:
    """Explode ``text`` into one row per chunk, preserving the other columns."""
    passthrough_cols = [name for name in texts.columns if name != "text"]
    return texts.select(*passthrough_cols, F.inline(word_chunks("text", window)))


def chunk_id(source: Column | str) -> Column:
    return F.concat_ws("_chunk_", source, "word_offset")


def chunk_contracts(contracts: Contracts, window: SlidingWindow = CHUNK) -> DataFrame:
    """Return one row per chunk with the contract keys, ``word_offset``, ``n_words``, ``text`` and ``chunk_id``."""

    def chunk_parts(parts: DataFrame) -> DataFrame:
        fragments = _explode_window_fragments(
            parts.withColumn("units", words("text")),
            contracts.keys,
            F.size("units"),
            window,
        )
        fragment = F.concat_ws(
            " ", F.slice("units", F.col("first") + 1, F.col("length"))
        )
        chunks = fragments.groupBy(
            *contracts.keys, F.col("start").cast("int").alias("word_offset")
        ).agg(
            F.sum("length").cast("int").alias("n_words"),
            ordered_concat(" ", fragment, ["position"]).alias("text"),
        )
        return chunks.where(_is_long_enough(F.col("text")))

    chunks = contracts.derive(lambda whole: chunk_texts(whole, window), chunk_parts)
    return chunks.withColumn("chunk_id", chunk_id("filename"))


def split_texts(texts: DataFrame, window: SlidingWindow = PIECE) -> DataFrame:
    """Explode ``text`` into one row per piece, indexed by ``piece_no``, preserving the other columns."""
    passthrough_cols = [name for name in texts.columns if name != "text"]
    return texts.select(
        *passthrough_cols,
        F.posexplode(character_windows("text", window)).alias("piece_no", "text"),
    )


def split_contracts(contracts: Contracts, window: SlidingWindow = PIECE) -> DataFrame:
    """Return one row per piece with the contract keys, ``piece_no`` and ``text``."""

    def split_parts(parts: DataFrame) -> DataFrame:
        # Append a newline separator to every part; the trailing one after the last part is trimmed below.
        lines = parts.withColumn("units", F.concat("text", F.lit("\n")))
        fragments = _explode_window_fragments(
            lines, contracts.keys, F.length("units"), window
        )
        fragment = F.substring("units", F.col("first") + 1, F.col("length"))
        pieces = fragments.groupBy(
            *contracts.keys, "start", (F.col("total") - 1).alias("end")
        ).agg(ordered_concat("", fragment, ["position"]).alias("text"))
        piece_no = F.expr(f"int(start DIV {window.step})")
        text = F.left(
            "text",
            F.least(F.col("end") - F.col("start"), F.lit(window.size)).cast("int"),
        )
        valid_pieces = pieces.where(
            piece_no < count_windows(F.col("end"), window.size, window.overlap)
        )
        return valid_pieces.select(
            *contracts.keys, piece_no.alias("piece_no"), text.alias("text")
        )

    return contracts.derive(lambda whole: split_texts(whole, window), split_parts)


def _is_long_enough(text: Column) -> Column:
    return F.substring(text, MIN_CHUNK_CHARS, 1) != ""


def _explode_window_fragments(
    parts: DataFrame, keys: Sequence[str], n_units: Column, window: SlidingWindow
) -> DataFrame:
    """Explode each part into one row per window it overlaps.

    ``start`` is the window's offset in the full contract. The part contributes ``length`` units starting
    at its own index ``first``. Fragments are never empty, so a window has at most ``size`` of them.
    """
    parts_with_offsets = with_offsets(
        parts.withColumn("n_units", n_units), keys, "n_units"
    )
    size, step = window.size, window.step
    window_starts_sql = f"sequence(greatest(offset - {size}, 0) DIV {step} * {step}, offset + n_units, {step})"
    return (
        parts_with_offsets.withColumn("start", F.explode(F.expr(window_starts_sql)))
        .withColumn("first", F.expr("int(greatest(start - offset, 0))"))
        .withColumn(
            "length", F.expr(f"int(least(start + {size} - offset, n_units)) - first")
        )
        .where("length > 0")
    )
