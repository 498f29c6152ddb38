"""Word splitting, whitespace handling and sliding windows over text. Lengths and offsets are in code points."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the four information separators, for use inside a regex character class.
WHITE_SPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"


def words(text: Column | str) -> Column:
    """Split text on whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), "")


def has_word(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(f"[^{WHITE_SPACE}]"))


def normalize_whitespace(text: Column | str) -> Column:
    return F.array_join(words(text), " ")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. ``trim`` would leave tabs and line breaks."""
    whitespace = f"[{WHITE_SPACE}]"
    return F.regexp_replace(
        text, rf"\A{whitespace}++|(?<!{whitespace}){whitespace}++\z", ""
    )


def first_words(text: Column | str, count: int) -> Column:
    """Truncate text after ``count`` words, preserving the original whitespace."""
    return F.regexp_extract(
        text, rf"\A(?:[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++){{0,{count}}}+", 0
    )


def preview(text: Column | str, length: int) -> Column:
    return F.substring(text, 1, length)


@dataclass(frozen=True)
class SlidingWindow:
    """A sliding window of ``size`` units, with ``overlap`` units shared between consecutive windows."""

    size: int
    overlap: int

    def __post_init__(self):
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"The overlap ({self.overlap}) must be at least 0 and below the size ({self.size})."
            )

    @property
    def step(self) -> int:
        return self.size - self.overlap


def count_windows(length: Column, size: Column | int, overlap: int) -> Column:
    """Return the number of overlapping windows needed to cover ``length`` units, with a minimum of 1."""
    return (F.greatest(F.ceil((length - size) / (size - overlap)), F.lit(0)) + 1).cast(
        "int"
    )


def character_windows(text: Column | str, window: SlidingWindow) -> Column:
    """Split text into overlapping character windows. Empty text produces one empty window.

    Uses a single regex pass because ``substring`` rescans from the start of the text on every call.
    """
    pattern = rf"(?s)(?=(.{{0,{window.size}}}+)).{{0,{window.step}}}+"
    num_windows = count_windows(F.length(text), window.size, window.overlap)
    return F.slice(F.regexp_extract_all(text, F.lit(pattern), 1), 1, num_windows)
