"""What the operators share inside tasks: Arrow batches of bounded size, character classes and hashing."""

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clausemill.llm.relational import unique_column_name

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def with_arrow_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence[pa.Array]],
    schema: str,
    drop: Sequence[str] = (),
    batch_bytes: int = 2 << 20,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` makes from one Arrow array per input, and remove ``drop``.

    A call gets about ``batch_bytes`` of input, or one row if that is larger, so memory follows the longest row
    and not the length of Spark's batches.
    """
    added = StructType.fromDDL(schema)
    packed = unique_column_name(rows, "inputs")
    wide = rows.withColumn(
        packed, F.struct(*(value.alias(f"i{n}") for n, value in enumerate(inputs)))
    )
    wide = wide.drop(*drop, *added.names)
    names = wide.columns[:-1] + added.names
    wide = wide.toDF(*(f"c{n}" for n in range(len(wide.columns))))
    result = StructType(wide.schema.fields[:-1] + added.fields)

    def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                _estimate_row_bytes(values) for values in batch.columns[-1].flatten()
            )
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // batch_bytes)) + 1
            for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
                *carried, arguments = batch.slice(start, end - start).columns
                yield pa.record_batch(
                    [*carried, *compute(*arguments.flatten())], names=result.names
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_with_system_allocator(in_slices(batches))

    run.__name__ = compute.__name__
    return wide.mapInArrow(run, result).toDF(*names)


def iter_with_system_allocator(
    results: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a task's results with the system's allocator, and hand back what they needed when the task ends.

    Spark reuses its Python workers, and Arrow's own allocator would leave each at the peak of its largest task.
    """
    usual = pa.default_memory_pool()
    system = pa.system_memory_pool()
    pa.set_memory_pool(system)
    try:
        yield from results
    finally:
        pa.set_memory_pool(usual)
        usual.release_unused()
        system.release_unused()


def with_running_digest(
    rows: DataFrame, keys: Sequence[str], order: str, text: str, separator: str
) -> DataFrame:
    """Replace the column ``text`` by ``digest``: the SHA-256 of the group's texts up to the row, joined in ``order``.

    Empty texts are left out. That hash cannot be split between tasks, but a group's texts stream through it and are
    never held together.
    """
    schema = StructType([*rows.drop(text).schema, *StructType.fromDDL("digest string")])

    def digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = joint = None
        for batch in batches:
            digests = []
            for *key, piece in zip(
                *(batch[name].to_pylist() for name in keys), batch[text]
            ):
                if key != current:
                    current, state, joint = key, sha256(), b""
                if len(content := piece.as_buffer()):
                    state.update(joint)
                    state.update(content)
                    joint = separator.encode()
                digests.append(state.hexdigest())
            yield batch.drop_columns(text).append_column(
                "digest", pa.array(digests, pa.string())
            )

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, order)
        .mapInArrow(digest_groups, schema)
    )


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    """Roughly what each row costs to work on. Even an empty one costs something."""
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return sizes.fill_null(0).to_numpy().astype(np.int64) + 256


def sanitize_text(text: Column | str) -> Column:
    """The text as tasks expect it: empty for null, and with U+FFFD for bytes that are no UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings without nulls as their bytes end to end, and the bounds between them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``utf8_of``, as binary values."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the runs with these sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def find_runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values. No run crosses one of the ``bounds``."""
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[bounds] = False
    return (
        np.flatnonzero(inside & ~joined[:-1]),
        np.flatnonzero(inside & ~joined[1:]) + 1,
    )


@cache
def character_classes(marks: int = OTHER) -> np.ndarray:
    """The class of every code point. ``SPACE`` is Unicode White_Space; combining marks get the class ``marks``."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = points[0x1C:0x20] = 0
    characters = pa.array(points.view("U1"))
    tests = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        SPACE: pc.utf8_is_space,
    }
    classes = np.where(
        pc.match_substring_regex(characters, r"\p{M}"), marks, OTHER
    ).astype(np.uint8)
    for kind, test in tests.items():
        classes[np.asarray(test(characters))] = kind
    return classes


def byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8, the class of its character."""
    kinds = classes[data]
    leads = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[leads] >= 0xE0) + (data[leads] >= 0xF0)
    for width in (2, 3, 4):
        starts = leads[(widths == width) & (leads + width <= len(data))]
        points = (data[starts] & (0x7F >> width)).astype(np.int32)
        for step in range(1, width):
            points = points << 6 | data[starts + step] & 0x3F
        kinds[starts + np.arange(width)[:, None]] = classes[points]
    return kinds


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 output function: 64-bit values that look independent however alike the inputs are."""
    values = values + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_sequences(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each of the non-empty sequences that lie end to end in ``values``."""
    placed = splitmix64(
        values + positions_in_runs(sizes).astype(np.uint64) * _GOLDEN_GAMMA
    )
    return np.add.reduceat(placed, np.cumsum(sizes) - sizes)


class Words:
    """The runs without white space in a batch of texts: text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, classes: np.ndarray):
        self.data, self.byte_bounds = to_utf8_buffer(texts)
        self.starts, self.ends = find_runs(
            byte_classes(self.data, classes) != SPACE, self.byte_bounds
        )
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is read eight bytes at a time."""
        eights = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )
        lengths = self.ends - self.starts
        reads = (lengths + 7) >> 3
        offsets = np.repeat(self.starts, reads) + 8 * positions_in_runs(reads)
        excess = np.maximum(offsets + 8 - np.repeat(self.ends, reads), 0).astype(
            np.uint64
        )
        return hash_sequences(
            eights[offsets] << (excess * np.uint64(8)), reads
        ) + lengths.astype(np.uint64)
