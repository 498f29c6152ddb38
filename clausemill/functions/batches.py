"""The bridge between Spark's Arrow batches and code that works on NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clausemill.models.interfaces import SpecialIds

BYTES_PER_CALL = 2 << 20


def batch_udf(
    compute: Callable[..., pa.Array], return_type: str, batch_size: int
) -> Callable[..., Column]:
    """A column function that calls ``compute`` on Arrow arrays of at most ``batch_size`` rows.

    Long rows go in smaller calls, and results go back to Spark as they come, so a worker holds little but its input.
    It is declared nondeterministic only so that Catalyst does not copy the costly call into filters.
    """
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1.")

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in iter_with_memory_release(batches):
            results, size = [], 0
            for piece in slices(
                columns if isinstance(columns, tuple) else [columns], batch_size
            ):
                results.append(compute(*piece))
                if (size := size + results[-1].nbytes) >= BYTES_PER_CALL:
                    yield pa.concat_arrays(results)
                    results, size = [], 0
            if results:
                yield pa.concat_arrays(results)

    run.__name__ = compute.__name__
    return F.arrow_udf(run, return_type).asNondeterministic()


def slices(
    columns: Sequence[pa.Array], max_rows: int, max_bytes: int = BYTES_PER_CALL
) -> Iterator[list[pa.Array]]:
    """All rows of the columns in order, in pieces within both limits. A row above ``max_bytes`` is a piece alone."""
    start = 0
    while start < len(columns[0]):
        piece = [column.slice(start, max_rows) for column in columns]
        while (
            len(piece[0]) > 1
            and (size := sum(column.nbytes for column in piece)) > max_bytes
        ):
            piece = [
                column.slice(0, max(len(column) * max_bytes // size, 1))
                for column in piece
            ]
        yield piece
        start += len(piece[0])


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """The batches of a task. After each, the memory that it freed goes back to the system.

    Spark reuses its Python workers, and the allocators would leave each at the peak of its largest task.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A list column as all its values end to end, and the bounds between its rows."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def to_rows(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    values, bounds = flatten_lists(lists)
    return [values[start:end] for start, end in pairwise(bounds.tolist())]


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix."""
    return flatten_lists(lists)[0].reshape(len(lists), -1).astype(dtype, copy=False)


def from_rows(rows: Sequence[Sequence], dtype: type) -> pa.ListArray:
    """A list column from a matrix or from rows of any lengths."""
    values = (
        np.concatenate([np.asarray(row, dtype) for row in rows])
        if len(rows)
        else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(row) for row in rows]), values
    )


def pad_sequences(
    rows: Sequence[Sequence[int]], padding_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids padded to the longest row, and the matching attention mask."""
    sizes = np.array([len(row) for row in rows])
    mask = np.arange(sizes.max()) < sizes[:, None]
    input_ids = np.full(mask.shape, padding_id, np.int64)
    input_ids[mask] = np.concatenate(rows)
    return input_ids, mask.astype(np.int64)


def build_model_inputs(
    rows: Sequence[Sequence[int]], special: SpecialIds
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``padded``, with each row between a start and an end mark."""
    return pad_sequences(
        [np.concatenate([[special.start], row, [special.separator]]) for row in rows],
        special.padding,
    )


def build_question_context_masks(
    input_ids: np.ndarray, attention_mask: np.ndarray, special: SpecialIds
) -> tuple[np.ndarray, np.ndarray]:
    """For padded question-answering windows: which positions hold question tokens, and which context tokens."""
    positions = np.arange(input_ids.shape[1])
    question_ends = (input_ids == special.separator).argmax(axis=1, keepdims=True)
    context_ends = attention_mask.sum(axis=1, keepdims=True) - 1
    in_question = (positions > 0) & (positions < question_ends)
    return in_question, (positions >= question_ends + special.separators) & (
        positions < context_ends
    )
