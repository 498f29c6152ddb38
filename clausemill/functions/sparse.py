"""Sparse-dense matrix multiplication, in time proportional to the number of stored entries."""

import numpy as np
import pyarrow as pa

_ENTRIES_PER_BAND = 2_048
_DECODE_BATCH_ROWS = 32


def pack_sparse_rows(
    sizes: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> dict[str, np.ndarray]:
    """Pack flattened sparse rows, with entry counts in ``sizes``, into bands of rows padded to equal length."""
    order = np.argsort(-sizes, kind="stable")
    bands = []
    start = 0
    lengths = sizes[order].astype(np.int64)
    num_nonempty = np.count_nonzero(sizes)
    while start < num_nonempty:
        num_rows = min(
            max(_ENTRIES_PER_BAND // lengths[start], 1), num_nonempty - start
        )
        bands.append((num_rows, lengths[start]))
        lengths[start : start + num_rows] = lengths[start]
        start += num_rows
    shifts = sizes - np.cumsum(sizes)
    shifts[order] += np.cumsum(lengths) - lengths
    positions, (codes, dictionary) = np.repeat(shifts, sizes) + np.arange(
        len(columns)
    ), _dictionary_encode(values)

    def scatter_to_bands(entries: np.ndarray) -> np.ndarray:
        padded = np.zeros(lengths.sum(), np.min_scalar_type(entries.max(initial=0)))
        padded[positions] = entries
        return padded

    return {
        "order": order,
        "bands": np.array(bands),
        "columns": scatter_to_bands(columns),
        "codes": scatter_to_bands(codes),
        "values": dictionary,
    }


def pack_dense_rows(
    shape: tuple[int, int], rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> dict:
    """Pack a matrix with enough entries that dense multiplication is faster. Decode with ``unpack_dense_rows``."""
    codes, dictionary = _dictionary_encode(values)
    code_matrix = np.zeros(shape, np.min_scalar_type(len(dictionary) - 1))
    code_matrix[rows, columns] = codes
    return {"codes": code_matrix, "values": dictionary}


def unpack_dense_rows(packed: dict[str, np.ndarray], power: int = 1) -> np.ndarray:
    """Decode the output of ``pack_dense_rows`` to a float32 matrix, raising each entry to ``power``."""
    values = packed["values"] ** power
    matrix = np.empty(packed["codes"].shape, np.float32)
    for start in range(0, len(matrix), _DECODE_BATCH_ROWS):
        row_slice = slice(start, start + _DECODE_BATCH_ROWS)
        values.take(packed["codes"][row_slice], out=matrix[row_slice], mode="clip")
    return matrix


def multiply(
    packed: dict[str, np.ndarray], dense: np.ndarray, power: int = 1
) -> np.ndarray:
    """Multiply the output of ``pack_sparse_rows``, with each entry raised to ``power``, by a float32 matrix."""
    values = (packed["values"] ** power).take(packed["codes"], mode="clip")
    width = dense.shape[1]
    product = np.zeros((len(packed["order"]), 1, width), np.float32)
    row = 0
    offset = 0
    for num_rows, length in packed["bands"].tolist():
        band_slice = slice(offset, offset + num_rows * length)
        gathered = dense.take(
            packed["columns"][band_slice], axis=0, mode="clip"
        ).reshape(num_rows, length, width)
        np.matmul(
            values[band_slice].reshape(num_rows, 1, length),
            gathered,
            out=product[row : row + num_rows],
        )
        row, offset = row + num_rows, band_slice.stop
    result = np.empty((len(product), width), np.float32)
    result[packed["order"]] = product[:, 0]
    return result


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as ``(codes, dictionary)``. Code 0 is reserved for missing entries."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy() + 1, np.append(
        0, encoded.dictionary.to_numpy()
    ).astype(np.float32)
