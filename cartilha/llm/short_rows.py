"""NumPy operations optimised for tall, narrow matrices."""

from functools import cache

import numpy as np

from cartilha.llm.arrays import run_start_mask

# Block size for matrix multiplication, chosen so that BLAS doesn't need to repack the blocks.
_ROWS_PER_BLOCK = 256
_FACTORS_PER_GROUP = 4


def gather(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `rows[indices]`, assuming that all indices are in bounds."""
    return rows.take(indices, 0, None, "wrap")


def blocked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `rows @ matrix` in blocks of rows."""
    out = np.empty((len(rows), matrix.shape[1]), rows.dtype)
    matrix = np.ascontiguousarray(matrix)
    for blocks, out_blocks in zip(
        _split_into_blocks(rows), _split_into_blocks(out), strict=True
    ):
        np.matmul(blocks, matrix, out=out_blocks)
    return out


def blocked_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in blocks of rows."""
    pairs = zip(_split_into_blocks(left), _split_into_blocks(right), strict=True)
    return sum(
        (left_blocks.mT @ right_blocks).sum(0) for left_blocks, right_blocks in pairs
    )


def row_sums(rows: np.ndarray) -> np.ndarray:
    """Compute `rows.sum(1)` as a matrix-vector product."""
    return rows @ np.ones(rows.shape[1], rows.dtype)


def expand_to_rows(factors: np.ndarray, width: int) -> np.ndarray:
    """Repeat each factor across a row of `width` columns. Factors must be finite.

    Building and using these rows is faster than broadcasting.
    """
    padded = np.zeros(len(factors) + -len(factors) % _FACTORS_PER_GROUP, factors.dtype)
    padded[: len(factors)] = factors
    rows = padded.reshape(-1, _FACTORS_PER_GROUP) @ _repeat_matrix(width, factors.dtype)
    return rows.reshape(-1, width)[: len(factors)]


def scatter_add_rows(sums: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add each `rows[i]` to `sums[indices[i]]` in place. The number of columns must be even."""
    # Viewing the data as complex numbers adds two columns per pass.
    complex_dtype = np.promote_types(sums.dtype, np.complex64)
    sums = sums.view(complex_dtype)
    rows = rows.view(complex_dtype)
    for column in range(sums.shape[1]):
        np.add.at(sums[:, column], indices, rows[:, column])


def sum_sorted_segments(
    rows: np.ndarray, ids: np.ndarray, *extra_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort rows by `ids`, and sum each consecutive run with equal `ids` and `extra_keys`.

    Returns the index in `rows` of each run's first row, and the sums.
    """
    # Packing each position into its key and sorting is faster than calling `argsort` on the ids.
    bits = len(ids).bit_length()
    key_dtype = np.uint32 if ids.max(initial=0) < 2 ** (32 - bits) else np.int64
    keys = ids.astype(key_dtype)
    keys <<= bits
    keys |= np.arange(len(keys), dtype=key_dtype)
    keys.sort()
    positions = (keys & (2**bits - 1)).astype(np.intp, copy=False)
    is_first = run_start_mask(
        keys >> bits, *(gather(key, positions) for key in extra_keys)
    )
    # Most runs have a single row, so copy each run's first row and only scatter-add the rest.
    (first,), (rest,) = is_first.nonzero(), (~is_first).nonzero()
    first = gather(positions, first)
    sums = gather(rows, first)
    scatter_add_rows(
        sums, rest - np.arange(1, len(rest) + 1), gather(rows, gather(positions, rest))
    )
    return first, sums


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    """Split rows into zero-copy 3D views: one of all full blocks, and one of any remainder."""
    split_at = len(rows) - len(rows) % _ROWS_PER_BLOCK
    blocks = rows[:split_at].reshape(-1, _ROWS_PER_BLOCK, rows.shape[1])
    return [blocks] if split_at == len(rows) else [blocks, rows[None, split_at:]]


@cache
def _repeat_matrix(width: int, dtype: np.dtype) -> np.ndarray:
    return np.eye(_FACTORS_PER_GROUP, dtype=dtype).repeat(width, axis=1)
