"""Ragged arrays backed by flat NumPy buffers, with conversion to and from Arrow."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of this size so that arrays with one value per byte stay in cache.
CHUNK_BYTES = 128 * 1024

_REUSED_HEAP_BYTES = 24 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of which of `size` positions lie in the sorted, disjoint, half-open spans."""
    boundaries = np.column_stack([starts, ends]).ravel()
    is_covered = np.arange(len(boundaries) + 1) % 2 == 1
    return np.repeat(is_covered, np.diff(boundaries, prepend=0, append=size))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most `limit`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def cell_sizes(column: pa.Array) -> np.ndarray:
    """Return each value's byte length or list length, plus one so that empty values count."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    sizes = pc.list_value_length(column) if is_list else pc.binary_length(column)
    return sizes.fill_null(0).to_numpy().astype(np.int64) + 1


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str | int, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about `limit` bytes or elements of `column`."""
    # Once glibc has freed a large block, it keeps smaller ones for reuse. Otherwise each chunk's
    # arrays cause new page faults, which take as long as the computation itself.
    np.empty(_REUSED_HEAP_BYTES, np.uint8)
    for batch in batches:
        for row_slice in slice_by_size(cell_sizes(batch[column]), limit):
            yield batch[row_slice]


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split `values` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> Self:
        """Build rows of bytes from a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.Array) -> Self:
        """Build rows from a numeric list column. Null lists become empty rows."""
        return cls.of_lengths(column.flatten().to_numpy(), cell_sizes(column) - 1)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def between(self, start: int, stop: int) -> Self:
        """Return rows `[start, stop)` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build new rows from spans of `values`, which may overlap."""
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at `indices`, in the order given."""
        starts = self.offsets[indices]
        return self.cut(starts, self.offsets[indices + 1] - starts)

    def keep(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return type(self)(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def as_sets(self) -> Self:
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = run_start_mask(values)
        is_first[self.starts[self.lengths > 0]] = True
        duplicates_before = np.searchsorted(np.flatnonzero(~is_first), self.offsets)
        return type(self)(values[is_first], self.offsets - duplicates_before)

    def to_lists(self, nulls: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list column, using `nulls` as the null mask."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values, mask=nulls
        )

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary column."""
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])
