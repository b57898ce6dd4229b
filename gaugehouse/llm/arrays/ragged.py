"""Ragged arrays: variable-length rows stored as values and offsets, like Arrow strings and lists."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` of all spans."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_sorted_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in `sorted_keys`, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.searchsorted(sorted_keys[:-1], lookup_keys)
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


@dataclass(frozen=True, eq=False)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`.

    Every value belongs to a row.
    """

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_lengths(values: np.ndarray, lengths: ArrayLike) -> "Ragged":
        """Split the values into rows of the given lengths."""
        return Ragged(values, lengths_to_offsets(lengths))

    @staticmethod
    def of_lists(rows: Sequence[Sequence[int]], dtype: DTypeLike) -> "Ragged":
        """Build a ragged array from Python sequences."""
        return Ragged.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), [*map(len, rows)]
        )

    @staticmethod
    def of_strings(rows: Sequence[str | bytes]) -> "Ragged":
        """Build a ragged array with one row of UTF-8 bytes per string."""
        return Ragged.from_binary(pa.array(rows, pa.large_binary()))

    @staticmethod
    def from_binary(array: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Return a zero-copy `dtype` view of an Arrow binary array, which must have no nulls."""
        if not len(array):
            return Ragged.of_lists([], dtype)
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    @staticmethod
    def from_list(array: pa.Array) -> "Ragged":
        """Build a ragged array from a numeric Arrow list array. Null lists become empty rows."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return Ragged.of_lengths(array.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def firsts(self) -> np.ndarray:
        """The index of the first value in each non-empty row."""
        return self.starts[self.lengths > 0]

    @property
    def lasts(self) -> np.ndarray:
        """The index of the last value in each non-empty row."""
        return self.offsets[1:][self.lengths > 0] - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return span_indices(np.zeros(len(self), np.int64), self.lengths)

    def spread(self, row_scalars: np.ndarray) -> np.ndarray:
        """Broadcast one scalar per row to every position in that row."""
        return np.repeat(row_scalars, self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def sums(self, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Return the sum of each row."""
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        totals[self.lengths > 0] = np.add.reduceat(
            self.values, self.firsts, dtype=dtype
        )
        return totals

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where the mask is true."""
        return self.holding(mask).sums(np.int32).astype(np.int64)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values.take(indices), np.searchsorted(indices, self.offsets))

    def take(self, indexer: np.ndarray) -> "Ragged":
        """Select rows by an index array or a boolean mask."""
        lengths = self.lengths[indexer]
        return Ragged.of_lengths(
            self.values.take(span_indices(self.starts[indexer], lengths)), lengths
        )

    def replacing(self, row_mask: np.ndarray, replacements: "Ragged") -> "Ragged":
        """Return a copy with the rows selected by `row_mask` set to `replacements`, in order."""
        combined = Ragged.of_lengths(
            np.concatenate([self.values, replacements.values]),
            np.append(self.lengths, replacements.lengths),
        )
        return combined.take(
            np.where(
                row_mask, len(self) + np.cumsum(row_mask) - 1, np.arange(len(self))
            )
        )

    def joined(self, group_sizes: np.ndarray) -> "Ragged":
        """Concatenate consecutive rows in groups of the given sizes."""
        return Ragged(self.values, self.offsets[lengths_to_offsets(group_sizes)])

    def padded(self, fill_value: int, *, before: int = 0, after: int = 0) -> "Ragged":
        """Pad each row with `before` leading and `after` trailing copies of `fill_value`."""
        insert_indices = np.append(
            np.repeat(self.starts, before), np.repeat(self.offsets[1:], after)
        )
        values = np.insert(self.values, insert_indices, fill_value)
        return Ragged.of_lengths(values, self.lengths + before + after)

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_run_start = np.empty(len(self.values), bool)
        is_run_start[1:] = self.values[1:] != self.values[:-1]
        is_run_start[self.firsts] = True
        return is_run_start

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows

    def sets(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.changes())

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array without copying contiguous values."""
        offsets_buffer = pa.py_buffer(self.offsets * self.values.itemsize)
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def to_list(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
