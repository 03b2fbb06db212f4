"""Array utilities shared by tasks: hashing, ragged arrays, grouping, spans and compression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

# The two multipliers of the SplitMix64 finaliser, and its increment.
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
GOLDEN = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split values into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


class GroupIndex:
    """A sort-based group-by index over one or more key columns. Groups are in ascending key order."""

    def __init__(self, *columns: np.ndarray):
        # A value sort is much faster than argsort, so pack each row index into the low bits, below the key prefix.
        keys = (columns[0] - columns[0].min(initial=0)).astype(np.uint64)
        index_bits = len(keys).bit_length()
        truncated_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
        packed = np.sort(
            keys >> truncated_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
        )
        self.order = (packed & (1 << index_bits) - 1).view(np.int64)
        self.starts = find_run_starts(packed >> index_bits)
        if truncated_bits or len(columns) > 1:
            self._break_ties([column[self.order] for column in columns])
        self.sizes = np.diff(self.starts, append=len(self.order))

    def pick(self, values: np.ndarray) -> np.ndarray:
        """Return the first value of each group."""
        return values[self.order[self.starts]]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate the values of each group with ``ufunc``."""
        return ufunc.reduceat(values[self.order], self.starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its rows, in the original row order."""
        values = np.empty(len(self.order), group_values.dtype)
        values[self.order] = np.repeat(group_values, self.sizes)
        return values

    def is_first(self) -> np.ndarray:
        """Return a boolean mask selecting the first row of each group."""
        mask = np.zeros(len(self.order), bool)
        mask[self.order[self.starts]] = True
        return mask

    def _break_ties(self, columns: list[np.ndarray]) -> None:
        """Re-sort runs whose rows share a key prefix but differ in the full key."""
        run_starts = find_run_starts(*columns)
        if len(run_starts) > len(self.starts):
            offsets = np.append(self.starts, len(self.order))
            changed = np.zeros(len(self.order), bool)
            changed[run_starts], changed[self.starts] = True, False
            tied_indices = np.flatnonzero(
                np.repeat(
                    np.logical_or.reduceat(changed, self.starts), np.diff(offsets)
                )
            )
            sorted_indices = tied_indices[
                np.lexsort([column[tied_indices] for column in reversed(columns)])
            ]
            for values in (self.order, *columns):
                values[tied_indices] = values[sorted_indices]
            self.starts = find_run_starts(*columns)


def group_hashes_by_parent(
    parent_indices: np.ndarray, hashes: np.ndarray
) -> GroupIndex:
    """Group equal hashes that belong to the same parent, such as a document."""
    return GroupIndex(hashes + mix64(parent_indices))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate((starts[:1], starts[gaps + 1])), np.concatenate(
        (ends[gaps], ends[-1:])
    )


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions ``0 .. size - 1`` covered by any of the half-open spans."""
    boundaries = np.column_stack(merge_spans(starts, ends)).ravel().clip(0, size)
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def compress_columns(columns: np.ndarray | Sequence[np.ndarray]) -> bytes:
    """Compress equal-length int64 columns with zstd, byte-shuffling first for a better compression ratio."""
    matrix = np.ascontiguousarray(columns, np.int64)
    byte_planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    return bytes([len(matrix)]) + zstandard.compress(byte_planes.flatten(), 1)


def decompress_columns(compressed: bytes) -> np.ndarray:
    """Decompress the output of ``compress_columns``. Each row of the result is one of the original columns."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], 8, -1
    )
    return np.stack([byte_planes[:, byte] for byte in range(8)], axis=2).view(np.int64)[
        :, :, 0
    ]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
