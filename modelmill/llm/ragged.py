"""Ragged array utilities: variable-length lists stored as a flat NumPy array plus offsets (`bounds`).

List `i` is `values[bounds[i]:bounds[i + 1]]`. This matches Arrow's layout for strings and lists, so whole
batches pass between Spark and NumPy without creating a Python object per element.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 12


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds (prefix sums starting at 0)."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def merge_spans(
    list_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans in each list. Within a list, starts and ends must both be ascending."""
    is_span_start = mark_run_starts(list_ids)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return (
        list_ids[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )


class Groups(NamedTuple):
    """Array elements grouped by value. The element indices of group `i` are `order[bounds[i]:bounds[i + 1]]`."""

    keys: np.ndarray
    order: np.ndarray
    bounds: np.ndarray

    @property
    def examples(self) -> np.ndarray:
        """The index of one representative element per group."""
        return self.order[self.bounds[:-1]]

    def numbers(self) -> np.ndarray:
        """Return the group index of each element."""
        group_indices = np.empty(len(self.order), np.int32)
        group_indices[self.order] = get_parent_indices(self.bounds)
        return group_indices

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate `values` per group with the given ufunc."""
        return operation.reduceat(values[self.order], self.bounds[:-1])


def group_by_value(values: np.ndarray) -> Groups:
    """Group equal values, with keys in ascending order."""
    order = np.argsort(values)
    sorted_values = values[order]
    group_starts = np.flatnonzero(mark_run_starts(sorted_values))
    return Groups(
        sorted_values[group_starts], order, np.append(group_starts, len(values))
    )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_bytes(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a string or binary column. Nulls are treated as empty."""
    binary_array = pc.fill_null(
        to_contiguous_array(column.cast(pa.large_binary())), b""
    )
    _, offsets, content = binary_array.buffers()
    if not len(binary_array) or content is None:
        return np.empty(0, dtype), np.zeros(len(binary_array) + 1, np.int64)
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    values = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each list into one binary value. Spark transfers binary columns much faster than numeric arrays."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a list column. Null lists are treated as empty."""
    list_array = to_contiguous_array(column)
    return list_array.flatten().to_numpy(False), lengths_to_bounds(
        pc.fill_null(pc.list_value_length(list_array), 0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_slices_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over (offset, length) slices whose row sizes sum to about `target_size`. Rows are never split."""
    starts = np.flatnonzero(
        mark_run_starts(
            lengths_to_bounds(sizes)[:-1] // target_size,
            np.arange(len(sizes)) // SLICE_ROWS,
        )
    )
    return zip(starts.tolist(), np.diff(starts, append=len(sizes)).tolist())


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over (offset, length) slices that keep intermediate arrays small regardless of batch size."""
    return iter_slices_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), target_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` in its `text` column."""
    for batch in batches:
        for offset, length in iter_text_slices(batch["text"], target_bytes):
            yield batch.slice(offset, length)
