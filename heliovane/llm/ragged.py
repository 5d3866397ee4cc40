"""Ragged array helpers: sequences share one flat array, with ``offsets`` marking each start and the final end."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element in the flat array."""
    return np.repeat(np.arange(offsets.size - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(columns[0].size, bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def iter_chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to about ``target_size``. Oversized rows are not split."""
    chunk_starts = find_run_starts(
        lengths_to_offsets(sizes)[:-1] // target_size
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert the sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_sequences(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the sequences into an Arrow binary array, which Spark transfers without per-element conversion."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        offsets.size - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def unpack_sequences(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets from a column built by :func:`pack_sequences`."""
    packed_rows = column.to_numpy(zero_copy_only=False)
    values = np.frombuffer(b"".join(packed_rows), dtype)
    return values, lengths_to_offsets([*map(len, packed_rows)]) // values.itemsize
