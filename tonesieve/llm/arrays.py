"""NumPy and Arrow helpers shared by executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to well-distributed 64-bit hashes using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all columns are constant."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to the parent item index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    positions = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[positions] == lookup_keys, positions, -1)


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array into flat ``dtype`` values and the number of values per row."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack flat values into a binary array with ``lengths[i]`` values in row i. Inverse of ``unpack_binary``."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group flat values into a list array with ``lengths[i]`` values in row i."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def slice_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices holding roughly ``target_bytes`` of ``column`` each."""
    starts = lengths_to_offsets(
        pc.binary_length(batch[column]).fill_null(0).to_numpy()
    )[:-1]
    for start_row, n_rows in zip(*find_runs(starts // target_bytes)):
        yield batch.slice(start_row, n_rows)
