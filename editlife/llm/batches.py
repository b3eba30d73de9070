"""Helpers for processing Arrow text batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the n + 1 offsets that delimit its values."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array, with one entry per pair of consecutive element ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def slice_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, length)`` for consecutive row slices. A slice may exceed ``max_size`` only by its last row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_size
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return zip(starts.tolist(), lengths.tolist())


def text_slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    return slice_bounds(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to limit the size of arrays derived from it."""
    for batch in batches:
        for start, length in text_slice_bounds(batch[column], max_bytes):
            yield batch.slice(start, length)


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows. All ``columns`` must have the same length."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset from 0 through ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def fibonacci_hash(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values bijectively: apply Fibonacci multiplication, then XOR the high 32 bits into the low 32."""
    product = values * np.uint64(0x9E3779B97F4A7C15)
    product ^= product >> np.uint64(32)
    return product
