"""NumPy and Arrow helpers for lists stored as a flat array of values plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at once. The intermediate arrays use tens of times as much memory.
SLICE_BYTES = 2 * 1024 * 1024
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ..., start + size - 1` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split `sizes` into consecutive slices that each sum to less than `limit`, excluding their last element."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    ]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches of about `limit` bytes of `text`. Individual texts are never split."""
    for batch in batches:
        for row_slice in chunk_slices(byte_lengths(batch["text"]), limit):
            yield batch[row_slice]


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array holding the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, one per distinct key."""
    return pc.dictionary_encode(pa.array(keys)).indices.to_numpy().astype(np.int64)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    keys = (keys ^ (keys >> 30)) * MIX_FIRST
    keys = (keys ^ (keys >> 27)) * MIX_SECOND
    return keys ^ (keys >> 31)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers. Unsigned 64-bit sums wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:], dtype=prefix_sums.dtype)
    return np.diff(prefix_sums[offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string. Hashes are deterministic across processes."""
    data, offsets = flat_bytes(strings)
    sizes = np.diff(offsets)
    n_chunks = (sizes + 7) // 8
    chunk_idx = concat_ranges(0, n_chunks)
    starts = np.repeat(offsets[:-1], n_chunks) + 8 * chunk_idx
    excess_bytes = np.maximum(starts + 8 - np.repeat(offsets[1:], n_chunks), 0).astype(
        np.uint64
    )
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_hashes = mix64(
        mix64(uint64_view[starts] << (8 * excess_bytes))
        + GOLDEN * (chunk_idx + 1).astype(np.uint64)
    )
    return mix64(
        list_sums(chunk_hashes, sizes_to_offsets(n_chunks)) + sizes.astype(np.uint64)
    )
