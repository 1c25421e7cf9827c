"""SimHash fingerprints of sliding windows, and an exact search for fingerprints within a Hamming radius."""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from metricloom.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
)

FINGERPRINT_BITS = 64
# Bit offsets of the three blocks that a 64-bit fingerprint is split into for searching.
BLOCK_EDGES = (0, 21, 42, 64)
CANDIDATES_PER_BATCH = 1 << 20
MAX_STRIDE = 15


def window_shape(n_terms: int) -> tuple[int, int]:
    """Return the window size and stride for matching an item. Sizes are odd to avoid ties in SimHash bits."""
    length_bucket = 1
    while (next_bucket := (3 * length_bucket + 1) // 2) <= n_terms:
        length_bucket = next_bucket
    size = (length_bucket - min(max(length_bucket // 6, 1), MAX_STRIDE)) | 1
    return size, length_bucket - size + 1


class WindowHasher:
    """Computes the SimHash of any window in constant time from per-bit prefix sums of the feature hashes."""

    def __init__(self, features: np.ndarray, max_window_size: int):
        self.counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(np.append(np.uint64(0), features).view(np.uint8)).astype(
            self.counter, copy=False
        )
        # Counters are packed into 64-bit words. Prefix sums carry into adjacent counters, but their differences do not.
        self.running = np.cumsum(
            bits.reshape(-1, FINGERPRINT_BITS).view(np.uint64), axis=0
        )

    def fingerprints(self, starts: range, size: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of the window of `size` features at each start position."""
        start_sums = self.running[starts.start :: starts.step][: len(starts)]
        end_sums = self.running[starts.start + size :: starts.step][: len(starts)]
        return np.packbits((end_sums - start_sums).view(self.counter) > size // 2).view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

    Fingerprints within `radius` bits differ by at most `radius // 3` bits in one of three blocks. Each block's table
    indexes every fingerprint under all keys within that distance, so one probe per block finds every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        for low, high in pairwise(BLOCK_EDGES):
            masks = _flip_masks(high - low, radius)
            keys = (_extract_block(fingerprints, low, high)[:, None] ^ masks).ravel()
            offsets = sizes_to_offsets(
                np.bincount(keys, minlength=1 << (high - low))
            ).astype(np.int32)
            self.tables.append(
                (low, high, offsets, (np.argsort(keys) // len(masks)).astype(np.int32))
            )

    @staticmethod
    def entries_per_fingerprint(radius: int) -> int:
        return sum(
            len(_flip_masks(high - low, radius)) for low, high in pairwise(BLOCK_EDGES)
        )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and fingerprint indices of pairs within the radius. A pair may appear up to three times."""
        for low, high, offsets, entries in self.tables:
            keys = _extract_block(queries, low, high)
            starts = offsets.take(keys)
            sizes = offsets.take(keys + 1) - starts
            for chunk in chunk_slices(sizes, CANDIDATES_PER_BATCH):
                query_idx = chunk.start + parent_indices(sizes[chunk])
                candidate_idx = entries.take(concat_ranges(starts[chunk], sizes[chunk]))
                in_radius = (
                    np.bitwise_count(
                        queries.take(query_idx) ^ self.fingerprints.take(candidate_idx)
                    )
                    <= self.radius
                )
                yield query_idx[in_radius], candidate_idx[in_radius]


def _extract_block(fingerprints: np.ndarray, low: int, high: int) -> np.ndarray:
    return ((fingerprints >> low) & ((1 << (high - low)) - 1)).view(np.int64)


def _flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit masks whose number of set bits is at most the per-block radius."""
    max_flips = radius // (len(BLOCK_EDGES) - 1)
    bits = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(flipped)
            for count in range(max_flips + 1)
            for flipped in combinations(bits, count)
        ]
    )
