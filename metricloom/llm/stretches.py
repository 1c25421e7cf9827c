"""Exact search for the text span most similar to a weighted set of shingles."""

from typing import NamedTuple

import numpy as np

from metricloom.llm.arrays import sizes_to_offsets, concat_ranges


class ShingleSpan(NamedTuple):
    """A span of `size` shingles starting at position `first`, with its similarity score."""

    similarity: float
    first: int
    size: int


class ShingleSpanIndex:
    """Index of a text's shingles that records the position of each one's previous occurrence, or -1 if none."""

    def __init__(self, shingles: np.ndarray):
        self.shingles = shingles
        self.order = np.argsort(shingles, kind="stable")
        self.ordered = shingles[self.order]
        duplicates = np.flatnonzero(self.ordered[1:] == self.ordered[:-1])
        self.previous = np.full(len(shingles), -1)
        self.previous[self.order[duplicates + 1]] = self.order[duplicates]
        self.distinct_before = sizes_to_offsets(self.previous < 0)

    def closest(
        self, query: np.ndarray, weights: np.ndarray, threshold: float
    ) -> ShingleSpan | None:
        """Return the span most similar to the `query` shingles, or None if no span reaches `threshold`.

        `query` must be sorted and distinct, and `threshold` must be positive. Similarity is the weight of the query
        shingles in the span, divided by the sum of the total query weight and the number of distinct unmatched
        shingles in the span. Ties are broken by earliest start, then shortest length.
        """
        total_weight = weights.sum()
        max_unmatched = int(total_weight / threshold - total_weight)
        starts, limits = self._openings(
            query, weights, threshold * total_weight, len(query) + max_unmatched
        )
        best = None
        next_start = len(self.shingles)
        positions = np.empty(0, np.int64)
        # `positions` holds each shingle's first occurrence at or after `start`. Iterating in reverse reuses the
        # positions from `next_start`, which avoids rescanning repetitive text for every start.
        for start, limit in zip(starts[::-1].tolist(), limits[::-1].tolist()):
            positions = np.concatenate(
                [np.arange(start, min(limit, next_start)), positions[positions < limit]]
            )
            positions = positions[self.previous[positions] < start]
            next_start = start
            query_indices = np.searchsorted(query, self.shingles[positions]) % len(
                query
            )
            is_match = query[query_indices] == self.shingles[positions]
            n_unmatched = np.cumsum(~is_match)
            similarity = np.round(
                np.cumsum(weights[query_indices] * is_match)
                / (total_weight + n_unmatched),
                9,
            )
            best_end = similarity.argmax()
            if similarity[best_end] >= (best.similarity if best else threshold):
                best = ShingleSpan(
                    float(similarity[best_end]),
                    start,
                    int(positions[best_end]) - start + 1,
                )
            positions = positions[n_unmatched <= max_unmatched]
        return best

    def _openings(
        self,
        query: np.ndarray,
        weights: np.ndarray,
        min_weight: float,
        max_distinct: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate start positions for the best span, and an exclusive end bound for each.

        Adding a query shingle never lowers the similarity, so the best span starts where a run of matches starts.
        """
        lower_bounds = np.searchsorted(self.ordered, query)
        counts = np.searchsorted(self.ordered, query, "right") - lower_bounds
        hits = np.sort(self.order[concat_ranges(lower_bounds, counts)])
        prefix_weights = np.append(
            0, np.cumsum(weights[np.searchsorted(query, self.shingles[hits])])
        )
        run_starts = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
        starts = hits[run_starts]
        limits = (
            np.searchsorted(
                self.distinct_before,
                self.distinct_before[starts] + max_distinct,
                "right",
            )
            - 1
        )
        has_min_weight = (
            prefix_weights[np.searchsorted(hits, limits)] - prefix_weights[run_starts]
            >= min_weight
        )
        return starts[has_min_weight], limits[has_min_weight]
