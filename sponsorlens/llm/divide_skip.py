"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip, from Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches" (2008). Near-duplicates produce many identical posting lists, so the
lists are deduplicated and weighted by the number of query tokens they represent.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

from sponsorlens.llm.arrays import lengths_to_offsets, find_run_boundaries, expand_spans

# Cost of a probe relative to a merge step, as measured in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of the IDs of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._set_count = len(sets)
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        set_ids = np.repeat(
            np.arange(len(sets)), [len(token_set) for token_set in sets]
        )[order]
        bounds = find_run_boundaries(tokens[order])
        self._tokens = tokens[order[bounds[:-1]]]

        set_hashes = np.random.default_rng(0).integers(
            2**64, size=len(sets), dtype=np.uint64
        )
        checksums = np.add.reduceat(set_hashes[set_ids], bounds[:-1])
        _, unique_indices, self._list_of_token = np.unique(
            checksums, return_index=True, return_inverse=True
        )
        self._lengths = np.diff(bounds)[unique_indices]
        self._offsets = lengths_to_offsets(self._lengths)
        self._postings = set_ids[expand_spans(bounds[unique_indices], self._lengths)]
        # Encode all posting lists as one sorted array, so a single call can probe many of them.
        self._keys = (
            np.repeat(np.arange(len(unique_indices)) * len(sets), self._lengths)
            + self._postings
        )

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return the IDs of the sets in ``candidate_mask`` that share enough tokens with ``query``.

        ``min_overlaps`` gives the required number of shared tokens per set, which must be 1 or more.
        """
        if not candidate_mask.any():
            return np.empty(0, np.int64)
        threshold = int(min_overlaps[candidate_mask].min())
        list_ids, weights = self._longest_first(query)
        if weights.sum() < threshold:
            return np.empty(0, np.int64)

        max_long_weight = threshold / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        is_long = np.cumsum(weights) <= min(max_long_weight, threshold - 1)
        short_lists = (
            self._postings[self._offsets[i] : self._offsets[i + 1]]
            for i in list_ids[~is_long]
        )
        counts = merge_skip(
            [postings[candidate_mask[postings]].tolist() for postings in short_lists],
            weights[~is_long].tolist(),
            threshold - int(weights[is_long].sum()),
        )

        candidates = np.fromiter(counts, np.int64)
        in_long_lists = (
            _binary_search(
                self._keys, list_ids[is_long, None] * self._set_count + candidates
            )
            >= 0
        )
        overlaps = (
            np.fromiter(counts.values(), np.int64) + weights[is_long] @ in_long_lists
        )
        return candidates[overlaps >= min_overlaps[candidates]]

    def _longest_first(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's distinct posting list IDs, longest first, with their token counts."""
        token_indices = _binary_search(self._tokens, query)
        list_ids, weights = np.unique(
            self._list_of_token[token_indices[token_indices >= 0]], return_counts=True
        )
        order = np.argsort(-self._lengths[list_ids], kind="stable")
        return list_ids[order], weights[order]


def merge_skip(
    posting_lists: Sequence[list[int]], weights: Sequence[int], min_weight: int
) -> dict[int, int]:
    """Merge sorted lists, returning each value's total weight if it is at least ``min_weight``."""
    heap = [
        (postings[0], list_idx, 0)
        for list_idx, postings in enumerate(posting_lists)
        if postings
    ]
    heapq.heapify(heap)
    matches = {}
    while heap:
        min_value, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
            weight += weights[popped[-1][1]]

        if weight >= min_weight:
            matches[min_value], skip_to = weight, min_value + 1
        else:
            # The popped lists cannot reach the threshold alone, so skip them to the new heap top.
            while heap and weight + weights[heap[0][1]] < min_weight:
                popped.append(heapq.heappop(heap))
                weight += weights[popped[-1][1]]
            if not heap:
                break
            skip_to = heap[0][0]

        for _, list_idx, position in popped:
            postings = posting_lists[list_idx]
            position = bisect_left(postings, skip_to, position)
            if position < len(postings):
                heapq.heappush(heap, (postings[position], list_idx, position))
    return matches


def _binary_search(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is not found."""
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)
