"""A hierarchical index for Hamming distance search over fingerprints in Gray code order.

Adjacent fingerprints in Gray code order share many bits. Each tree node stores the bits common to
all fingerprints in its subtree, excluding those already stored by an ancestor. A search accumulates
the Hamming distance over those bits as it descends, and prunes a subtree as soon as the distance
exceeds the radius (Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce", 2015).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4

# Maximum search paths expanded per batch. Bounds memory usage regardless of match density.
_PATHS_AT_ONCE = 1 << 15

Edges = tuple[np.ndarray, np.ndarray]


class _TreeLevel(NamedTuple):
    """The bit mask and bit values stored by each node in one tree level."""

    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """A tree over a non-empty array of unsigned 64-bit fingerprints sorted by Gray rank."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._levels: list[_TreeLevel] = []
        and_bits = or_bits = fingerprints
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), FAN_OUT)
            parent_and_bits = np.bitwise_and.reduceat(and_bits, starts)
            parent_or_bits = np.bitwise_or.reduceat(or_bits, starts)
            parent_varying_bits = np.repeat(parent_and_bits ^ parent_or_bits, FAN_OUT)[
                : len(and_bits)
            ]
            self._levels.insert(
                0, _TreeLevel(~(and_bits ^ or_bits) & parent_varying_bits, and_bits)
            )
            and_bits = parent_and_bits
            or_bits = parent_or_bits
        self._levels.insert(0, _TreeLevel(~(and_bits ^ or_bits), and_bits))

    def search(
        self, queries: np.ndarray, radius: int, exact_match_mask: int = 0
    ) -> Iterator[Edges]:
        """Yield batches of (query indices, fingerprint indices) for pairs within ``radius``.

        Pairs must also agree on every bit set in ``exact_match_mask``.
        """
        zeros = np.zeros(len(queries), np.int64)
        stack = [(0, np.arange(len(queries)), zeros, zeros.astype(np.uint8))]
        while stack:
            depth, query_idx, node_idx, distance = stack.pop()
            masks, patterns = self._levels[depth]
            diff_bits = (queries[query_idx] ^ patterns[node_idx]) & masks[node_idx]
            distance = distance + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(
                (distance <= radius) & (diff_bits & np.uint64(exact_match_mask) == 0)
            )
            if depth + 1 == len(self._levels):
                yield query_idx[matches], node_idx[matches]
                continue
            for start in range(0, len(matches), _PATHS_AT_ONCE):
                paths = np.repeat(matches[start : start + _PATHS_AT_ONCE], FAN_OUT)
                children = node_idx[paths] * FAN_OUT + np.arange(len(paths)) % FAN_OUT
                in_bounds = children < len(self._levels[depth + 1].masks)
                paths = paths[in_bounds]
                stack.append(
                    (depth + 1, query_idx[paths], children[in_bounds], distance[paths])
                )


def compute_spanning_edges(num_nodes: int, edge_batches: Iterable[Edges]) -> Edges:
    """Return one edge per non-root node, linking it to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    for left, right in edge_batches:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return roots[non_roots], non_roots
