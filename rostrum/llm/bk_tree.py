"""A BK-tree over 64-bit fingerprints, built and searched one level at a time.

Based on Burkhard and Keller, "Some approaches to best-match file searching", 1973. A node's
children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance
d from a node can only match under the children keyed from d - radius to d + radius.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A tree is an array of nodes with the root at index 0. ``edge`` is the distance to the parent.
NODE = np.dtype([("fingerprint", "<u8"), ("parent", "<i4"), ("edge", "u1")])

_NUM_DISTANCES = 65
# Queries are batched so that each batch visits about this many nodes in the worst case.
_MAX_VISITS = 1 << 20


def build(fingerprints: np.ndarray) -> np.ndarray:
    """Build the BK-tree that results from inserting ``fingerprints`` in order."""
    parent, edge = np.zeros((2, len(fingerprints)), np.int64)
    pending = np.arange(1, len(fingerprints))
    while len(pending):
        edge[pending] = np.bitwise_count(
            fingerprints[pending] ^ fingerprints[parent[pending]]
        )
        slots = parent[pending] * _NUM_DISTANCES + edge[pending]
        _, first_idx, slot_idx = np.unique(
            slots, return_index=True, return_inverse=True
        )
        child = pending[first_idx][slot_idx]
        has_collision = child != pending
        pending = pending[has_collision]
        parent[pending] = child[has_collision]
    return np.rec.fromarrays([fingerprints, parent, edge], dtype=NODE)


def search(
    tree: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all matches within ``radius`` as batches of indices into ``queries`` and ``tree``."""
    fingerprints = np.ascontiguousarray(tree["fingerprint"])
    children = np.zeros((len(tree), _NUM_DISTANCES + 2 * radius), np.int32)
    children[tree["parent"][1:], tree["edge"][1:] + radius] = np.arange(1, len(tree))
    children_in_range = sliding_window_view(children, 2 * radius + 1, axis=1)

    n_batches = len(queries) * len(tree) // _MAX_VISITS + 1
    for query_idx in np.array_split(np.arange(len(queries)), n_batches):
        node_idx = np.zeros_like(query_idx)
        while len(query_idx):
            distance = np.bitwise_count(queries[query_idx] ^ fingerprints[node_idx])
            is_match = distance <= radius
            yield query_idx[is_match], node_idx[is_match]
            candidates = children_in_range[node_idx, distance].ravel()
            valid_idx = np.flatnonzero(candidates > 0)
            query_idx = query_idx[valid_idx // (2 * radius + 1)]
            node_idx = candidates[valid_idx]
