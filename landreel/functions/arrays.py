"""NumPy helpers for processing a single tile or batch."""

import numpy as np


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def split_by_budget(costs: np.ndarray, budget: int) -> list[slice]:
    """Split a sequence into slices whose total cost exceeds ``budget`` by at most their first element's cost."""
    boundaries = (np.flatnonzero(np.diff(costs.cumsum() // budget)) + 1).tolist()
    return list(map(slice, [0, *boundaries], [*boundaries, len(costs)]))


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node id in their connected component.

    ``src`` and ``dst`` hold the endpoints of the undirected edges.
    """
    parent = np.arange(num_nodes)
    while True:
        src, dst = parent[src], parent[dst]
        unmerged = src != dst
        if not unmerged.any():
            return parent
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
