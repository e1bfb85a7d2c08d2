"""Per-task kernels for the Jaccard join: prune and verify candidate pairs for a batch of tiles.

Each input table contains complete tiles stored contiguously, with one row per node. A tile compares
either the nodes within one block, or the nodes of one block against those of another (its two *sides*).
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from landreel.functions.arrays import (
    split_by_budget,
    concat_ranges,
    label_connected_components,
)
from landreel.llm.batches import find_group_starts
from landreel.llm.minhash import SIGNATURE_DTYPE, SimilarityConfig

PAIR_BATCH_SIZE = 1 << 16
TILE_KEYS = ["bucket", "low", "high"]
CANDIDATES_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*TILE_KEYS, "node"], pa.int64()),
        "candidates": pa.list_(pa.int64()),
    }
)
LINKS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["node", "root", "linked_rows"], pa.int64()),
        "partners": pa.list_(pa.int64()),
        "jaccards": pa.list_(pa.float64()),
    }
)


def _find_group_ends(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal ``keys``."""
    bounds = np.r_[find_group_starts(table, keys), len(table)]
    return np.repeat(bounds[1:], np.diff(bounds))


def prune(tiles: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the nodes of all pairs that pass pruning; one node of each pair lists the other in ``candidates``.

    Nodes in the same ``clique`` are already known to match and are not compared.
    """
    row_indices = np.arange(len(tiles))
    band = tiles["band"].to_numpy()
    clique = tiles["clique"].to_numpy()
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), SIGNATURE_DTYPE
    ).reshape(len(tiles), -1)
    # Pair each row with the later rows of a single-block tile, or with the second block of a two-block tile.
    is_single_block = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    pair_starts = np.where(
        is_single_block, row_indices + 1, _find_group_ends(tiles, [*TILE_KEYS, "side"])
    )
    pair_counts = _find_group_ends(tiles, TILE_KEYS) - pair_starts
    candidate_pairs = []
    for batch in split_by_budget(pair_counts, PAIR_BATCH_SIZE):
        left = np.repeat(row_indices[batch], pair_counts[batch])
        right = concat_ranges(pair_starts[batch], pair_counts[batch])
        is_cross_clique = clique[left] != clique[right]
        candidate_pairs.append(
            similarity.prune(
                signatures, band, left[is_cross_clique], right[is_cross_clique]
            )
        )
    left, right = np.hstack(candidate_pairs)
    offsets = np.searchsorted(left, np.arange(len(tiles) + 1))
    candidate_lists = pa.ListArray.from_arrays(offsets, tiles["node"].to_numpy()[right])
    return (
        tiles.select([*TILE_KEYS, "node"])
        .append_column("candidates", candidate_lists)
        .take(np.union1d(left, right))
    )


def verify(tiles: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity and return one row per matched node and tile.

    Each row has the ``root`` of the node's connected component in the tile, the number of source rows it
    matches (``linked_rows``), and its matching candidates (``partners``) with their ``jaccards``.
    """
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    candidate_lists = tiles["candidates"].combine_chunks()
    left = candidate_lists.value_parent_indices().to_numpy()
    candidate_nodes = candidate_lists.flatten().to_numpy()
    right, jaccards = np.zeros_like(left), np.zeros(len(left))
    for start, end in pairwise(
        [*find_group_starts(tiles, TILE_KEYS).tolist(), len(tiles)]
    ):
        pair_slice = slice(*np.searchsorted(left, [start, end]))
        right[pair_slice] = start + np.searchsorted(
            nodes[start:end], candidate_nodes[pair_slice]
        )
        texts = tiles["text"][start:end].to_pylist()
        jaccards[pair_slice] = _compute_pair_jaccards(
            map(similarity.shingles, texts),
            left[pair_slice] - start,
            right[pair_slice] - start,
        )

    is_match = jaccards >= similarity.threshold
    left, right = left[is_match], right[is_match]
    linked_rows = np.bincount(
        np.r_[left, right], copies[np.r_[right, left]], len(tiles)
    ).astype(np.int64)
    offsets = np.searchsorted(left, np.arange(len(tiles) + 1))
    list_columns = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (nodes[right], jaccards[is_match])
    ]
    roots = nodes[label_connected_components(len(tiles), left, right)]
    return pa.table(
        [nodes, roots, linked_rows, *list_columns], schema=LINKS_SCHEMA
    ).filter(linked_rows > 0)


def _compute_pair_jaccards(
    shingle_sets: Iterator[set], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of pairs of sets, given as indices and sorted by ``left``."""
    shingle_ids = {}
    encoded_sets = [
        np.array(
            [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles]
        )
        for shingles in shingle_sets
    ]
    sizes = np.array(list(map(len, encoded_sets)))
    intersection_sizes = np.zeros(len(left), np.int64)
    last_seen_in = np.full(len(shingle_ids), -1)
    for left_index, start, count in zip(
        *np.unique(left, return_index=True, return_counts=True), strict=True
    ):
        right_indices = right[start : start + count]
        last_seen_in[encoded_sets[left_index]] = left_index
        in_both = (
            last_seen_in[
                np.concatenate(
                    [encoded_sets[right_index] for right_index in right_indices]
                )
            ]
            == left_index
        )
        intersection_sizes[start : start + count] = np.add.reduceat(
            in_both, sizes[right_indices].cumsum() - sizes[right_indices]
        )
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def compute_pivot_jaccards(
    texts: pa.Array, pivots: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    """Compute the exact Jaccard similarity of each text to its pivot. Assumes few distinct pivots."""
    get_pivot_shingles = lru_cache(maxsize=8)(similarity.shingles)

    def compute_jaccard(text: pa.Scalar, pivot: pa.Scalar) -> float:
        text_shingles = similarity.shingles(text.as_py())
        pivot_shingles = get_pivot_shingles(pivot.as_py())
        return len(text_shingles & pivot_shingles) / len(text_shingles | pivot_shingles)

    return pa.array(map(compute_jaccard, texts, pivots), pa.float64())
