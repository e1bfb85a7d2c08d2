"""Tests for candidate pruning in the exact nearest-neighbour search."""

import numpy as np

from landreel.operators.ranking import top_per_group
from landreel.operators.similarity import nearest
from tests.helpers import frame, collect_sorted_tuples


def test_exact_search_prunes_candidates_from_other_cells(spark, monkeypatch):
    candidate_dfs = []

    def record_candidates(candidates_df, *args):
        candidate_dfs.append(candidates_df)
        return top_per_group(candidates_df, *args)

    monkeypatch.setattr(nearest, "top_per_group", record_candidates)
    # Integer-valued vectors produce many ties, including across cell boundaries.
    vectors = np.random.default_rng(3).choice([-2.0, -1.0, 1.0, 2.0], (900, 6))
    k = 5
    vectors_df = frame(
        spark, "id bigint, vector array<double>", list(enumerate(vectors.tolist()))
    )

    actual = nearest.nearest_neighbours(vectors_df, k, cell_vectors=40)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity = (unit_vectors @ unit_vectors.T).round(9) - 9 * np.eye(
        len(unit_vectors)
    )
    top_k = (-similarity).argsort(axis=1, kind="stable")[:, :k]
    expected = [
        (vector_id, position + 1, neighbour_id)
        for (vector_id, position), neighbour_id in np.ndenumerate(top_k)
    ]
    assert collect_sorted_tuples(actual, "id", "rank", "neighbour_id") == expected
    assert candidate_dfs[-1].count() < 3 * k * len(vectors)
