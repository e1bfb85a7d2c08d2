"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from landreel.llm.jaccard import BlockConfig, JaccardJoin
from landreel.llm.minhash import SIGNATURE_DTYPE, SimilarityConfig
from landreel.operators import joins
from tests.brute_force import find_connected_components
from tests.helpers import frame, spark_settings, collect_sorted_tuples
from tests.llm.corpus import make_documents_df, generate_text


def jaccard(left: str | None, right: str | None) -> float:
    word_lists = [(text or "").lower().split() for text in (left, right)]
    a, b = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    )
    return len(a & b) / len(a | b)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    base_words = generate_text(1, 120).split()
    numbers = list(map(str, range(400)))
    near_duplicates = [
        " ".join(word if rng.random() > 0.012 else f"x{variant}" for word in base_words)
        for variant in range(70)
    ]
    sliding_windows = [
        " ".join(numbers[start : start + 100]) for start in range(0, 160, 8)
    ]
    at_threshold = [" ".join(numbers[300:end]) for end in (324, 320, 319)]
    boilerplate = [
        f"{generate_text(2, 30)} {generate_text(seed, 12, 'south')}"
        for seed in range(30)
    ]
    short_texts = [None, "", " \n", "one two", "ONE\ttwo", "one two three"]
    numbered_pages = [" ".join([*base_words, f"page{number}"]) for number in range(40)]
    return [
        *near_duplicates,
        *numbered_pages,
        *sliding_windows,
        *at_threshold,
        *boilerplate,
        *short_texts,
        *[near_duplicates[3]] * 60,
    ]


@pytest.mark.parametrize("cramped", [False, True])
def test_pairs_and_clusters_match_brute_force(spark, texts, cramped, monkeypatch):
    scores = {
        (a, b): jaccard(texts[a], texts[b])
        for a, b in combinations(range(len(texts)), 2)
    }
    edges = {pair: score for pair, score in scores.items() if score >= 0.8}
    neighbours = {
        doc_id: [a + b - doc_id for a, b in edges if doc_id in (a, b)]
        for doc_id in range(len(texts))
    }
    components = find_connected_components(neighbours, neighbours.get)
    canonical_ids = [[t or "" for t in texts].index(text or "") for text in texts]
    assert 0.8 in edges.values()

    if cramped:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    with spark_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"} if cramped else {}
    ):
        join = JaccardJoin(
            make_documents_df(spark, texts),
            blocks=BlockConfig(8, 4000) if cramped else BlockConfig(),
        )
        clusters = collect_sorted_tuples(join.classes().drop("text"))

    assert clusters == sorted(
        (doc_id, min(component), len(neighbours[doc_id]), len(component))
        for component in components
        for doc_id in component
    )
    assert collect_sorted_tuples(join.pairs()) == [
        (a, b, score)
        for (a, b), score in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert collect_sorted_tuples(join.copies(), "doc_id", "copy_of") == list(
        enumerate(canonical_ids)
    )
    assert collect_sorted_tuples(join.deduplicated()) == sorted(
        (min(component), texts[min(component)]) for component in components
    )


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    page = generate_text(1, 100)
    tiled_row_counts = []
    original_in_tiles = JaccardJoin._in_tiles

    def spy_in_tiles(join, df, *args):
        tiled_row_counts.append(df.count())
        return original_in_tiles(join, df, *args)

    monkeypatch.setattr(JaccardJoin, "_in_tiles", spy_in_tiles)
    texts = [f"{page} serial{number}" for number in range(5000)]
    clusters_df = (
        JaccardJoin(make_documents_df(spark, texts)).classes().drop("doc_id", "text")
    )
    assert collect_sorted_tuples(clusters_df.distinct()) == [
        (0, 4999, 5000)
    ] and tiled_row_counts == [0, 0]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (None, a + " x"),
        (None, b),
        (None, b),
        (7, c),
        (7, c + " x"),
        (7, d),
    ]
    deduplicated_rows = (
        JaccardJoin(frame(spark, "doc_id bigint, text string", rows))
        .deduplicated()
        .collect()
    )
    assert len(deduplicated_rows) == 4
    assert {
        (doc_id, text.removesuffix(" x")) for doc_id, text in deduplicated_rows
    } == {(5, a), (None, b), (7, c), (7, d)}


def test_min_matches_is_smallest_count_with_posterior_reaching_tolerance():
    config = SimilarityConfig(tolerance=1e-4)
    grid = (np.arange(100_000) + 0.5) / 100_000

    def posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (60 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    assert (
        posterior(config.fewest_matches(60) - 1)
        < 1e-4
        <= posterior(config.fewest_matches(60))
    )


@pytest.mark.parametrize(("shift", "survivors"), [(10, 300), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shift, survivors):
    config = SimilarityConfig()
    left_indices = np.arange(0, 600, 2)
    texts = [
        " ".join(f"{pair}-{i}" for i in range(start, start + 94))
        for pair in range(300)
        for start in (0, shift)
    ]
    signatures = np.stack(
        [
            np.frombuffer(signature, SIGNATURE_DTYPE)
            for signature in config.signatures(texts)
        ]
    )
    estimates = (signatures[left_indices] == signatures[left_indices + 1]).mean(axis=1)
    true_jaccard = jaccard(*texts[:2])
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimates.var() == pytest.approx(
        true_jaccard * (1 - true_jaccard) / signatures.shape[1], rel=0.3
    )
    assert (
        len(config.prune(signatures, np.zeros(600), left_indices, left_indices + 1)[0])
        == survivors
    )
