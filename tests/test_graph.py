"""Tests for the graph algorithms against in-memory graph search and linear algebra references."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from landreel import runtime
from landreel.operators.graph.communities import detect_communities
from landreel.operators.graph.components import connected_components
from landreel.operators.graph.edges import directed
from landreel.operators.graph.walks import personalised_pagerank
from landreel.operators.similarity.families import (
    find_movie_components,
    taste_communities,
)
from landreel.queries import similarity
from landreel.queries.streams_sql import STREAM_SIMILAR_MOVIES
from tests.brute_force import find_connected_components
from tests.helpers import frame, run_sql, collect_sorted_tuples

EDGE_SCHEMA = "source bigint, target bigint, weight double"


def build_adjacency(edges) -> dict[int, dict[int, float]]:
    adjacency = defaultdict(dict)
    for source, target, weight in edges:
        adjacency[source][target] = adjacency[target][source] = weight
    return adjacency


def partition(rows) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in rows:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def exact_personalised_pagerank(edges, start: int) -> dict[int, float]:
    adjacency = build_adjacency(edges)
    (nodes,) = (
        sorted(members)
        for members in find_connected_components(adjacency, adjacency.get)
        if start in members
    )
    weights = np.array([[adjacency[a].get(b, 0) for b in nodes] for a in nodes])
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, 0.15 * (np.array(nodes) == start)),
            strict=True,
        )
    )


def modularity(edges, communities) -> float:
    adjacency = build_adjacency(edges)
    total_weight = 2 * sum(weight for _, _, weight in edges)
    internal_weight = sum(
        2 * weight
        for a, b, weight in edges
        for members in communities
        if {a, b} <= members
    )
    volumes = [
        sum(sum(adjacency[node].values()) for node in members)
        for members in communities
    ]
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes
    )


@pytest.fixture(scope="module")
def good_pairs(data_dir) -> list[tuple]:
    return [
        tuple(row.values())[:3]
        for row in run_sql(data_dir, STREAM_SIMILAR_MOVIES).to_pylist()
    ]


def test_connected_components_of_chain_star_and_random_edges(spark):
    random_edges = np.random.default_rng(1).integers(5000, 5400, (220, 2)).tolist()
    edges = [
        *[(node, node + 1, 1.0) for node in range(700)],
        *[(-1, -leaf, 1.0) for leaf in range(2, 500)],
        *[(a, b, 1.0) for a, b in random_edges if a != b],
    ]
    adjacency = build_adjacency(edges)
    actual = connected_components(frame(spark, EDGE_SCHEMA, edges)).collect()
    assert len(actual) == len(adjacency)
    assert partition(actual) == set(
        map(frozenset, find_connected_components(adjacency, adjacency.get))
    )


def test_pagerank_matches_exact_solution(spark):
    chain = [(node, node + 1, 1 + node % 3) for node in range(70)]
    edges = [*chain, (0, 2, 0.5), (1, 5, 4.0), (200, 201, 1.0)]
    actual = personalised_pagerank(frame(spark, EDGE_SCHEMA, edges), 1)
    assert dict(actual.collect()) == pytest.approx(
        exact_personalised_pagerank(edges, 1), abs=1e-12
    )


def test_pagerank_is_empty_when_start_node_has_no_edges(spark):
    assert personalised_pagerank(frame(spark, EDGE_SCHEMA, [(1, 2, 1.0)]), 3).isEmpty()


def test_walk_rank_matches_exact_pagerank_on_sample_data(spark, data_dir, good_pairs):
    actual = dict(similarity.similarity_walk_rank(spark, data_dir).collect())
    assert actual == pytest.approx(
        exact_personalised_pagerank(good_pairs, 50), abs=1e-11
    )


def test_communities_match_cliques_in_ring_of_cliques(spark):
    cliques = [frozenset(range(first, first + 7)) for first in range(0, 60, 10)]
    edges = [(a, b, 1.0) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(first, (first + 11) % 50, 1.0) for first in range(0, 50, 10)]
    actual = detect_communities(frame(spark, EDGE_SCHEMA, edges)).collect()
    assert partition((row.node, row.community) for row in actual) == set(cliques)
    assert len({row.component for row in actual}) == 2


def test_plan_size_estimates_do_not_compound_across_iterations(spark, capsys):
    edges = [
        (a, b, 1.0)
        for first in (0, 4)
        for a, b in combinations(range(first, first + 4), 2)
    ]
    detect_communities(frame(spark, EDGE_SCHEMA, [*edges, (0, 4, 1.0)])).explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+(?:E\+(\d+))?", capsys.readouterr().out)
    assert exponents and max(int(exponent or 0) for exponent in exponents) < 40


def test_communities_recover_noisy_planted_partition(spark):
    rng = np.random.default_rng(3)
    pairs = combinations(range(300), 2)
    edges = [
        (a, b, 1.0)
        for a, b in pairs
        if rng.random() < (0.3 if a // 50 == b // 50 else 0.03)
    ]
    actual = partition(
        detect_communities(frame(spark, EDGE_SCHEMA, edges))
        .select("node", "community")
        .collect()
    )
    assert actual == partition((node, node // 50) for node in range(300))
    assert modularity(edges, actual) >= 0.48


def test_densely_connected_component_is_not_split(spark):
    prism = [(0, 1), (1, 2), (0, 2), (3, 4), (4, 5), (3, 5), (0, 3), (1, 4), (2, 5)]
    pairs = frame(
        spark,
        "movie_a bigint, movie_b bigint, score double",
        [(*pair, 1.0) for pair in prism],
    )
    assert {row[1:] for row in taste_communities(pairs).collect()} == {(0, 0, 6, 3, 3)}


def test_taste_communities_refine_connected_components(spark, data_dir, good_pairs):
    actual = similarity.movie_taste_communities(spark, data_dir).collect()
    adjacency = build_adjacency(good_pairs)
    components = partition((row.movie_id, row.family_id) for row in actual)
    communities = partition((row.movie_id, row.community_id) for row in actual)
    assert components == set(
        map(frozenset, find_connected_components(adjacency, adjacency.get))
    )
    assert len(communities) > len(components)
    for component in components:
        component_edges = [edge for edge in good_pairs if edge[0] in component]
        assert (
            modularity(
                component_edges,
                [community for community in communities if community <= component],
            )
            >= -1e-12
        )
    for row in actual:
        (community,) = (
            community for community in communities if row.movie_id in community
        )
        internal_degree = len(community.intersection(adjacency[row.movie_id]))
        assert row[2:] == (
            min(community),
            len(community),
            len(adjacency[row.movie_id]),
            internal_degree,
        )


def test_movie_components_read_edges_in_bounded_partitions(spark, monkeypatch):
    partition_sizes = []

    def record_partition_sizes(edges):
        partition_sizes.extend(
            size for _, size in edges.groupBy(spark_partition_id()).count().collect()
        )
        return directed(edges)

    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(
        "landreel.operators.graph.components.directed", record_partition_sizes
    )
    star_edges = spark.range(0, 20_000, 1, 40).selectExpr(
        "id % 4 AS movie_a", "id + 4 AS movie_b", "1D AS score"
    )
    components = (
        find_movie_components(star_edges).groupBy("family_id", "family_size").count()
    )
    assert collect_sorted_tuples(components) == [
        (centre, 5001, 5001) for centre in range(4)
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 1000
