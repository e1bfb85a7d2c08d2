"""Test top-k search against a brute-force reference that scores every pair."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from landreel.llm.top_k import TilingConfig, top_k_search
from tests.helpers import frame, collect_sorted_tuples

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, corpus, k):
    hits = []
    for query_id, query in queries:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    "tiling",
    [
        TilingConfig(),
        TilingConfig(block_values=150, tile_queries=3, tile_rows=5, merge_fan_in=3),
    ],
)
def test_handles_ties_duplicates_and_mismatched_dimensions(spark, tiling):
    vectors = np.random.default_rng(1).integers(-2, 3, (300, 4))
    vectors[::3] = 2
    corpus = [
        *enumerate(vectors.tolist(), -40),
        (400, []),
        (410, [9]),
        (420, [1, 1, 1, 1, 50]),
    ]
    corpus += [(-99, [2, 2, 1, 3])] * 12
    queries = [row for row in corpus if row[0] % 10 == 0]
    result_df = top_k_search(
        frame(spark, INTEGER_VECTOR_SCHEMA, queries * 2),
        frame(spark, INTEGER_VECTOR_SCHEMA, corpus),
        7,
        tiling=tiling,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(queries, corpus, 7)


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    corpus_df = frame(
        spark,
        INTEGER_VECTOR_SCHEMA,
        [(1, [2**30, 1]), (2, [2**30, 1]), (3, [2**30, 2]), (4, [-(2**62), 0])],
    )
    result_df = top_k_search(corpus_df.filter("vec_id = 1"), corpus_df)
    assert collect_sorted_tuples(result_df, "vec_id", "score") == [
        (2, 2**60 + 1),
        (3, 2**60 + 2),
        (4, 1 - 2**63),
    ]


def test_ignores_invalid_rows_and_extra_columns(spark):
    rows = [
        (1, [0.5]),
        (2, [-1.5]),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
        (6, [math.inf]),
        (None, [1.0]),
    ]
    corpus_df = frame(spark, DOUBLE_VECTOR_SCHEMA, rows).withColumns(
        {name: lit("x") for name in ("id", "score", "shard")}
    )
    assert collect_sorted_tuples(top_k_search(corpus_df, corpus_df)) == [
        (1, 1, 2, -0.75),
        (2, 1, 1, -0.75),
    ]
    assert collect_sorted_tuples(
        top_k_search(corpus_df, corpus_df, 1, exclude_own=False)
    ) == [(1, 1, 1, 0.25), (2, 1, 2, 2.25)]


def test_empty_queries_or_corpus_returns_no_rows(spark):
    non_empty_df = frame(spark, INTEGER_VECTOR_SCHEMA, [(1, [1])])
    empty_df = frame(spark, INTEGER_VECTOR_SCHEMA, [])
    assert (
        top_k_search(non_empty_df, empty_df).isEmpty()
        and top_k_search(empty_df, non_empty_df).isEmpty()
    )
