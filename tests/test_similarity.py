"""Tests for pair generation, skew handling, similarity scores and latent factors."""

import math
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from landreel.operators.similarity import factors, nearest
from landreel.operators.similarity.neighbours import (
    Thresholds,
    score_all_pairs,
    pearson_neighbours,
)
from landreel.operators.similarity.pairs import (
    PAIR,
    SUMS,
    join_within_groups,
    find_large_groups,
    pair_sums,
    stage_rating_cells,
    target_pair_sums,
)
from landreel.plans.loading import MalformedInputError
from landreel.queries import similarity
from landreel.storage.table import Table
from tests.brute_force import is_held_out
from tests.helpers import (
    assert_tables_equal,
    frame,
    spark_settings,
    collect_sorted_tuples,
)

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def brute_force_sums(ratings: list[tuple]) -> list[tuple]:
    by_user = defaultdict(list)
    sums = defaultdict(int)
    for user, movie, rating in ratings:
        by_user[user].append((movie, rating))
    for user_ratings in by_user.values():
        for (a, x), (b, y) in combinations(sorted(user_ratings), 2):
            if a != b:
                sums[a, b] += np.array([1, x, y, x * x, y * y, x * y])
    return sorted((*pair, *totals) for pair, totals in sums.items())


def make_skewed_ratings(
    seed: int, n_users: int = 150, n_movies: int = 60
) -> list[tuple]:
    """Generate ratings with heavily skewed user activity and some duplicate (user, movie) pairs."""
    rng = np.random.default_rng(seed)
    popularity = 1 / np.arange(1, n_movies + 1)
    ratings = []
    for user in range(n_users):
        count = min(int(3 * rng.pareto(0.9)) + 1, n_movies)
        for movie in rng.choice(
            n_movies, count, replace=False, p=popularity / popularity.sum()
        ).tolist():
            repeats = rng.choice([1, 2, 3], p=[0.97, 0.02, 0.01])
            ratings += [(user, movie, rng.integers(2, 11) / 2) for _ in range(repeats)]
    return ratings


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([(1, 1, 3), (1, 2, 4), (2, 1, 4), (2, 2, 3)], [(0.96, 2)]),
        ([(1, 1, 3), (1, 2, 4), (2, 1, 4), (2, 2, 3), (3, 1, 5)], [(0.96, 2)]),
        ([(1, 1, 1), (1, 2, 5)], [(1, 1)]),
        ([(1, 1, 0), (1, 2, 5)], [(0, 1)]),
        ([(1, 1, 3), (1, 1, 4), (1, 2, 5)], [(0.7 * math.sqrt(2), 2)]),
        ([(1, 1, 3), (2, 2, 4)], []),
    ],
    ids=[
        "basic",
        "co-raters only",
        "one co-rater",
        "zero norm",
        "repeated rating",
        "no overlap",
    ],
)
def test_cosine_scores_match_hand_computed_values(spark, ratings, expected):
    actual = collect_sorted_tuples(
        score_all_pairs(frame(spark, RATING_SCHEMA, ratings)), "score", "strength"
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_thresholds_are_strict_and_reject_nan(spark):
    rows = [(0.97, 99), (0.99, 50), (math.nan, 99), (0.98, 51)]
    pairs_df = frame(spark, "score double, strength bigint", rows)
    assert collect_sorted_tuples(pairs_df.where(Thresholds().passed())) == [(0.98, 51)]


@pytest.mark.parametrize("block_items", [4, 256])
def test_blocked_join_generates_each_pair_once(spark, block_items):
    ratings = make_skewed_ratings(1)
    sums_df = pair_sums(
        stage_rating_cells(frame(spark, RATING_SCHEMA, ratings)), block_items
    )
    assert collect_sorted_tuples(sums_df, *PAIR, *SUMS) == brute_force_sums(ratings)


def test_skewed_user_is_balanced_across_partitions(spark):
    cells_df = stage_rating_cells(
        spark.range(600).selectExpr("1L AS user_id", "id AS movie_id", "3D AS rating")
    )
    joined_df = join_within_groups(
        find_large_groups(cells_df, 20).onto(cells_df, "group_id", "left"), 20
    )
    partition_sizes = [
        n
        for _, n in collect_sorted_tuples(
            joined_df.selectExpr("spark_partition_id() AS t").groupBy("t").count()
        )
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) < 2 * np.mean(
        partition_sizes
    )


def test_target_pair_sums_match_brute_force(spark):
    ratings = make_skewed_ratings(6)
    sums_df = target_pair_sums(frame(spark, RATING_SCHEMA, ratings), 7)
    assert collect_sorted_tuples(sums_df, *PAIR, *SUMS) == [
        row for row in brute_force_sums(ratings) if 7 in row[:2]
    ]


def test_correlation_is_shift_invariant_and_skips_zero_variance_movies(spark):
    ratings_df = frame(
        spark,
        RATING_SCHEMA,
        [*make_skewed_ratings(7), *[(user, 99, 3.1) for user in range(150)]],
    )
    shifted_df = ratings_df.selectExpr(
        "user_id", "movie_id", "rating + if(movie_id = 0, 1e9, 0) AS rating"
    )
    baseline_df = pearson_neighbours(ratings_df, min_strength=10)
    assert (
        baseline_df.where("movie_id = 0").count()
        and baseline_df.where("movie_id = 99").isEmpty()
    )
    assert_tables_equal(pearson_neighbours(shifted_df, min_strength=10), baseline_df)


def test_correlation_ignores_outliers_from_non_co_raters(spark):
    co_ratings = [
        (user, movie, 1 + user % 4 + (movie == 2 and user % 3 == 0))
        for user in range(80)
        for movie in (1, 2)
    ]
    outliers = [(user, 1, 1e9) for user in range(1000, 1070)]
    baseline_df, with_outliers_df = (
        pearson_neighbours(frame(spark, RATING_SCHEMA, rows))
        for rows in (co_ratings, co_ratings + outliers)
    )
    assert baseline_df.count() == 2
    assert_tables_equal(with_outliers_df, baseline_df)


def test_factors_are_independent_of_shuffle_partition_count(spark):
    cells = [
        (user, movie)
        for user in range(900)
        for movie in (0, 1 + user % 7, 9 + user % 11)
    ]
    rows = [(user, movie, 1 + user * (movie + 2) % 5) for user, movie in cells]
    fits = []
    for n_partitions in (1, 13):
        settings = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.adaptive.enabled": "false",
        }
        with spark_settings(spark, settings):
            fits.append(
                collect_sorted_tuples(
                    factors.fit_factors(
                        frame(spark, RATING_SCHEMA, rows), iterations=3
                    ).movies
                )
            )
    np.testing.assert_allclose(*([row[2] for row in fit] for fit in fits), atol=1e-9)


def test_factors_recover_synthetic_clusters_with_64_bit_ids_and_a_hot_key(spark):
    first_id = 2**40
    rng = np.random.default_rng(10)
    ratings = [
        (first_id + user, first_id + movie, 5.0 if user % 3 == movie % 3 else 1.5)
        for user in range(1500)
        for movie in {0, *rng.choice(60, 6, replace=False).tolist()}
    ]
    neighbours_pdf = (
        factors.fit_factors(frame(spark, RATING_SCHEMA, ratings))
        .similar_movies(10)
        .toPandas()
    )
    assert len(neighbours_pdf) == 600
    assert (neighbours_pdf["movie_id"] % 3 == neighbours_pdf["neighbour_id"] % 3).all()


def test_every_rated_movie_gets_ten_factor_neighbours(spark, data_dir):
    neighbours_pdf = similarity.factor_similar_movies(spark, data_dir).toPandas()
    ratings_pdf = pd.read_parquet(f"{data_dir}/ratings.parquet").dropna(
        subset=["user_id", "movie_id", "rating"]
    )
    n_neighbours = neighbours_pdf.groupby("movie_id")["neighbour_id"].nunique()
    assert n_neighbours.to_dict() == dict.fromkeys(ratings_pdf["movie_id"], 10)


@pytest.mark.parametrize("cell_vectors", [8, 100, 5000])
def test_nearest_neighbours_are_exact(spark, monkeypatch, cell_vectors):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 150)
    vectors = np.random.default_rng(11).normal(size=(900, 4))
    vectors[::3] = vectors[0]
    vectors_df = frame(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T).round(9) - 3 * np.eye(
        len(unit_vectors)
    )
    expected = np.argsort(-similarities, axis=1, kind="stable")[:, :5]
    actual = collect_sorted_tuples(
        nearest.nearest_neighbours(vectors_df, 5, cell_vectors)
    )
    assert [row[2] for row in actual] == expected.ravel().tolist()
