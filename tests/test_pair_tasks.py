"""Tests for how co-ratings are partitioned and shuffled in the pairing step and the operators built on it."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from landreel import runtime
from landreel.operators.similarity import diagnostics, neighbours, pairs
from tests.helpers import assert_tables_equal, frame, collect_sorted_tuples
from tests.test_factor_blocks import measure_shuffle_bytes
from tests.test_similarity import RATING_SCHEMA, brute_force_sums, make_skewed_ratings


@pytest.mark.parametrize(("hits", "block_items"), [(0, 256), (7, 4)])
def test_each_pair_is_summed_once_regardless_of_hot_items(
    spark, monkeypatch, hits, block_items
):
    monkeypatch.setattr(pairs, "HITS", hits)
    ratings = [
        (user, movie * 37 % 61 - 30, rating)
        for user, movie, rating in make_skewed_ratings(1)
    ]
    cells = pairs.stage_rating_cells(
        frame(spark, RATING_SCHEMA, ratings), extremes=True
    )
    sums = pairs.pair_sums(cells, block_items)
    assert collect_sorted_tuples(sums, *pairs.PAIR, *pairs.SUMS) == brute_force_sums(
        ratings
    )
    joined = cells.join(pairs.with_other_prefix(cells, "group_id"), "group_id").where(
        "item_id < other_item_id"
    )
    assert_tables_equal(sums, pairs.sum_pair_terms(pairs.co_rating_terms(joined)))


def make_random_ratings(
    spark, n_ratings: int, ratings_per_user: int, n_movies: int
) -> DataFrame:
    return spark.range(n_ratings).selectExpr(
        f"id div {ratings_per_user} AS user_id",
        f"pmod(xxhash64(id), {n_movies}) AS movie_id",
        "1 + pmod(hash(id), 9) / 2 AS rating",
    )


def test_shuffle_bytes_per_co_rating_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10_000)
    sums = pairs.pair_sums(
        pairs.stage_rating_cells(make_random_ratings(spark, 20_000, 100, 10**9))
    )
    assert (
        measure_shuffle_bytes(spark, sums.write.format("noop").mode("append").save)
        < 5 * 200 * 4950
    )


def test_stripes_are_built_in_bounded_partitions(spark, monkeypatch):
    build_stripes, stripe_dfs = pairs._stripes, []
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 4000)
    monkeypatch.setattr(
        pairs,
        "_stripes",
        lambda *args: stripe_dfs.append(build_stripes(*args)) or stripe_dfs[-1],
    )
    pairs.pair_sums(
        pairs.stage_rating_cells(make_random_ratings(spark, 50_000, 40, 10**9))
    )
    partition_sizes = (
        stripe_dfs[0]
        .groupBy(spark_partition_id())
        .agg(F.sum(F.size("other_item_id")))
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 1250 * 780
        and max(size for _, size in partition_sizes) < 64_000
    )


@pytest.mark.parametrize("last_movie", [2**31 - 1, 2**31])
def test_ids_and_ratings_that_cannot_be_downcast_are_preserved(
    spark, monkeypatch, last_movie
):
    monkeypatch.setattr(pairs, "HITS", 1)
    movies = [-(2**31), -1, 0, 7, last_movie]
    scores = [0.3, -64.0, 63.5, 64.0, -64.5, 1e3, 0.0, 2.5]
    rows = [
        (user, movie, scores[(user + i) % 8])
        for user in range(8)
        for i, movie in enumerate(movies)
    ]
    cells = pairs.stage_rating_cells(
        frame(spark, RATING_SCHEMA, rows + rows[::7]), extremes=True
    )
    joined = cells.join(pairs.with_other_prefix(cells, "group_id"), "group_id").where(
        "item_id < other_item_id"
    )
    assert_tables_equal(
        pairs.pair_sums(cells), pairs.sum_pair_terms(pairs.co_rating_terms(joined))
    )


def test_sweep_shuffles_one_row_per_movie_regardless_of_threshold_count(
    spark, monkeypatch
):
    monkeypatch.setattr(pairs, "HITS", 0)
    ratings = make_random_ratings(spark, 12_000, 40, 400)
    scores = [0.7, 0.8, 0.85, 0.9, 0.95, 0.99]
    strengths = range(6)
    sweep = diagnostics.sweep_thresholds(ratings, scores, strengths)
    expected = []
    all_pairs = (
        neighbours.score_all_pairs(ratings)
        .select("movie_a", "movie_b", "score", "strength")
        .toPandas()
    )
    for score in scores:
        for strength in strengths:
            filtered_pairs = all_pairs[
                (all_pairs["score"] > score) & (all_pairs["strength"] > strength)
            ]
            n_movies = len({*filtered_pairs["movie_a"], *filtered_pairs["movie_b"]})
            expected.append(
                (score, strength, len(filtered_pairs), n_movies, n_movies / 400)
            )
    assert collect_sorted_tuples(sweep) == expected

    sums = runtime.staged(pairs.pair_sums(pairs.stage_rating_cells(ratings))).coalesce(
        1
    )
    monkeypatch.setattr(diagnostics, "pair_sums", lambda _: sums)
    assert (
        measure_shuffle_bytes(
            spark,
            diagnostics.sweep_thresholds(ratings.limit(1), scores, strengths).collect,
        )
        < 400 * 40
    )
