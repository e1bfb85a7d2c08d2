"""Test ALS latent factors fitted in user blocks: correctness on each code path and shuffle volume."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import array, lit, xxhash64

from landreel.operators import joins
from landreel.operators.similarity import factors
from tests.helpers import frame, collect_sorted_tuples

N_RATINGS = 60_000


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def make_many_user_ratings(spark: SparkSession):
    return spark.range(N_RATINGS).selectExpr(
        "id div 4 AS user_id",
        "pmod(hash(id), 97L) AS movie_id",
        "1D + pmod(hash(id, 1), 5) AS rating",
    )


def fit_reference_factors(
    ratings: pd.DataFrame, initial_movie_factors: dict, iterations: int
) -> list[dict]:
    ratings = ratings.assign(residual=ratings["rating"] - ratings["rating"].mean())
    for key in ("movie_id", "user_id"):
        grouped = ratings.groupby(key)["residual"]
        ratings["residual"] -= grouped.transform("sum") / (
            grouped.transform("size") + factors.OFFSET_DAMPING
        )
    factors_by_key = {"user_id": {}, "movie_id": initial_movie_factors}
    for key, fixed_key in [
        ("user_id", "movie_id"),
        ("movie_id", "user_id"),
    ] * iterations:
        for entity_id, group in ratings.groupby(key):
            x = np.array(
                [factors_by_key[fixed_key][fixed_id] for fixed_id in group[fixed_key]]
            )
            factors_by_key[key][entity_id] = np.linalg.solve(
                x.T @ x + 0.15 * len(x) * np.eye(6), x.T @ group["residual"]
            )
    return list(factors_by_key.values())


@pytest.mark.parametrize(
    ("id_type", "broadcast_bytes", "long_history"),
    [("int", 1 << 20, 999), ("string", 0, 20)],
)
def test_blocked_fit_matches_reference_factors(
    spark, monkeypatch, id_type, broadcast_bytes, long_history
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(factors, "LONG_HISTORY", long_history)
    user_movie_pairs = {
        (user, movie)
        for user in range(200)
        for movie in (0, 1 + user % 7, 9 + user % 61)
    }
    user_movie_pairs |= {(0, movie) for movie in range(80)}
    cast_id = str if id_type == "string" else int
    rows = [
        (cast_id(user), cast_id(movie), 1.0 + user * (movie + 2) % 5)
        for user, movie in user_movie_pairs
    ]
    ratings_df = frame(
        spark, f"user_id {id_type}, movie_id {id_type}, rating double", rows
    )
    initial_factors = array(
        *[xxhash64(lit(100), lit(i), "movie_id") / 2.0**63 for i in range(6)]
    )
    expected = fit_reference_factors(
        ratings_df.toPandas(),
        dict(ratings_df.select("movie_id", initial_factors).collect()),
        2,
    )

    model = factors.fit_factors(ratings_df, iterations=2)

    for factors_df, expected_factors in zip(
        (model.users, model.movies), expected, strict=True
    ):
        ids, _, actual_factors = zip(*collect_sorted_tuples(factors_df), strict=True)
        assert list(ids) == sorted(expected_factors)
        np.testing.assert_allclose(
            actual_factors,
            [expected_factors[entity_id] for entity_id in ids],
            atol=1e-10,
        )


def test_iteration_does_not_shuffle_ratings_or_users(spark):
    one_iteration_bytes = measure_shuffle_bytes(
        spark, lambda: factors.fit_factors(make_many_user_ratings(spark), iterations=1)
    )
    two_iteration_bytes = measure_shuffle_bytes(
        spark, lambda: factors.fit_factors(make_many_user_ratings(spark), iterations=2)
    )
    assert (
        0
        < two_iteration_bytes - one_iteration_bytes
        < 97 * spark.sparkContext.defaultParallelism * 400
    )


def test_ratings_are_not_joined_on_user_id(spark, monkeypatch):
    original_join = joins.salted_join
    recorded_join_keys = []

    def spy_join(facts_df, lookup_df, keys, *args):
        recorded_join_keys.extend(keys)
        return original_join(facts_df, lookup_df, keys, *args)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "salted_join", spy_join)
    assert (
        factors.fit_factors(make_many_user_ratings(spark), iterations=1).users.count()
        == N_RATINGS // 4
    )
    assert recorded_join_keys == ["movie_id"]
