"""Test that approximate queries match the exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from landreel.operators.modelling.curves import approximate_auc_by_group
from landreel.operators.similarity import sampled_pairs
from landreel.operators.similarity.diagnostics import estimate_audience_sizes
from landreel.operators.similarity.neighbours import (
    score_all_pairs,
    estimate_similar_pairs,
)
from landreel.queries import (
    forecasts,
    forecasts_sql,
    profiling,
    similarity,
    similarity_sql,
)
from tests.brute_force import auc
from tests.helpers import assert_tables_equal, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_similar_pairs_are_within_tolerance(spark, tables):
    join_keys = ["movie_a", "movie_b"]
    exact = (
        run_sql(tables, similarity_sql.MOVIE_PAIR_SIMILARITIES)
        .to_pandas()
        .set_index(join_keys)
    )
    joined = (
        similarity.similar_movies_approx(spark, tables)
        .toPandas()
        .set_index(join_keys)
        .join(exact)
    )
    assert (
        exact.query("score > 0.98 and strength > 100").index.isin(joined.index).mean()
        >= 0.95
    )
    assert joined["strength"].notna().all()
    assert (joined["strength_estimate"] / joined["strength"]).between(
        0.75, 1.25
    ).mean() >= 0.98
    assert ((joined["score"] - joined["score_estimate"]).abs() <= 0.01).mean() >= 0.9


def test_sampling_heavy_raters_reduces_co_ratings_and_stays_within_tolerance(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    rating_matrix = np.where(
        np.arange(600) < 30,
        rng.choice([4.0, 4.5], (260, 600)),
        rng.integers(1, 6, (260, 600)),
    )
    user_ids, movie_ids = np.nonzero(
        rng.random(rating_matrix.shape) < np.linspace(0.7, 0.3, 600)
    )
    ratings_pdf = pd.DataFrame(
        {
            "user_id": user_ids,
            "movie_id": movie_ids,
            "rating": rating_matrix[user_ids, movie_ids],
        }
    )
    ratings_df = spark.createDataFrame(pa.table(ratings_pdf))
    join_keys = ["movie_a", "movie_b"]
    exact = score_all_pairs(ratings_df).toArrow().to_pandas().set_index(join_keys)
    captured_dfs = []
    original_terms = sampled_pairs.co_rating_terms
    monkeypatch.setattr(
        sampled_pairs,
        "co_rating_terms",
        lambda *args: captured_dfs.append(original_terms(*args)) or captured_dfs[-1],
    )

    estimates_df = estimate_similar_pairs(ratings_df)

    assert sum(df.count() for df in captured_dfs) < exact["strength"].sum() / 3.5
    joined = estimates_df.toPandas().set_index(join_keys).join(exact)
    assert (
        exact.query("score > 0.98 and strength > 100").index.isin(joined.index).mean()
        >= 0.95
    )
    assert (joined["strength_estimate"] / joined["strength"]).between(
        0.75, 1.25
    ).mean() >= 0.9
    assert ((joined["score"] - joined["score_estimate"]).abs() <= 0.01).mean() >= 0.9
    assert_tables_equal(estimate_similar_pairs(ratings_df.repartition(3)), estimates_df)


def test_approx_audience_sizes_are_within_tolerance(spark, tables):
    exact = (
        run_sql(tables, similarity_sql.MOVIE_RATING_STATS)
        .to_pandas()
        .sort_values("movie_id")
    )
    approx = (
        similarity.movie_audience_approx(spark, tables)
        .toPandas()
        .sort_values("movie_id")
    )
    np.testing.assert_array_equal(
        approx[["movie_id", "n_ratings"]], exact[["movie_id", "n_ratings"]]
    )
    np.testing.assert_allclose(approx["users_estimate"], exact["n_users"], rtol=0.05)


def test_large_audience_estimate_is_invariant_to_duplicates_and_partitioning(spark):
    ratings_df = spark.range(300_000).selectExpr("id AS user_id", "1L AS movie_id")
    baseline_estimate = (
        estimate_audience_sizes(ratings_df.coalesce(1)).first().users_estimate
    )
    assert baseline_estimate == pytest.approx(300_000, rel=0.05)
    assert (
        estimate_audience_sizes(ratings_df.union(ratings_df).repartition(7))
        .first()
        .users_estimate
        == baseline_estimate
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    cells = pd.read_parquet(f"{tables}/land_cells.parquet")
    quantile_rows = profiling.land_quantiles_approx(spark, tables).collect()
    assert len(quantile_rows) == 2 * 3 * 7
    for change, measure, percent, n_values, estimate in quantile_rows:
        values = cells[measure][
            (cells["change"] == change) & np.isfinite(cells[measure])
        ]
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        target_rank = percent / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert n_values == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_approx_auc_is_within_tolerance(spark, tables):
    exact = (
        run_sql(tables, forecasts_sql.FORECAST_AUC)
        .to_pandas()
        .sort_values(["model", "split"])
    )
    approx = (
        forecasts.forecast_auc_approx(spark, tables)
        .toPandas()
        .sort_values(["model", "split"])
    )
    np.testing.assert_array_equal(
        approx["n_rows"], exact["n_changed"] + exact["n_unchanged"]
    )
    np.testing.assert_allclose(approx["auc_estimate"], exact["auc"], atol=0.002)


def test_approx_auc_is_within_tolerance_for_near_zero_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.random(200_000) < 0.05
    scores = np.where(
        rng.random(labels.size) < 0.3, 0.0, 10.0 ** (rng.normal(-40 + 2 * labels, 2))
    )
    scored_df = spark.createDataFrame(
        pd.DataFrame({"model": "m", "label": labels.astype(int), "score": scores})
    )
    estimate = approximate_auc_by_group(scored_df, ["model"]).first().auc_estimate
    assert estimate == pytest.approx(auc(labels, scores), abs=0.002)
