"""Movie and user similarity scores, and the top-k neighbours for each metric.

All functions expect valid ratings: rows with ``user_id``, ``movie_id`` and a finite ``rating``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnan

from landreel.operators.grouping import aggregate_by_key
from landreel.operators.joins import Lookup, lookup_join
from landreel.operators.ranking import top_per_group
from landreel.operators.similarity.pairs import (
    cosine_similarity,
    pair_sums,
    stage_rating_cells,
    target_pair_sums,
)
from landreel.operators.similarity.sampled_pairs import estimated_pair_sums
from landreel.operators.similarity.strong_pairs import strong_pair_sums
from landreel.runtime import materialize_with_count, staged, task_count

DEFAULT_TARGET = 50
NEIGHBOURS = 10
MIN_SCORE = 0.97
MIN_STRENGTH = 50

# Allow for sampling error: a pair estimated this far below the score threshold may still qualify.
_SCORE_SLACK = 0.01


@dataclass(frozen=True)
class Thresholds:
    """Exclusive lower bounds for similar pairs. Strength is required because a single co-rater always scores 1."""

    min_score: float = MIN_SCORE
    min_strength: int = MIN_STRENGTH

    def passed(self) -> Column:
        """Return whether a pair exceeds both thresholds. Excludes NaN from overflow, which Spark orders highest."""
        score = col("score")
        return (
            (score > self.min_score)
            & ~isnan(score)
            & (col("strength") > self.min_strength)
        )


def score_movie_pairs(sums: DataFrame) -> DataFrame:
    """Rename the item columns of pair sums to ``movie_a`` and ``movie_b``, and add the cosine ``score``."""
    renames = {"item_a": "movie_a", "item_b": "movie_b"}
    return sums.withColumnsRenamed(renames).withColumn("score", cosine_similarity())


def score_all_pairs(ratings: DataFrame) -> DataFrame:
    """Return the sums, score and strength of every co-rated movie pair."""
    return score_movie_pairs(pair_sums(stage_rating_cells(ratings))).select(
        "movie_a", "movie_b", "sum_xx", "sum_yy", "sum_xy", "score", "strength"
    )


def score_and_sort_pairs(ratings: DataFrame) -> DataFrame:
    """Return the score and strength of every co-rated movie pair, globally sorted by movie ids.

    The pairs are materialized so that range partitioning can sample them and produce partitions of bounded size.
    One movie's pairs may therefore span several partitions.
    """
    pairs, n_pairs = materialize_with_count(
        score_all_pairs(ratings).select("movie_a", "movie_b", "score", "strength")
    )
    partitioned = pairs.repartitionByRange(
        task_count(ratings.sparkSession, n_pairs), "movie_a", "movie_b"
    )
    return partitioned.sortWithinPartitions("movie_a", "movie_b")


def filter_by_thresholds(sums: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return ``movie_a``, ``movie_b``, ``score`` and ``strength`` for the pairs that exceed both thresholds."""
    scored = score_movie_pairs(sums).filter(thresholds.passed())
    return scored.select("movie_a", "movie_b", "score", "strength")


def find_similar_pairs(
    ratings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the movie pairs that exceed both thresholds."""
    return filter_by_thresholds(
        strong_pair_sums(stage_rating_cells(ratings), thresholds.min_strength),
        thresholds,
    )


def estimate_similar_pairs(
    ratings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Estimate the pairs that exceed both thresholds by sampling the co-ratings of heavy raters."""
    is_candidate = cosine_similarity() > thresholds.min_score - _SCORE_SLACK
    sums = estimated_pair_sums(
        stage_rating_cells(ratings), thresholds.min_strength, is_candidate
    )
    return filter_by_thresholds(sums, thresholds).selectExpr(
        "movie_a",
        "movie_b",
        "score AS score_estimate",
        "double(strength) AS strength_estimate",
    )


def symmetrize_pairs(pairs: DataFrame, first: str, second: str, name: str) -> DataFrame:
    """Emit each pair in both directions, with one id in column ``name`` and the other in ``neighbour_id``."""
    value_columns = [
        column for column in pairs.columns if column not in (first, second)
    ]
    return pairs.selectExpr(
        f"stack(2, {first}, {second}, {second}, {first}) AS ({name}, neighbour_id)",
        *value_columns,
    )


def _top_k_neighbours(
    pairs: DataFrame, name: str, k: int, similarity: Column | None = None
) -> DataFrame:
    """Return the top ``k`` neighbours per id. Expects two id columns, a similarity metric and a support count."""
    first, second, metric_column, support_column = pairs.columns
    similarity = col(metric_column) if similarity is None else similarity
    order_by = [similarity.desc(), desc(support_column), "neighbour_id"]
    top_k = top_per_group(
        symmetrize_pairs(pairs, first, second, name), [name], order_by, k
    )
    return top_k.select(name, "rank", "neighbour_id", metric_column, support_column)


def target_neighbours(
    ratings: DataFrame,
    target: int = DEFAULT_TARGET,
    thresholds: Thresholds = Thresholds(),
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Return one movie's top ``k`` qualifying neighbours as ``rank``, ``movie_id``, ``score`` and ``strength``."""
    pairs = filter_by_thresholds(target_pair_sums(ratings, target), thresholds)
    top_k = _top_k_neighbours(pairs, "target", k).filter(col("target") == target)
    return top_k.selectExpr("rank", "neighbour_id AS movie_id", "score", "strength")


def cosine_neighbours(
    ratings: DataFrame, thresholds: Thresholds = Thresholds(), k: int = NEIGHBOURS
) -> DataFrame:
    """Return each movie's top ``k`` neighbours that exceed the thresholds, ranked by score and then strength."""
    return _top_k_neighbours(find_similar_pairs(ratings, thresholds), "movie_id", k)


def pearson_neighbours(
    ratings: DataFrame, min_strength: int = MIN_STRENGTH, k: int = NEIGHBOURS
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by positive Pearson correlation over co-ratings."""
    # Centre each movie's ratings on its median to keep the sums small, regardless of scale and outliers.
    medians = aggregate_by_key(
        ratings, ["movie_id"], expr("approx_percentile(rating, 0.5, 100) AS origin")
    )
    centred = lookup_join(ratings, medians, "movie_id").withColumn(
        "rating", expr("rating - origin")
    )
    sums = strong_pair_sums(
        stage_rating_cells(centred, extremes=True, like=ratings), min_strength
    )
    scaled_variances = sums.selectExpr(
        "*",
        "strength * sum_xx - sum_x * sum_x AS spread_x",
        "strength * sum_yy - sum_y * sum_y AS spread_y",
    ).filter("min_x < max_x AND min_y < max_y")
    pairs = scaled_variances.selectExpr(
        "item_a",
        "item_b",
        "try_divide(strength * sum_xy - sum_x * sum_y, sqrt(spread_x) * sqrt(spread_y)) AS correlation",
        "strength",
    )
    # Round to nine decimals so that floating-point error does not break ties between equal correlations.
    similarity = F.round("correlation", 9)
    positive_pairs = pairs.filter((similarity > 0) & ~isnan("correlation"))
    return _top_k_neighbours(positive_pairs, "movie_id", k, similarity)


def jaccard_neighbours(
    views: DataFrame, min_shared: int = MIN_STRENGTH, k: int = NEIGHBOURS
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by the Jaccard index of their user sets, ignoring rating values."""
    views = views.selectExpr("user_id AS group_id", "movie_id AS item_id").dropna()
    distinct_views = aggregate_by_key(views, views.columns, count("*")).select(
        views.columns
    )
    cells = staged(distinct_views).selectExpr(
        "*", "1L AS n", "1D AS total", "1D AS squares"
    )
    user_counts = Lookup.of(cells.groupBy("item_id").count())
    pairs = strong_pair_sums(cells, min_shared)
    for side in "ab":
        pairs = user_counts.renamed(f"item_{side}", f"users_{side}").onto(
            pairs, f"item_{side}"
        )
    scored = pairs.selectExpr(
        "item_a",
        "item_b",
        "strength / (users_a + users_b - strength) AS jaccard",
        "strength AS shared_users",
    )
    return _top_k_neighbours(scored, "movie_id", k)


def user_neighbours(
    ratings: DataFrame, min_strength: int = MIN_STRENGTH, k: int = NEIGHBOURS
) -> DataFrame:
    """Return each user's top ``k`` neighbours by cosine similarity of their latest ratings of shared movies."""
    # Filter early: most users have too few ratings to exceed min_strength.
    active_users = (
        ratings.groupBy("user_id")
        .count()
        .filter(col("count") > min_strength)
        .drop("count")
    )
    cells = (
        lookup_join(ratings, active_users, "user_id", "left_semi")
        .groupBy(col("movie_id").alias("group_id"), col("user_id").alias("item_id"))
        .agg(expr("max(struct(rated_at, rating)).rating AS total"))
        .selectExpr("*", "1L AS n", "total * total AS squares")
    )
    pairs = strong_pair_sums(staged(cells), min_strength).withColumn(
        "score", cosine_similarity()
    )
    return _top_k_neighbours(
        pairs.select("item_a", "item_b", "score", "strength"), "user_id", k
    )


def with_titles(
    rows: DataFrame, titles: DataFrame, id_column: str = "movie_id"
) -> DataFrame:
    """Left join the movie ``title`` on ``id_column``. Unmatched movies get a null title."""
    return lookup_join(
        rows, titles.withColumnRenamed("movie_id", id_column), id_column, "left"
    )
