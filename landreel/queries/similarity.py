"""Queries for movie similarity, recommendations and similarity graph analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landreel.operators.similarity import diagnostics, families, neighbours
from landreel.operators.similarity.factors import fit_factors
from landreel.operators.similarity.recommend import holdout_error
from landreel.plans import similar_movies
from landreel.plans.similarity_store import SimilarityStore
from landreel.runtime import new_scratch_path
from landreel.sources.ratings import filter_valid_ratings
from landreel.sources.tables import read_table
from landreel.sources.titles import parse_movie_titles
from landreel.storage.table import Delivery

# similarity_refresh applies ratings loaded on or after this date as an incremental batch.
REFRESH_DAY = date(2023, 12, 1)


def _read_usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def _compute_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.find_similar_pairs(_read_usable_ratings(spark, data_dir))


def similar_movies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies most similar to movie 50, with titles, from the raw rating and title lines."""
    return similar_movies.report_similar_movies(
        read_table(spark, data_dir, "rating_lines"),
        read_table(spark, data_dir, "movie_lines"),
        new_scratch_path(spark, "similar-movies"),
    ).rows


def movie_similarity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the score and strength of all pairs in the raw rating lines as text and read them back."""
    lines = read_table(spark, data_dir, "rating_lines")
    return similar_movies.export_similarities(
        lines, new_scratch_path(spark, "export")
    ).rows


def similarity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored similarities and return pairs above the strength threshold."""
    ratings = read_table(spark, data_dir, "ratings")
    store = SimilarityStore(spark, new_scratch_path(spark, "similarities"))
    store.add(ratings.filter(col("loaded_on") < REFRESH_DAY), Delivery("loads", 0))
    store.add(ratings.filter(col("loaded_on") >= REFRESH_DAY), Delivery("loads", 1))
    return store.similarities().filter(col("strength") > neighbours.MIN_STRENGTH)


def movie_pair_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sums of products, cosine similarity and strength of every co-rated movie pair."""
    return neighbours.score_all_pairs(_read_usable_ratings(spark, data_dir))


def similar_movies_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a lookup table of each movie's top ten neighbours, with titles."""
    return similar_movies.publish_neighbours(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "movie_lines"),
        new_scratch_path(spark, "neighbours"),
    )


def similar_movies_centred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbours by Pearson correlation, so generally high ratings do not inflate similarity."""
    return neighbours.pearson_neighbours(_read_usable_ratings(spark, data_dir))


def movie_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbours by the Jaccard similarity of their raters, ignoring rating values."""
    return neighbours.jaccard_neighbours(read_table(spark, data_dir, "ratings"))


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and movies that pass each of sixteen threshold combinations."""
    return diagnostics.sweep_thresholds(_read_usable_ratings(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most similar users among those with over fifty co-rated movies."""
    return neighbours.user_neighbours(_read_usable_ratings(spark, data_dir))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a lookup table of each user's top ten recommendations among unrated movies."""
    ratings = read_table(spark, data_dir, "ratings")
    return similar_movies.publish_recommendations(
        ratings, new_scratch_path(spark, "recommendations")
    )


def neighbour_rating_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout RMSE of neighbour-based predictions with a per-movie mean baseline."""
    return holdout_error(_read_usable_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title, rating count, distinct user count and rating summary statistics."""
    statistics = diagnostics.movie_statistics(_read_usable_ratings(spark, data_dir))
    titles = parse_movie_titles(read_table(spark, data_dir, "movie_lines"))
    return titles.join(statistics, "movie_id", "right")


def user_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew as the share of co-ratings contributed by each user activity bucket."""
    return diagnostics.pair_load_by_activity(_read_usable_ratings(spark, data_dir))


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the movie similarity graph."""
    return families.find_movie_components(_compute_similar_pairs(spark, data_dir))


def similarity_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run personalized PageRank from movie 50 on the similarity graph."""
    return families.personalized_pagerank(_compute_similar_pairs(spark, data_dir))


def movie_taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the similarity graph's connected components into densely connected communities."""
    return families.taste_communities(_compute_similar_pairs(spark, data_dir))


def similar_movies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the similar pairs by sampling the co-ratings of high-volume users."""
    return neighbours.estimate_similar_pairs(_read_usable_ratings(spark, data_dir))


def movie_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct user count without materialising its user list."""
    return diagnostics.estimate_audience_sizes(_read_usable_ratings(spark, data_dir))


def rating_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a latent factor model and return the held-out ratings with their predictions."""
    ratings = read_table(spark, data_dir, "ratings")
    return similar_movies.train_factor_model(
        ratings, new_scratch_path(spark, "factors")
    )


def factor_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's ten nearest neighbours in latent factor space; no co-raters are needed."""
    return fit_factors(_read_usable_ratings(spark, data_dir)).similar_movies(
        neighbours.NEIGHBOURS
    )
