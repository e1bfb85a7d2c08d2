"""Streaming jobs, each of which runs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from landreel.operators.raster.cover import summarise_blocks
from landreel.operators.similarity.neighbours import Thresholds
from landreel.plans.change_model import NO_HOLDOUT, train_classifier
from landreel.plans.similarity_store import SimilarityStore
from landreel.runtime import new_scratch_path
from landreel.sources.cover import BLOCK_SCHEMA
from landreel.sources.lines import LINE_SCHEMA
from landreel.sources.ratings import RATING_SCHEMA
from landreel.sources.tables import read_table, stream_table
from landreel.storage.table import load_table
from landreel.streaming import cover, observations, ratings
from landreel.streaming.batches import await_all


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating lines and return the loaded and rejected line counts per file."""
    lines = stream_table(spark, data_dir, "rating_lines", LINE_SCHEMA)
    output_path = new_scratch_path(spark, "rating-stream")
    await_all(ratings.load_rating_stream(lines, output_path))
    return ratings.load_report(spark, output_path)


def stream_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings and return the movie pairs that pass the similarity thresholds."""
    rating_stream = stream_table(spark, data_dir, "ratings", RATING_SCHEMA)
    output_path = new_scratch_path(spark, "similarity-stream")
    await_all(ratings.track_similarities(rating_stream, output_path))
    pairs = SimilarityStore(spark, output_path).similarities()
    return pairs.filter(Thresholds().passed()).drop("added_strength")


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating counts and means per movie from a stream with duplicate and late rows."""
    rating_stream = stream_table(spark, data_dir, "ratings", RATING_SCHEMA)
    output_path = new_scratch_path(spark, "daily-stream")
    await_all(ratings.track_daily_ratings(rating_stream, output_path))
    return load_table(spark, f"{output_path}/daily")


def stream_land_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all observation lines and return the count, share and mean measures per class."""
    lines = stream_table(spark, data_dir, "land_lines", LINE_SCHEMA)
    output_path = new_scratch_path(spark, "profile-stream")
    await_all(*observations.track_class_profile(lines, output_path))
    return observations.current_class_profile(spark, output_path)


def stream_change_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to score each streamed observation's probability of change."""
    lines = stream_table(spark, data_dir, "land_lines", LINE_SCHEMA)
    output_path = new_scratch_path(spark, "scoring-stream")
    train_classifier(
        read_table(spark, data_dir, "land_cells"), output_path, holdout=NO_HOLDOUT
    )
    await_all(
        observations.score_observation_stream(
            lines, f"{output_path}/model", output_path
        )
    )
    return load_table(spark, f"{output_path}/scores").drop("file_name")


def stream_cover_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all block versions and summarise the latest block at each map position."""
    blocks = stream_table(spark, data_dir, "cover_blocks", BLOCK_SCHEMA)
    output_path = new_scratch_path(spark, "cover-stream")
    await_all(cover.track_cover(blocks, output_path))
    return summarise_blocks(load_table(spark, f"{output_path}/blocks"))
