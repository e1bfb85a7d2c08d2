"""Tests for streaming queries with out-of-order input, restarts between micro-batches and batch replay."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from landreel.operators.raster.cover import summarise_blocks
from landreel.plans.change_model import NO_HOLDOUT, train_classifier
from landreel.queries import streams, streams_sql
from landreel.queries.loading_sql import LAND_CSV_LOAD
from landreel.sources.tables import read_table
from landreel.storage.table import load_table
from landreel.streaming import cover, observations, ratings
from landreel.streaming.batches import await_all
from tests.helpers import assert_tables_equal, run_sql


@pytest.fixture
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def feed(spark, tables, tmp_path, output):
    def run_stream(table_name: str, start_query: Callable) -> None:
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        arrow_table = pq.read_table(f"{tables}/{table_name}.parquet")
        stream_df = spark.readStream.schema(
            read_table(spark, tables, table_name).schema
        ).parquet(str(input_dir))
        for batch_id, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(arrow_table)), 3)
        ):
            pq.write_table(
                arrow_table.take(row_indices), input_dir / f"{batch_id}.parquet"
            )
            queries = start_query(stream_df, output)
            await_all(*(queries if isinstance(queries, list) else [queries]))
            # Delete the checkpoint commit file so Spark treats the batch as incomplete and replays it on restart.
            for commit_file in Path(output).rglob(f"commits/*{batch_id}*"):
                commit_file.unlink()

    return run_stream


def test_rating_lines_are_loaded_exactly_once(spark, tables, output, feed):
    feed("rating_lines", ratings.load_rating_stream)
    assert_tables_equal(
        ratings.load_report(spark, output),
        run_sql(tables, streams_sql.STREAM_RATING_FILES),
    )


def test_late_ratings_update_daily_aggregates(spark, tables, output, feed):
    feed("ratings", ratings.track_daily_ratings)
    assert_tables_equal(
        load_table(spark, f"{output}/daily"),
        run_sql(tables, streams_sql.STREAM_DAILY_RATINGS),
    )


def test_class_profile_survives_restarts(spark, tables, output, feed):
    feed("land_lines", observations.track_class_profile)
    profile_df = observations.current_class_profile(spark, output)
    assert_tables_equal(profile_df, run_sql(tables, streams_sql.STREAM_LAND_PROFILE))
    invalid_lines = run_sql(
        tables,
        f"SELECT line_no FROM ({LAND_CSV_LOAD}) WHERE status NOT IN ('ok', 'header')",
    )
    assert_tables_equal(
        load_table(spark, f"{output}/quarantine").select("line_no"), invalid_lines
    )


def test_scores_are_independent_of_batch_boundaries(spark, tables, output, feed):
    train_classifier(
        read_table(spark, tables, "land_cells"), output, holdout=NO_HOLDOUT
    )
    model_path = f"{output}/model"
    feed(
        "land_lines",
        lambda lines_df, output_dir: observations.score_observation_stream(
            lines_df, model_path, output_dir
        ),
    )
    scores_df = load_table(spark, f"{output}/scores").drop("file_name")
    assert_tables_equal(scores_df, streams.stream_change_scoring(spark, tables))


def test_late_blocks_do_not_overwrite_newer_blocks(spark, tables, output, feed):
    feed("cover_blocks", cover.track_cover)
    summary_df = summarise_blocks(load_table(spark, f"{output}/blocks"))
    assert_tables_equal(summary_df, run_sql(tables, streams_sql.STREAM_COVER_MOSAIC))
