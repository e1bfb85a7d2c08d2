"""Tests that raster steps use bounded memory in Python workers, regardless of input batch size."""

import tracemalloc
from collections.abc import Callable, Iterable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from landreel.operators.raster import distance
from landreel.operators.raster.piece import PIECE_SCHEMA, Piece
from landreel.operators.raster.raster import Raster, map_to_records, records
from landreel.queries import rasters
from landreel.sources import geotiff
from landreel.sources.cover import (
    BLOCK_CELLS,
    BLOCK_SCHEMA,
    blocks_to_tiles,
    is_developed,
)
from tests.helpers import frame, spark_settings

TILE_BYTES = 256 * 256 * 8
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def collect_with_peak_memory(values: Iterable) -> tuple[list, int]:
    tracemalloc.start()
    try:
        return list(values), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tiles_are_deserialised_in_small_chunks():
    batch = pa.record_batch({"cells": [bytes([i]) * TILE_BYTES for i in range(60)]})
    first_bytes, peak_bytes = collect_with_peak_memory(
        row["cells"][0] for row in records(iter([batch]))
    )
    assert first_bytes == list(range(60)) and peak_bytes < 4 << 20


def test_tiles_are_serialised_in_small_batches(spark):
    tiles = [{"cells": bytes([i]) * TILE_BYTES} for i in range(61)]
    stub_df = SimpleNamespace(mapInArrow=lambda func, _: list(func(iter([]))))
    batches = map_to_records(stub_df, lambda _: tiles, "cells binary")
    assert [row for batch in batches for row in batch.to_pylist()] == tiles
    assert max(batch.nbytes for batch in batches) < 2 << 20


def test_blocks_are_decoded_in_small_chunks(spark):
    indices = np.arange(5000, dtype=np.int32)
    cells = pa.ListArray.from_arrays(
        np.arange(5001) * BLOCK_CELLS, (indices % 90).repeat(BLOCK_CELLS)
    )
    batch = pa.record_batch(
        {
            "map_year": 0 * indices,
            "block_x": 8 * indices,
            "block_y": 0 * indices,
            "cells": cells,
        }
    )
    read_tiles = blocks_to_tiles(frame(spark, BLOCK_SCHEMA, [])).read
    tiles, peak_bytes = collect_with_peak_memory(
        (tile.tile[0], tile.values.mean()) for tile in read_tiles(iter([batch]))
    )
    assert tiles == [(i, i % 90) for i in range(5000)] and peak_bytes < 8 << 20


def test_session_batch_size_is_not_overridden(spark):
    with spark_settings(spark, {BATCH_BYTES_CONFIG_KEY: "7000000"}):
        blocks_to_tiles(frame(spark, BLOCK_SCHEMA, [])).frame()
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "7000000"


@pytest.fixture
def run_in_small_batches(
    spark, tmp_path, monkeypatch
) -> Callable[[Callable], DataFrame]:
    """Run a query on two maps tiled by a single task, failing if a worker receives an Arrow batch over 2 MB."""
    spark.range(1152).selectExpr(
        "id AS block_id",
        "if(id < 576, 2001, 2011) AS map_year",
        "int(4296 + id % 24) AS block_x",
        "int(1256 + id % 576 div 24) AS block_y",
        "TIMESTAMP '2024-08-01' AS issued_at",
        "transform(sequence(0, 1023), at -> if(at % 50 <= id div 576, 21, 41 + at % 3)) AS cells",
    ).write.parquet(f"{tmp_path}/cover_blocks.parquet")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def checked_map_in_arrow(df: DataFrame, func: Callable, schema) -> DataFrame:
        def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
            if batch.nbytes > 2 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes.")
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    monkeypatch.setattr(
        "landreel.sources.cover.spread", lambda df, *keys: df.repartition(1)
    )
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    return lambda query: query(spark, str(tmp_path))


def test_change_projection_receives_small_batches(run_in_small_batches):
    assert sum(
        row.cells for row in run_in_small_batches(rasters.change_projection).collect()
    ) == 576 * (1024 - 42)


def test_geotiff_headers_are_read_without_copying_file_content():
    batch = pa.record_batch(
        {"file_id": [1, 2, 3], "content": [bytes(20 << 20), b"", None]}
    )
    headers, peak_bytes = collect_with_peak_memory(
        (file["file_id"], header)
        for file, header in geotiff._read_headers(iter([batch]))
    )
    assert headers == [(1, None), (2, None), (3, None)] and peak_bytes < 2 << 20


def test_change_observations_receive_small_batches(run_in_small_batches):
    assert run_in_small_batches(
        rasters.change_observations_from_maps
    ).count() == 576 * (1024 - 21)


def test_distance_to_many_distant_targets_uses_bounded_memory(spark, monkeypatch):
    undeveloped = Piece(0, 0, np.full((256, 256), 41, np.int8), {})
    developed = [
        Piece(256 * x, 256 * 500 + abs(x - 3) % 256, np.full((1, 256), 21, np.int8), {})
        for x in range(-30, 30)
    ]
    developed.append(Piece(256 * 9, 256 * 500 - 17, np.full((1, 1), 21, np.int8), {}))
    tiles = frame(
        spark,
        PIECE_SCHEMA,
        [tuple(piece.to_row().values()) for piece in [undeveloped, *developed]],
    )

    def to_columns_in_process(raster: Raster, func: Callable, _) -> tuple[list, int]:
        batches = raster.rows.filter("tile_y = 0").toArrow().to_batches()
        return collect_with_peak_memory(map(func, raster.read(iter(batches))))

    monkeypatch.setattr(Raster, "to_columns", to_columns_in_process)
    [(x, y, _, actual)], peak_bytes = distance.cells_with_distance(
        tiles, is_developed, 1.0
    )
    squared_distances = [
        (x - x.clip(piece.x0, piece.extent.x1 - 1)) ** 2 + (y - piece.y0) ** 2
        for piece in developed
    ]
    assert (
        np.array_equal(actual, np.sqrt(np.min(squared_distances, axis=0)))
        and len(actual) == 256 * 256
    )
    assert peak_bytes < 40 << 20


def test_area_layers_receive_small_batches(spark, tmp_path, run_in_small_batches):
    schema = "area_id bigint, area_name string, west double, south double, east double, north double"
    frame(spark, schema, [(1, "all", -120.0, 20.0, -60.0, 60.0)]).write.parquet(
        f"{tmp_path}/study_areas.parquet"
    )
    assert run_in_small_batches(rasters.area_layers).filter("zoom = 12").count() >= 9


def test_pyramid_refresh_receives_small_batches(run_in_small_batches):
    tiles = run_in_small_batches(rasters.pyramid_refresh).collect()
    assert tiles and all(tile.changed_pixels == tile.pixels for tile in tiles)
