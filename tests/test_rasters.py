"""Tests for projections, raster pieces, stored layers, area statistics and PNG encoding."""

import json
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from landreel.functions.projection import (
    EPSG_ALBERS,
    EPSG_WGS84,
    EPSG_MERCATOR,
    convert,
)
from landreel.operators.raster import areas, cover
from landreel.operators.raster.grid import Box
from landreel.operators.raster.piece import Piece, overlay_pieces, with_nodata
from landreel.plans import study_areas
from landreel.queries import rasters, rasters_sql
from landreel.sources.cover import COVER_GRID, explode_block_cells, get_latest_blocks
from landreel.sources.tables import read_table
from landreel.storage.png import decode_png, encode_png
from landreel.storage.table import load_table
from tests.helpers import (
    assert_tables_equal,
    frame,
    explain_plan,
    run_sql,
    collect_sorted_tuples,
)

ISSUED_AT = datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def blocks(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "cover_blocks")


@pytest.mark.parametrize(
    ("degrees", "epsg", "metres"),
    [
        ((-180.0, 0.0), EPSG_MERCATOR, (-20037508.3, 0)),
        ((-96.0, 23.0), EPSG_ALBERS, (0, 0)),
        ((-75.229225, 40.003686), EPSG_MERCATOR, (-8374479.0, 4866477.9)),
        ((-75.229225, 40.003686), EPSG_ALBERS, (1743627.4, 2078699.3)),
        ((-75.107345, 40.084375), EPSG_ALBERS, (1751722.3, 2089765.1)),
    ],
)
def test_projection_matches_reference_points_in_numpy_and_spark(
    spark, degrees, epsg, metres
):
    assert convert(*degrees, EPSG_WGS84, epsg) == pytest.approx(metres, abs=0.06)
    spark_result = (
        spark.range(1).select(*convert(*map(lit, degrees), EPSG_WGS84, epsg)).first()
    )
    assert tuple(spark_result) == pytest.approx(metres, abs=0.06)


@given(
    st.floats(-179, 80),
    st.floats(-70, 84),
    st.sampled_from([EPSG_ALBERS, EPSG_MERCATOR]),
)
def test_projection_round_trips_within_a_micrometre(lon, lat, epsg):
    assert convert(
        *convert(lon, lat, EPSG_WGS84, epsg), epsg, EPSG_WGS84
    ) == pytest.approx((lon, lat), abs=1e-11)


def test_downsampling_keeps_odd_indexed_pixels():
    piece = Piece(0, 0, np.arange(16, dtype=np.int8).reshape(4, 4), {})
    assert piece.halved().values.tolist() == [[5, 7], [13, 15]]
    assert piece.halved().halved().values.tolist() == [[15]]
    assert (
        Piece(1, 3, piece.values, {}).halved().to_row()
        == Piece(0, 1, piece.values[::2, ::2], {}).to_row()
    )


@given(
    st.lists(
        st.lists(st.none() | st.integers(-(2**31), 2**31 - 1), min_size=3, max_size=3),
        min_size=1,
    )
)
def test_overlay_preserves_any_class_value_after_serialisation(layers):
    def round_trip_layer(layer):
        values = with_nodata(
            np.array([[v or 0 for v in layer]]),
            np.array([[v is not None for v in layer]]),
        )
        return Piece.from_row(Piece(256, -256, values, {}).to_row())

    mosaic = overlay_pieces(map(round_trip_layer, layers))
    actual = np.ma.masked_array(mosaic.values, ~mosaic.has_data())[0, :3].tolist()
    topmost_first = zip(*reversed(layers), strict=True)
    assert actual == [
        next((v for v in cell if v is not None), None) for cell in topmost_first
    ]


def test_points_in_ring_includes_boundary_and_follows_even_odd_rule():
    bow_tie = np.array([0.0, 4, 4, 0]), np.array([0.0, 4, 0, 4])
    inside = [(1, 2), (3.5, 2), (2, 2), (0, 0), (4, 3), (1, 1)]
    outside = [(2, 1), (2, 3), (2, 0), (-1, 0), (5, 4)]
    x, y = np.array(inside + outside, float).T
    for ring in (
        bow_tie,
        [axis[::-1] for axis in bow_tie],
        [np.append(axis, axis[0]) for axis in bow_tie],
    ):
        assert areas.points_in_ring(x, y, *ring).tolist() == [True] * len(inside) + [
            False
        ] * len(outside)


def test_projected_bounding_box_includes_edges_and_pushes_down_filter(blocks):
    (west, north), (east, south) = COVER_GRID.centre(
        138_080, 40_732
    ), COVER_GRID.centre(138_100, 40_766)
    masked_df = cover.cells_in_box(blocks, Box(west, south, east, north, EPSG_ALBERS))
    bbox_filter = "cell_x BETWEEN 138080 AND 138100 AND cell_y BETWEEN 40732 AND 40766"
    assert masked_df.count()
    assert_tables_equal(
        masked_df, explode_block_cells(get_latest_blocks(blocks)).filter(bbox_filter)
    )
    assert "GreaterThanOrEqual(block_x" in explain_plan(masked_df)


def test_sharding_tiles_with_many_areas_preserves_counts(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(areas, "AREAS_PER_ROW", 2)
    expected = run_sql(awkward_dir, rasters_sql.AREA_COVER_STATS)
    assert_tables_equal(rasters.area_cover_stats(spark, awkward_dir), expected)


def test_partial_rebuild_replaces_only_the_given_areas(spark, blocks, output):
    def make_areas_df(*rows):
        schema = "area_id bigint, area_name string, west double, south double, east double, north double"
        return frame(
            spark,
            schema,
            [(area_id, "a/b", west, 39.0, -75.0, 41.0) for area_id, west in rows],
        )

    catalogue, rebuilt = (
        study_areas.AreaCatalogue(spark, path) for path in (output, f"{output}/other")
    )
    catalogue.build(blocks, 2011, make_areas_df((1, -76.0), (2, -76.0), (3, -76.0)))
    catalogue.build(blocks, 2011, make_areas_df((2, -75.22), (3, None)))
    rebuilt.build(blocks, 2011, make_areas_df((1, -76.0), (2, -75.22)))
    assert_tables_equal(catalogue.tiles(), rebuilt.tiles())
    assert set(
        collect_sorted_tuples(catalogue.tiles(area_id=2, zoom=11), "area_id", "zoom")
    ) == {(2, 11)}
    assert collect_sorted_tuples(load_table(spark, f"{output}/skipped")) == [
        (3, "a/b", "invalid bounds")
    ]


@pytest.mark.parametrize("n_colours", [1, 256, 257])
def test_png_round_trip_preserves_colours(n_colours):
    rng = np.random.default_rng(n_colours)
    colours = rng.integers(2**32, size=n_colours)
    indices = rng.integers(n_colours, size=(9, 14))
    np.testing.assert_array_equal(
        decode_png(encode_png(indices, colours)), colours[indices]
    )
