"""Test distances, patches and projections of developed land against brute-force references."""

import math
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landreel.functions.projection import EPSG_ALBERS, EPSG_MERCATOR, convert
from landreel.operators.raster.development import (
    MapPair,
    allocation_cutoff,
    backtest_scores,
)
from landreel.operators.raster.distance import squared_distances
from landreel.plans.development import export_observations
from landreel.queries import rasters
from landreel.sources.cover import BLOCK_SCHEMA
from landreel.sources.tables import read_csv, read_table
from landreel.storage.versions import current_folder
from tests.brute_force import (
    DesignMatrix,
    complete_cells,
    dense_map,
    find_connected_components,
    logistic,
    undeveloped_cells,
    edge_neighbours,
)
from tests.helpers import frame, collect_sorted_tuples

DEVELOPED_CLASSES = range(21, 25)
OBSERVATION_COLUMNS = ["cell_x", "cell_y", "land_cover", "change", "developped_dist"]


def make_sparse_blocks(spark, developed_fraction: float):
    """Generate sparse blocks across hundreds of tiles, only a few of which contain developed land."""
    rng, rows = np.random.default_rng(3), []
    for x, y in {
        *map(tuple, rng.integers(-400, 400, (40, 2)).tolist()),
        (0, 0),
        (9, 17),
        (-1, 16),
    }:
        developed_rate = 0.01 * (rng.random() < developed_fraction)
        for year in (2001, 2011):
            cells = rng.choice(
                [22, 41, 81, None],
                1024,
                p=[developed_rate, 0.5 - developed_rate, 0.4, 0.1],
            ).tolist()
            rows.append(
                (len(rows), year, x, y, datetime(2024, 1, 1, tzinfo=UTC), cells)
            )
    return frame(spark, BLOCK_SCHEMA, rows)


@pytest.fixture(params=["sample", "awkward", "scattered"])
def blocks(request, spark, data_dir, awkward_dir):
    if request.param == "scattered":
        return make_sparse_blocks(spark, 0.2)
    return read_table(
        spark, data_dir if request.param == "sample" else awkward_dir, "cover_blocks"
    )


def build_dense_maps(blocks) -> list[dict]:
    blocks_pdf = blocks.toArrow().to_pandas()
    return [dense_map(blocks_pdf, year) for year in (2001, 2011)]


def expected_observations(earlier_map: dict, later_map: dict) -> pd.DataFrame:
    cells = undeveloped_cells(earlier_map)
    later_cover = pd.Series(
        [
            later_map.get(cell)
            for cell in zip(cells["cell_x"], cells["cell_y"], strict=True)
        ]
    )
    return cells.assign(change=later_cover.isin(DEVELOPED_CLASSES).astype(int))[
        later_cover.notna()
    ]


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([0, 0.002, 0.3]),
    st.sampled_from([60, 5000, 10**6]),
)
def test_tile_distances_match_brute_force(seed, density, max_offset):
    rng = np.random.default_rng(seed)
    site_mask = rng.random(rng.integers(1, 50, 2)) < density
    external_x, external_y = rng.integers(-max_offset, max_offset, (2, 6))
    (rows, columns), (local_y, local_x) = (
        np.indices(site_mask.shape)[..., None],
        site_mask.nonzero(),
    )
    pairwise_squared = (columns - np.r_[local_x, external_x]) ** 2 + (
        rows - np.r_[local_y, external_y]
    ) ** 2
    np.testing.assert_array_equal(
        squared_distances(site_mask, external_x, external_y),
        pairwise_squared.min(axis=-1),
    )


def test_exports_observations_to_csv_with_exact_distances(spark, blocks, output):
    expected = expected_observations(*build_dense_maps(blocks))[
        OBSERVATION_COLUMNS
    ].sort_values(OBSERVATION_COLUMNS)
    result_df = export_observations(MapPair(blocks, 2001, 2011), output)
    for df in (
        result_df,
        read_csv(spark, current_folder(spark, f"{output}/observations")),
    ):
        assert df.columns == OBSERVATION_COLUMNS
        np.testing.assert_array_equal(
            df.toArrow().to_pandas().sort_values(OBSERVATION_COLUMNS), expected
        )


def test_distance_is_null_without_developed_land(spark):
    observations_df = MapPair(make_sparse_blocks(spark, 0), 2001, 2011).observations()
    assert collect_sorted_tuples(
        observations_df.select("developped_dist").distinct()
    ) == [(None,)]


def test_patches_match_flood_fill(blocks):
    earlier_map, later_map = build_dense_maps(blocks)
    developed_cells = [
        cell for cell, value in later_map.items() if value in DEVELOPED_CLASSES
    ]
    previously_undeveloped = {
        cell for cell, value in earlier_map.items() if value not in DEVELOPED_CLASSES
    }
    expected = [
        (
            *min(patch, key=lambda cell: cell[::-1]),
            len(patch),
            len(patch & previously_undeveloped),
        )
        for patch in find_connected_components(
            developed_cells, lambda cell: edge_neighbours(*cell)
        )
    ]
    assert collect_sorted_tuples(MapPair(blocks, 2001, 2011).patches()) == sorted(
        expected
    )


def test_projection_matches_reference_fit_on_all_cells(spark, data_dir):
    earlier_map, later_map = build_dense_maps(
        read_table(spark, data_dir, "cover_blocks")
    )
    train = expected_observations(earlier_map, later_map)
    scored = undeveloped_cells(later_map)
    scored["p"] = logistic(train, DesignMatrix(train, ["developped_dist"])).probability(
        scored
    )
    expected = scored.groupby("land_cover")["p"].agg(["count", "sum"]).reset_index()
    np.testing.assert_allclose(
        collect_sorted_tuples(rasters.change_projection(spark, data_dir)),
        expected,
        rtol=1e-7,
    )


def test_backtest_scores_match_hand_computed_values(spark):
    cells = [
        (41, 0.9, 22),
        (41, 0.6, 41),
        (81, 0.2, 21),
        (81, 0.1, 81),
        (81, 0.1, None),
    ]
    projected_df = frame(
        spark, "land_cover int, probability double, observed int", cells
    )
    assert allocation_cutoff(projected_df) == 0.6
    overall, forest, pasture = collect_sorted_tuples(backtest_scores(projected_df, 0.6))
    assert overall == pytest.approx((None, 4, 1.8, 1, 1, 1, 1, 0.255, 1 / 3))
    assert (forest[3:7], pasture[3:7]) == ((1, 0, 1, 0), (0, 1, 0, 1))


def test_projection_precision_exceeds_random_baseline(spark, data_dir):
    overall, *class_rows = (
        rasters.change_projection_backtest(spark, data_dir)
        .orderBy("land_cover")
        .collect()
    )
    assert overall.cells == sum(row.cells for row in class_rows)
    precision = overall.hits / (overall.hits + overall.false_alarms)
    assert precision > 1.5 * (overall.hits + overall.misses) / overall.cells


def test_risk_pyramid_averages_cells_at_every_zoom_level(spark, data_dir):
    cells = complete_cells(pd.read_parquet(f"{data_dir}/land_cells.parquet"))
    labelled = cells[cells["split"] != "unlabelled"]
    risk = pd.Series(logistic(labelled, DesignMatrix(labelled)).probability(cells))
    mercator_coords = convert(
        cells["x"].to_numpy(), cells["y"].to_numpy(), EPSG_ALBERS, EPSG_MERCATOR
    )
    x, y = np.array(mercator_coords) / math.pi / 6378137
    expected = []
    for zoom in range(13):
        half_width_px = 128 * 2**zoom
        pixels = risk.groupby(
            [(1 + x) * half_width_px // 1, (1 - y) * half_width_px // 1]
        ).agg(["count", "mean"])
        for tile, tile_pixels in pixels.groupby(
            lambda pixel: (pixel[0] // 256, pixel[1] // 256)
        ):
            expected.append(
                (
                    zoom,
                    *tile,
                    tile_pixels["count"].sum(),
                    len(tile_pixels),
                    tile_pixels["mean"].mean(),
                )
            )
    np.testing.assert_allclose(
        collect_sorted_tuples(rasters.change_risk_pyramid(spark, data_dir)),
        expected,
        rtol=1e-7,
    )
