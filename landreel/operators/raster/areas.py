"""Zonal counts, polygon clipping and bounding-box clipping of one raster by many areas of interest.

Areas have an ``area_id``, bounds ``west``, ``south``, ``east`` and ``north`` in degrees, and an
``outline`` of ``lon`` and ``lat`` points. Tiles are a DataFrame with one ``Piece`` per row.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    expr,
    forall,
    size,
    struct,
    transform,
)

from landreel.functions.arrays import split_by_budget, concat_ranges
from landreel.functions.numbers import is_finite
from landreel.functions.projection import ALBERS_TURNING_LONS, EPSG_WGS84, convert
from landreel.operators.joins import Lookup
from landreel.operators.raster.grid import TILE_SIZE, Grid
from landreel.operators.raster.piece import TILE_KEY, Piece
from landreel.operators.raster.raster import Raster, Record
from landreel.runtime import materialize, materialize_with_metrics, spread

# A tile with more areas than this is replicated, and its areas are sharded across the replicas.
AREAS_PER_ROW = 128
BOUNDS = ("west", "south", "east", "north")
_AREA_LABEL = {"area_id": "bigint"}
_CROSSINGS_AT_ONCE = 2**21


def has_valid_bbox() -> Column:
    """True if no bound is null or NaN, ``west <= east`` and ``south <= north``."""
    return expr(
        "(west <= east AND south <= north AND NOT (isnan(east) OR isnan(north))) IS TRUE"
    )


def has_valid_outline() -> Column:
    """True if the outline has at least three points and all of them are finite."""
    all_finite = forall("outline", lambda point: is_finite(point.lon, point.lat))
    return ((size("outline") >= 3) & all_finite).eqNullSafe(True)


def with_areas(tiles: DataFrame, grid: Grid, areas: DataFrame) -> DataFrame:
    """Equi-join each tile to an ``areas`` array of the areas whose bounds may intersect it.

    Each area is exploded to tile rows, shuffled, and only then exploded to tiles, so even an area that
    covers the whole map is distributed across tasks. To limit skew, a tile with many areas is returned
    once per shard of its areas.
    """
    tiles, extent = materialize_with_metrics(
        tiles,
        x=expr("array(min(tile_x), max(tile_x))"),
        y=expr("array(min(tile_y), max(tile_y))"),
    )

    def explode_tile_range(axis: str) -> Column:
        min_tile, max_tile = (bound or 0 for bound in extent[axis])
        first = f"greatest(floor((array_min(extremes.{axis}) - 1) / {TILE_SIZE}), {min_tile})"
        last = (
            f"least(floor((array_max(extremes.{axis}) + 1) / {TILE_SIZE}), {max_tile})"
        )
        return expr(
            f"explode(if({first} <= {last}, sequence({first}, {last}), array()))"
        )

    area_tile_rows = areas.select(
        struct(*areas.columns).alias("area"), _extreme_positions(grid).alias("extremes")
    ).withColumn("tile_y", explode_tile_range("y"))
    area_tile_pairs = materialize(
        spread(area_tile_rows, "area.area_id", "tile_y")
        .withColumn("tile_x", explode_tile_range("x"))
        .drop("extremes")
    )
    shard_counts = Lookup.of(
        area_tile_pairs.groupBy(*TILE_KEY).agg(
            ceil(count("*") / AREAS_PER_ROW).alias("n")
        )
    )
    join_keys = [*TILE_KEY, "shard"]
    sharded_areas = shard_counts.onto(area_tile_pairs, TILE_KEY).withColumn(
        "shard", expr("pmod(xxhash64(area.area_id), n)")
    )
    areas_by_shard = (
        spread(sharded_areas, *join_keys)
        .groupBy(*join_keys)
        .agg(collect_list("area").alias("areas"))
    )
    replicated_tiles = shard_counts.onto(tiles, TILE_KEY).withColumn(
        "shard", expr("explode(sequence(0, n - 1))")
    )
    return spread(replicated_tiles.drop("n"), *join_keys).join(
        areas_by_shard.hint("merge"), join_keys
    )


def _extreme_positions(grid: Grid) -> Column:
    """Return the grid positions that bound a projected box: its corners and the turning points of its arcs."""
    points = [
        f"named_struct('lon', least(greatest({lon}D, west), east), 'lat', greatest(least({lat}, 90), -90))"
        for lon in (-180, *ALBERS_TURNING_LONS, 180)
        for lat in ("south", "north")
    ]

    def to_grid_position(point: Column) -> Column:
        x, y = grid.position(point.lon, point.lat, EPSG_WGS84)
        return struct(x.alias("x"), y.alias("y"))

    return transform(expr(f"array({', '.join(points)})"), to_grid_position)


def _iter_bbox_cells(
    tile: Piece, grid: Grid
) -> Iterator[tuple[Record, Piece, np.ndarray, np.ndarray]]:
    """Yield each area of a tile, the cells whose centre is within its bounds, and the centres in degrees."""
    with np.errstate(invalid="ignore"):
        lon, lat = np.broadcast_arrays(
            *convert(*grid.centre(*tile.indices()), grid.epsg, EPSG_WGS84)
        )
    min_lons = np.fmin.reduce(lon, axis=0)
    max_lons = np.fmax.reduce(lon, axis=0)
    min_lats = np.fmin.reduce(lat, axis=1)
    max_lats = np.fmax.reduce(lat, axis=1)
    for area in tile.labels["areas"]:
        west, south, east, north = (area[bound] for bound in BOUNDS)
        columns = np.flatnonzero((max_lons >= west) & (min_lons <= east)).tolist()
        rows = np.flatnonzero((max_lats >= south) & (min_lats <= north)).tolist()
        if columns and rows:
            window = np.s_[rows[0] : rows[-1] + 1, columns[0] : columns[-1] + 1]
            labels = {"area_id": area["area_id"]}
            cropped = Piece(
                tile.x0 + columns[0], tile.y0 + rows[0], tile.values[window], labels
            )
            in_bbox = (
                (lon[window] >= west)
                & (lon[window] <= east)
                & (lat[window] >= south)
                & (lat[window] <= north)
            )
            yield area, cropped.only(in_bbox), lon[window], lat[window]


def _with_bboxes(tiles: DataFrame, grid: Grid, areas: DataFrame) -> Raster:
    return Raster.of(
        with_areas(
            tiles, grid, areas.filter(has_valid_bbox()).select("area_id", *BOUNDS)
        )
    )


def count_classes_by_area(
    tiles: DataFrame, grid: Grid, areas: DataFrame, label: str
) -> DataFrame:
    """Count the ``cells`` in each area's bounding box, grouped by area, tile ``label`` and ``land_cover``."""

    def count_tile_classes(tile: Piece) -> Iterator[Record]:
        for _, clipped, _, _ in _iter_bbox_cells(tile, grid):
            classes, counts = np.unique(
                clipped.values[clipped.has_data()], return_counts=True
            )
            for land_cover, n_cells in zip(
                classes.tolist(), counts.tolist(), strict=True
            ):
                yield {
                    **clipped.labels,
                    label: tile.labels[label],
                    "land_cover": land_cover,
                    "n": n_cells,
                }

    raster = _with_bboxes(tiles, grid, areas)
    schema = f"area_id bigint, {label} {raster.labels[label]}, land_cover int, n bigint"
    partial_counts = raster.to_rows(count_tile_classes, schema)
    return partial_counts.groupBy("area_id", label, "land_cover").agg(
        F.sum("n").alias("cells")
    )


def clip_to_boxes(tiles: DataFrame, grid: Grid, areas: DataFrame) -> Raster:
    """Return the cells whose centre lies in each area's bounding box, labelled with its ``area_id``."""
    return _with_bboxes(tiles, grid, areas).flat_map(
        lambda tile: (
            clipped.trimmed() for _, clipped, _, _ in _iter_bbox_cells(tile, grid)
        ),
        _AREA_LABEL,
    )


def clip_to_outlines(tiles: DataFrame, grid: Grid, areas: DataFrame) -> Raster:
    """Return the cells whose centre lies inside or on each area's outline, labelled with its ``area_id``."""
    rings = areas.filter(has_valid_outline()).selectExpr(
        "area_id",
        "outline.lon AS lons",
        "outline.lat AS lats",
        "array_min(outline.lon) AS west",
        "array_min(outline.lat) AS south",
        "array_max(outline.lon) AS east",
        "array_max(outline.lat) AS north",
    )

    def clip_tile(tile: Piece) -> Iterator[Piece]:
        for area, bbox_cells, lon, lat in _iter_bbox_cells(tile, grid):
            mask = bbox_cells.has_data()
            mask[mask] = points_in_ring(
                lon[mask], lat[mask], np.array(area["lons"]), np.array(area["lats"])
            )
            yield bbox_cells.only(mask).trimmed()

    return Raster.of(with_areas(tiles, grid, rings)).flat_map(clip_tile, _AREA_LABEL)


def points_in_ring(
    x: np.ndarray, y: np.ndarray, ring_x: np.ndarray, ring_y: np.ndarray
) -> np.ndarray:
    """Return a mask of the points that lie inside a ring (by the even-odd rule) or on its boundary.

    Points are sorted by y so that each edge is tested only against the points within its y range.
    """
    y_order = np.argsort(y)
    next_x = np.roll(ring_x, -1)
    next_y = np.roll(ring_y, -1)
    starts = np.searchsorted(y[y_order], np.minimum(ring_y, next_y), "left")
    counts = np.searchsorted(y[y_order], np.maximum(ring_y, next_y), "right") - starts
    crossings = np.zeros(len(x), int)
    on_boundary = np.zeros(len(x), bool)
    for batch in split_by_budget(counts, _CROSSINGS_AT_ONCE):
        edge_idx = np.repeat(np.arange(len(counts))[batch], counts[batch])
        point_idx = y_order[concat_ranges(starts[batch], counts[batch])]
        from_x = ring_x[edge_idx] - x[point_idx]
        from_y = ring_y[edge_idx] - y[point_idx]
        to_x = next_x[edge_idx] - x[point_idx]
        to_y = next_y[edge_idx] - y[point_idx]
        cross_product = from_x * to_y - from_y * to_x
        on_boundary[point_idx[(cross_product == 0) & (from_x * to_x <= 0)]] = True
        crosses_ray = ((from_y > 0) != (to_y > 0)) & ((cross_product > 0) == (to_y > 0))
        crossings += np.bincount(point_idx[crosses_ray], minlength=len(x))
    return on_boundary | (crossings % 2 == 1)
