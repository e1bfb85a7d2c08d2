"""Patch detection: 4-connected components of cells in a class, spanning any number of tiles."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, inline, monotonically_increasing_id

from landreel.functions.arrays import label_connected_components
from landreel.operators.graph.components import connected_components
from landreel.operators.raster.grid import TILE_SIZE
from landreel.operators.raster.piece import Piece
from landreel.operators.raster.raster import Raster, band, join_band
from landreel.runtime import materialize

_COMPONENT_SCHEMA = (
    "first_x bigint, first_y bigint, cells bigint, new_cells bigint, "
    "seams array<struct<x bigint, y bigint>>"
)

ClassPredicate = Callable[[np.ndarray], np.ndarray]


def connected_patches(
    tiles: DataFrame, earlier_tiles: DataFrame, is_target_class: ClassPredicate
) -> DataFrame:
    """Return one row per patch: its first cell in row-major order, its ``cells`` count, and the
    ``new_cells`` count of those that had a different class in ``earlier_tiles``.

    Each tile is labelled independently. Only components that touch a tile border enter the
    distributed connected components step, so the graph is tiny relative to the number of cells.
    """
    paired = Raster.of(join_band(tiles, earlier_tiles, "earlier"))
    labelled = paired.to_columns(
        lambda tile: _label_tile_components(tile.padded(), is_target_class),
        _COMPONENT_SCHEMA,
    )
    components = materialize(labelled.withColumn("node", monotonically_increasing_id()))
    border_components = components.filter("size(seams) > 0")
    edges = (
        border_components.select("node", inline("seams"))
        .groupBy("x", "y")
        .agg(F.min("node").alias("source"), F.max("node").alias("target"))
        .select("source", "target")
        .distinct()
    )
    merged = (
        border_components.drop("seams")
        .join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            expr("min(struct(first_y, first_x)) AS first"),
            F.sum("cells").alias("cells"),
            F.sum("new_cells").alias("new_cells"),
        )
        .select("first.first_x", "first.first_y", "cells", "new_cells")
    )
    return merged.union(components.filter("size(seams) = 0").select(*merged.columns))


def _label_tile_components(tile: Piece, is_target_class: ClassPredicate) -> list:
    """Label the connected components of a full tile by merging vertically adjacent runs of cells."""
    mask = tile.has_data() & is_target_class(tile.values)
    run_starts = mask & ~np.pad(mask, ((0, 0), (1, 0)))[:, :-1]
    run_ids = run_starts.cumsum().reshape(mask.shape) - 1
    adjacent = mask[1:] & mask[:-1]
    roots = label_connected_components(
        np.count_nonzero(run_starts), run_ids[1:][adjacent], run_ids[:-1][adjacent]
    )
    first_runs, component_by_run = np.unique(roots, return_inverse=True)
    first_y, first_x = np.divmod(np.flatnonzero(run_starts)[first_runs], TILE_SIZE)

    earlier_tile = band(tile, "earlier")
    is_new = mask & earlier_tile.has_data() & ~is_target_class(earlier_tile.values)
    counts = [
        np.bincount(component_by_run[run_ids[m]], minlength=len(first_runs))
        for m in (mask, is_new)
    ]

    rows, columns, outward_y, outward_x = _tile_border_indices()
    border_mask = mask[rows, columns]
    component_ids = component_by_run[run_ids[rows, columns][border_mask]]
    order = np.argsort(component_ids)
    # Double the coordinates so that adjacent cells produce the same key for their shared edge.
    midpoints = 2 * (tile.x0 + columns) + outward_x, 2 * (tile.y0 + rows) + outward_y
    seams = pa.StructArray.from_arrays(
        [coords[border_mask][order] for coords in midpoints], ["x", "y"]
    )
    offsets = np.searchsorted(component_ids[order], np.arange(len(first_runs) + 1))
    return [
        first_x + tile.x0,
        first_y + tile.y0,
        *counts,
        pa.ListArray.from_arrays(offsets, seams),
    ]


def _tile_border_indices() -> tuple[np.ndarray, ...]:
    """Return rows, columns and outward (y, x) offsets for a tile's north, south, west and east border cells."""
    steps = np.tile(np.arange(TILE_SIZE), 2)
    ends = np.repeat([0, TILE_SIZE - 1], TILE_SIZE)
    outward = np.repeat([-1, 1], TILE_SIZE)
    zeros = np.zeros(2 * TILE_SIZE, int)
    return (
        np.r_[ends, steps],
        np.r_[steps, ends],
        np.r_[outward, zeros],
        np.r_[zeros, outward],
    )
