"""Rasterize point values into a tile pyramid of per-pixel means."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, nanvl

from landreel.operators.raster.grid import TILE_SIZE, CellRange, mercator_grid
from landreel.operators.raster.piece import TILE_KEY, Piece
from landreel.operators.raster.raster import Batches, Raster
from landreel.runtime import spread


def build_mean_pyramid(
    points: DataFrame, epsg: int, value_col: str, max_zoom: int
) -> Raster:
    """Build tiles for every level up to ``max_zoom``, labelled with ``zoom`` and a ``points`` count.

    At each level, a pixel is the mean ``value_col`` of the points (``x``, ``y``) it contains. Sums
    and counts are rolled up across levels, since a mean of means would weight the points unequally.
    """
    position = mercator_grid(max_zoom).position(col("x"), col("y"), epsg)
    px, py = (floor(nanvl(coord, lit(-1.0))) for coord in position)
    base_pixels = points.groupBy(px.alias("px"), py.alias("py")).agg(
        F.sum(value_col).alias("total"), count("*").alias("points")
    )
    in_bounds = CellRange(0, 0, TILE_SIZE << max_zoom, TILE_SIZE << max_zoom).condition(
        "px", "py"
    )
    scaled_coords = [
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS {axis}")
        for axis in ("px", "py")
    ]
    pixels = (
        base_pixels.withColumn(
            "zoom", expr(f"explode(if({in_bounds}, sequence(0, {max_zoom}), array()))")
        )
        .groupBy("zoom", *scaled_coords)
        .agg(expr("sum(total) / sum(points) AS mean"), F.sum("points").alias("points"))
        .selectExpr(
            "*", f"px DIV {TILE_SIZE} AS tile_x", f"py DIV {TILE_SIZE} AS tile_y"
        )
    )
    tiles = (
        spread(pixels, "zoom", *TILE_KEY)
        .groupBy("zoom", *TILE_KEY)
        .agg(
            F.sum("points").alias("points"),
            expr("collect_list(struct(px, py, mean)) AS pixels"),
        )
    )
    return Raster(tiles, _rasterize_batches, {"zoom": "int", "points": "bigint"})


def _rasterize_batches(batches: Batches) -> Iterator[Piece]:
    for batch in batches:
        batch_labels = batch.select(["zoom", "points"]).to_pylist()
        for labels, pixels in zip(batch_labels, batch["pixels"], strict=True):
            x, y, means = (field.to_numpy() for field in pixels.values.flatten())
            values = np.full((np.ptp(y) + 1, np.ptp(x) + 1), np.nan)
            values[y - y.min(), x - x.min()] = means
            yield Piece(int(x.min()), int(y.min()), values, labels)
