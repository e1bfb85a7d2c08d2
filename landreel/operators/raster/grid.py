"""Raster grid definitions, cell ranges and bounding boxes."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from landreel.functions.projection import (
    EPSG_WGS84,
    EPSG_MERCATOR,
    MERCATOR_HALF_WIDTH,
    MERCATOR_MAX_LAT,
    Coordinate,
    Point,
    convert,
)

TILE_SIZE = 256
# Zoom level whose pixel size matches 30 m cells at mid-latitudes.
DEFAULT_ZOOM = 12

# Box edges curve when reprojected: sample this many points per edge and pad for curvature between them.
_BORDER_POINTS = 33
_BOUNDS_MARGIN = 0.005
_EDGE_STEPS = np.linspace(0, 1, _BORDER_POINTS)
_EDGE_ENDPOINTS = np.repeat([0.0, 1.0], _BORDER_POINTS)
_BORDER_COORDS = np.concatenate(
    [_EDGE_STEPS, _EDGE_STEPS, _EDGE_ENDPOINTS]
), np.concatenate([_EDGE_ENDPOINTS, _EDGE_STEPS, _EDGE_STEPS])


class CellRange(NamedTuple):
    """A half-open range of columns ``[x0, x1)`` and rows ``[y0, y1)``."""

    x0: int
    y0: int
    x1: int
    y1: int

    def coarsened(self, factor: int) -> "CellRange":
        """Return the range of ``factor`` x ``factor`` blocks (e.g. tiles) that intersect this range."""
        x0, y0, x1, y1 = self
        return CellRange(x0 // factor, y0 // factor, -(-x1 // factor), -(-y1 // factor))

    def overlap(self, other: "CellRange") -> "CellRange | None":
        """Return the intersection of the two ranges, or None if it is empty."""
        intersection = CellRange(
            *map(max, self[:2], other[:2]), *map(min, self[2:], other[2:])
        )
        return (
            intersection
            if intersection.x0 < intersection.x1 and intersection.y0 < intersection.y1
            else None
        )

    def condition(self, x_col: str, y_col: str) -> str:
        """Build a SQL range predicate on two columns that can be pushed down to the Parquet scan."""
        return f"{x_col} >= {self.x0} AND {x_col} < {self.x1} AND {y_col} >= {self.y0} AND {y_col} < {self.y1}"


@dataclass(frozen=True)
class Box:
    """A rectangle with inclusive bounds, axis-aligned in its own coordinate reference system (CRS)."""

    west: float
    south: float
    east: float
    north: float
    epsg: int = EPSG_WGS84

    def contains(self, x: Coordinate, y: Coordinate, epsg: int) -> Coordinate:
        """Return whether points in any supported CRS lie inside the box."""
        x, y = convert(x, y, epsg, self.epsg)
        return (
            (x >= self.west) & (x <= self.east) & (y >= self.south) & (y <= self.north)
        )


# The default area of interest, in the north-west of Philadelphia.
DEFAULT_BBOX = Box(west=-75.229225, south=40.003686, east=-75.107345, north=40.084375)


@dataclass(frozen=True)
class Grid:
    """A north-up grid with a top-left origin. Each cell includes its west and north edges."""

    epsg: int
    x_min: float
    y_max: float
    cell_width: float
    cell_height: float

    def centre(self, column: Coordinate, row: Coordinate) -> Point:
        """Return the coordinates of a cell's centre."""
        return (
            self.x_min + (column + 0.5) * self.cell_width,
            self.y_max - (row + 0.5) * self.cell_height,
        )

    def position(self, x: Coordinate, y: Coordinate, epsg: int) -> Point:
        """Convert a point to a fractional (column, row); flooring it gives the containing cell."""
        x, y = convert(x, y, epsg, self.epsg)
        return (x - self.x_min) / self.cell_width, (self.y_max - y) / self.cell_height

    def box(self, cell_range: CellRange) -> Box:
        """Return the bounding box of a cell range."""
        west, north = self.centre(cell_range.x0 - 0.5, cell_range.y0 - 0.5)
        east, south = self.centre(cell_range.x1 - 0.5, cell_range.y1 - 0.5)
        return Box(west, south, east, north, self.epsg)

    def around(self, bbox: Box) -> CellRange:
        """Return a cell range that covers ``bbox``, even if reprojection rotates or distorts it."""
        x = bbox.west + _BORDER_COORDS[0] * (bbox.east - bbox.west)
        y = bbox.south + _BORDER_COORDS[1] * (bbox.north - bbox.south)
        with np.errstate(invalid="ignore", over="ignore"):
            if bbox.epsg == self.epsg:
                columns, rows = self.position(x, y, self.epsg)
            else:
                lon, lat = convert(x, y, bbox.epsg, EPSG_WGS84)
                max_lat = MERCATOR_MAX_LAT if self.epsg == EPSG_MERCATOR else 90
                columns, rows = self.position(
                    lon.clip(-180, 180), lat.clip(-max_lat, max_lat), EPSG_WGS84
                )
        is_finite = np.isfinite(columns + rows)
        if not is_finite.any():
            return CellRange(0, 0, 0, 0)
        points = np.stack([columns[is_finite], rows[is_finite]])
        low, high = points.min(axis=1), points.max(axis=1)
        margin = 1 + _BOUNDS_MARGIN * (high - low).max()
        bounds = np.concatenate([np.floor(low - margin), np.ceil(high + margin)])
        if (self.epsg, self.x_min) == (EPSG_MERCATOR, -MERCATOR_HALF_WIDTH):
            bounds = bounds.clip(
                0, math.ceil(2 * MERCATOR_HALF_WIDTH / self.cell_width)
            )
        return CellRange(*map(int, bounds))


def mercator_grid(zoom: int) -> Grid:
    """Return the global Web Mercator grid with 2**zoom tiles per side."""
    cell_size = 2 * MERCATOR_HALF_WIDTH / (TILE_SIZE << zoom)
    return Grid(
        EPSG_MERCATOR, -MERCATOR_HALF_WIDTH, MERCATOR_HALF_WIDTH, cell_size, cell_size
    )


def native_zoom(grid: Grid, column: float, row: float) -> int:
    """Return the lowest zoom level whose pixels are no larger than the given cell in Web Mercator."""
    neighbours = grid.centre(column + np.array([0, 1, 0]), row + np.array([0, 0, 1]))
    corners = np.stack(convert(*neighbours, grid.epsg, EPSG_MERCATOR))
    projected_size = math.sqrt(abs(np.linalg.det(corners[:, 1:] - corners[:, :1])))
    return max(
        math.ceil(math.log2(mercator_grid(0).cell_width / projected_size) - 1e-6), 0
    )
