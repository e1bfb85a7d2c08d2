"""Raster pieces: the rectangular chunks in which rasters are shuffled, stored and processed.

One row per cell would cost about 30 bytes of keys per byte of land cover data. Instead, a piece
stores up to one tile of cells as a single binary value, in row-major order and in the narrowest
dtype that fits. NoData is the minimum value for integer dtypes and NaN for floats.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, product
from typing import Any, Self

import numpy as np

from landreel.operators.raster.grid import TILE_SIZE, CellRange

PIECE_SCHEMA = (
    "tile_x bigint, tile_y bigint, x0 bigint, y0 bigint, "
    "width int, height int, cell_type string, cells binary"
)
PIECE_COLUMNS = tuple(field.split()[0] for field in PIECE_SCHEMA.split(", "))
TILE_KEY = ("tile_x", "tile_y")

_INTEGER_TYPES = [np.dtype(name) for name in ("int8", "int16", "int32", "int64")]
_NODATA = {dtype: dtype.type(np.iinfo(dtype).min) for dtype in _INTEGER_TYPES}
_NODATA[np.dtype(float)] = np.nan

Labels = Mapping[str, Any]


def with_nodata(values: np.ndarray, has_data: np.ndarray) -> np.ndarray:
    """Cast to the narrowest integer dtype that fits, with NoData wherever ``has_data`` is false."""
    masked = values * has_data
    max_abs = max(-int(masked.min(initial=0)), int(masked.max(initial=0)))
    dtype = next(dtype for dtype in _INTEGER_TYPES if max_abs < -int(_NODATA[dtype]))
    return np.where(has_data, masked.astype(dtype), _NODATA[dtype])


@dataclass(frozen=True)
class Piece:
    """A 2D array of ``values`` at grid column ``x0`` and row ``y0``, with extra columns in ``labels``."""

    x0: int
    y0: int
    values: np.ndarray
    labels: Labels

    @classmethod
    def from_row(cls, row: Labels) -> Self:
        """Deserialize a row produced by ``to_row``."""
        values = np.frombuffer(row["cells"], row["cell_type"]).reshape(
            row["height"], row["width"]
        )
        labels = {
            name: value for name, value in row.items() if name not in PIECE_COLUMNS
        }
        return cls(row["x0"], row["y0"], values, labels)

    def to_row(self) -> dict[str, Any]:
        """Serialize to a dict of the labels and the ``PIECE_SCHEMA`` columns."""
        height, width = self.values.shape
        payload = self.values.dtype.name, self.values.tobytes()
        fields = (*self.tile, self.x0, self.y0, width, height, *payload)
        return {**self.labels, **dict(zip(PIECE_COLUMNS, fields, strict=True))}

    @property
    def tile(self) -> tuple[int, int]:
        """The key of the tile that contains the top-left cell."""
        return self.x0 // TILE_SIZE, self.y0 // TILE_SIZE

    @property
    def extent(self) -> CellRange:
        """The cell range that the piece covers."""
        height, width = self.values.shape
        return CellRange(self.x0, self.y0, self.x0 + width, self.y0 + height)

    @property
    def nodata(self) -> Any:
        """The NoData sentinel for this piece's dtype."""
        return _NODATA[self.values.dtype]

    def has_data(self) -> np.ndarray:
        """Return a boolean mask of the cells that are not NoData."""
        if self.values.dtype.kind == "f":
            return ~np.isnan(self.values)
        return self.values != self.nodata

    def indices(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the grid column indices as a row vector and the row indices as a column vector."""
        return cell_indices(self.extent)

    def labelled(self, **labels: Any) -> Self:
        """Return a piece with the same cells and the given labels added or replaced."""
        return Piece(self.x0, self.y0, self.values, {**self.labels, **labels})

    def only(self, mask: np.ndarray) -> Self:
        """Return a copy with NoData wherever ``mask`` is false."""
        return Piece(
            self.x0, self.y0, np.where(mask, self.values, self.nodata), self.labels
        )

    def clipped(self, cell_range: CellRange) -> Self:
        """Return a view clipped to ``cell_range``, which may be empty."""
        x0 = max(self.x0, cell_range.x0)
        y0 = max(self.y0, cell_range.y0)
        rows = slice(y0 - self.y0, max(cell_range.y1 - self.y0, 0))
        columns = slice(x0 - self.x0, max(cell_range.x1 - self.x0, 0))
        return Piece(x0, y0, self.values[rows, columns], self.labels)

    def trimmed(self) -> Self:
        """Crop the NoData margins. The result is empty if every cell is NoData."""
        has_data = self.has_data()
        rows, columns = (
            np.flatnonzero(has_data.any(axis=axis)).tolist() for axis in (1, 0)
        )
        if not rows:
            return Piece(self.x0, self.y0, self.values[:0, :0], self.labels)
        values = self.values[rows[0] : rows[-1] + 1, columns[0] : columns[-1] + 1]
        return Piece(self.x0 + columns[0], self.y0 + rows[0], values, self.labels)

    def halved(self) -> Self:
        """Downsample by one zoom level: output pixel (i, j) copies input pixel (2i+1, 2j+1)."""
        values = self.values[(self.y0 + 1) % 2 :: 2, (self.x0 + 1) % 2 :: 2]
        return Piece(self.x0 // 2, self.y0 // 2, values, self.labels)

    def padded(self) -> Self:
        """Pad the piece with NoData to the full extent of its tile."""
        values = np.full((TILE_SIZE, TILE_SIZE), self.nodata, self.values.dtype)
        full_tile = Piece(
            self.tile[0] * TILE_SIZE, self.tile[1] * TILE_SIZE, values, self.labels
        )
        full_tile.clipped(self.extent).values[:] = self.values
        return full_tile


def cell_indices(cell_range: CellRange) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and row indices of a range, shaped to broadcast over all its cells."""
    return (
        np.arange(cell_range.x0, cell_range.x1)[None, :],
        np.arange(cell_range.y0, cell_range.y1)[:, None],
    )


def split_by_tile(cell_range: CellRange) -> Iterator[CellRange]:
    """Split a cell range at tile boundaries."""
    tiles = cell_range.coarsened(TILE_SIZE)
    for tile_y, tile_x in product(range(tiles.y0, tiles.y1), range(tiles.x0, tiles.x1)):
        x0, y0 = tile_x * TILE_SIZE, tile_y * TILE_SIZE
        if intersection := cell_range.overlap(
            CellRange(x0, y0, x0 + TILE_SIZE, y0 + TILE_SIZE)
        ):
            yield intersection


def overlay_pieces(pieces: Iterable[Piece]) -> Piece:
    """Mosaic the pieces of one tile, streaming them in order. Later values overwrite unless they are NoData."""
    pieces = iter(pieces)
    first, second = next(pieces), next(pieces, None)
    if second is None:
        return first
    mosaic = first.padded()
    for piece in chain([second], pieces):
        if piece.values.itemsize > mosaic.values.itemsize:
            widened = np.where(mosaic.has_data(), mosaic.values, piece.nodata)
            mosaic = Piece(mosaic.x0, mosaic.y0, widened, mosaic.labels)
        np.copyto(
            mosaic.clipped(piece.extent).values, piece.values, where=piece.has_data()
        )
    return mosaic
