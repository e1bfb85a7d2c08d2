"""Test helper for writing GeoTIFF files in every layout the library can read."""

import struct
import zlib
from itertools import product

import numpy as np

from landreel.operators.raster.grid import Grid

_FORMATS = {2: "B", 3: "H", 4: "I", 12: "d"}


def write_tiff(
    cells: np.ndarray,
    grid: Grid,
    order: str = "<",
    deflate: bool = False,
    tile: int | None = None,
    rows_per_strip: int = 7,
    nodata: int | None = 0,
    overrides: dict | None = None,
) -> bytes:
    """Encode ``cells`` as a GeoTIFF. ``overrides`` maps a tag to ``(field_type, values)``, or to None to omit it."""
    height, width = cells.shape
    if tile:
        padded = np.pad(
            cells, ((0, -height % tile), (0, -width % tile)), constant_values=77
        )
        tile_origins = product(range(0, height, tile), range(0, width, tile))
        segments = [padded[y : y + tile, x : x + tile] for y, x in tile_origins]
    else:
        segments = [
            cells[y : y + rows_per_strip] for y in range(0, height, rows_per_strip)
        ]
    chunks = [segment.astype(np.uint8).tobytes() for segment in segments]
    chunks = [zlib.compress(chunk) if deflate else chunk for chunk in chunks]
    byte_counts = [len(chunk) for chunk in chunks]
    offsets = np.cumsum([8, *byte_counts]).tolist()
    ifd_offset = offsets.pop()

    tags = {
        256: (4, [width]),
        257: (4, [height]),
        258: (3, [8]),
        259: (3, [8 if deflate else 1]),
        33550: (12, [grid.cell_width, grid.cell_height, 0]),
        33922: (12, [0, 0, 0, grid.x_min, grid.y_max, 0]),
        34735: (3, [1, 1, 0, 1, 2048 if grid.epsg == 4326 else 3072, 0, 1, grid.epsg]),
        42113: None if nodata is None else (2, b"%d\0" % nodata),
    }
    if tile:
        tags |= {
            322: (3, [tile]),
            323: (3, [tile]),
            324: (4, offsets),
            325: (4, byte_counts),
        }
    else:
        tags |= {273: (4, offsets), 278: (4, [rows_per_strip]), 279: (4, byte_counts)}
    fields = sorted(
        (tag, *field) for tag, field in (tags | (overrides or {})).items() if field
    )

    entries, overflow_data = b"", b""
    for tag, field_type, values in fields:
        data = struct.pack(f"{order}{len(values)}{_FORMATS[field_type]}", *values)
        if len(data) > 4:
            value_offset = ifd_offset + 6 + 12 * len(fields) + len(overflow_data)
            data, overflow_data = (
                struct.pack(f"{order}I", value_offset),
                overflow_data + data,
            )
        entries += struct.pack(f"{order}HHI4s", tag, field_type, len(values), data)
    header = (b"II" if order == "<" else b"MM") + struct.pack(
        f"{order}HI", 42, ifd_offset
    )
    return (
        header
        + b"".join(chunks)
        + struct.pack(f"{order}H", len(fields))
        + entries
        + bytes(4)
        + overflow_data
    )
