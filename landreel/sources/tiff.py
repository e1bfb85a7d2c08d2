"""Minimal TIFF 6.0 and GeoTIFF header parser for locating the strips or tiles of a land-cover file."""

import math
import struct
from dataclasses import dataclass
from enum import IntEnum
from itertools import batched

import numpy as np
import pyarrow as pa

from landreel.functions.projection import SUPPORTED_EPSG_CODES
from landreel.operators.raster.grid import Grid


class Tag(IntEnum):
    """The TIFF tags used by the parser."""

    WIDTH = 256
    HEIGHT = 257
    BITS_PER_SAMPLE = 258
    COMPRESSION = 259
    STRIP_OFFSETS = 273
    SAMPLES_PER_PIXEL = 277
    ROWS_PER_STRIP = 278
    STRIP_BYTE_COUNTS = 279
    PREDICTOR = 317
    TILE_WIDTH = 322
    TILE_HEIGHT = 323
    TILE_OFFSETS = 324
    TILE_BYTE_COUNTS = 325
    SAMPLE_FORMAT = 339
    PIXEL_SCALE = 33550
    TIE_POINT = 33922
    GEO_KEYS = 34735
    NODATA = 42113


# File signatures with their byte order, TIFF field types as NumPy dtypes, and compression codes.
_SIGNATURES = {b"II*\0": "<", b"MM\0*": ">"}
_FIELD_TYPES = {1: "u1", 2: "u1", 3: "u2", 4: "u4", 11: "f4", 12: "f8"}
_COMPRESSIONS = {1: "none", 8: "deflate", 32946: "deflate"}
# GeoTIFF key IDs for the projected and geographic coordinate reference systems.
_PROJECTED_KEY, _GEOGRAPHIC_KEY = 3072, 2048

Tags = dict[int, list]


class UnreadableFileError(Exception):
    """Raised when a file is not a supported GeoTIFF. The message gives the reason."""


@dataclass(frozen=True)
class TiffHeader:
    """A file's georeferencing and storage layout. A *chunk* is a strip or a tile, listed in row-major order."""

    grid: Grid
    width: int
    height: int
    compression: str
    layout: str
    nodata: int | None
    chunk_width: int
    chunk_height: int
    offsets: list[int]
    byte_counts: list[int]


def read_header(file: pa.NativeFile) -> TiffHeader:
    """Parse and validate the first image file directory (IFD) without reading pixel data."""
    _require(file.size(), "no content")
    byte_order = _SIGNATURES.get(file.read_at(4, 0))
    _require(byte_order, "not a classic TIFF file")
    try:
        header = _build_header(_read_tags(file, byte_order))
    except (LookupError, ValueError, TypeError) as error:
        raise UnreadableFileError(
            "the image directory is damaged or cut short"
        ) from error
    _validate_chunks(header, file.size())
    return header


def _require(condition: object, reason: str) -> None:
    if not condition:
        raise UnreadableFileError(reason)


def _read_tags(file: pa.NativeFile, byte_order: str) -> Tags:
    def read_range(start: int, size: int) -> bytes:
        if start + size > file.size():
            raise ValueError("The range lies beyond the end of the file.")
        return file.read_at(size, start)

    (ifd_offset,) = struct.unpack(f"{byte_order}I", read_range(4, 4))
    (n_entries,) = struct.unpack(f"{byte_order}H", read_range(ifd_offset, 2))
    tags = {}
    for tag, field_type, count, value_or_offset in struct.iter_unpack(
        f"{byte_order}HHI4s", read_range(ifd_offset + 2, 12 * n_entries)
    ):
        if tag in Tag:
            dtype = np.dtype(byte_order + _FIELD_TYPES[field_type])
            size = count * dtype.itemsize
            values = (
                value_or_offset
                if size <= 4
                else read_range(*struct.unpack(f"{byte_order}I", value_or_offset), size)
            )
            tags[tag] = np.frombuffer(values, dtype, count).tolist()
    return tags


def _build_header(tags: Tags) -> TiffHeader:
    sample_tags = (Tag.SAMPLES_PER_PIXEL, Tag.BITS_PER_SAMPLE, Tag.SAMPLE_FORMAT)
    _require(
        [tags.get(tag, [1]) for tag in sample_tags] == [[1], [8], [1]],
        "not one unsigned 8-bit band",
    )
    compression = _COMPRESSIONS.get(tags.get(Tag.COMPRESSION, [1])[0])
    _require(compression, "unsupported compression")
    _require(tags.get(Tag.PREDICTOR, [1]) == [1], "unsupported predictor")
    (width,), (height,) = tags[Tag.WIDTH], tags[Tag.HEIGHT]
    if Tag.TILE_OFFSETS in tags:
        layout = "tiles"
        chunk_shape = (tags[Tag.TILE_WIDTH][0], tags[Tag.TILE_HEIGHT][0])
        offsets, byte_counts = tags[Tag.TILE_OFFSETS], tags[Tag.TILE_BYTE_COUNTS]
    else:
        layout = "strips"
        chunk_shape = (width, min(tags.get(Tag.ROWS_PER_STRIP, [height])[0], height))
        offsets, byte_counts = tags[Tag.STRIP_OFFSETS], tags[Tag.STRIP_BYTE_COUNTS]
    sizes = (width, height, *chunk_shape)
    all_integers = all(
        isinstance(value, int) for value in (*sizes, offsets[0], byte_counts[0])
    )
    _require(
        all_integers and min(sizes) > 0 and max(sizes) < 2**31, "impossible image size"
    )
    return TiffHeader(
        _parse_grid(tags),
        width,
        height,
        compression,
        layout,
        _parse_nodata(tags),
        *chunk_shape,
        offsets,
        byte_counts,
    )


def _parse_grid(tags: Tags) -> Grid:
    _require(
        {Tag.PIXEL_SCALE, Tag.TIE_POINT, Tag.GEO_KEYS} <= tags.keys(),
        "not georeferenced",
    )
    _require(len(tags[Tag.TIE_POINT]) == 6, "not exactly one tie point")
    entries = batched(tags[Tag.GEO_KEYS][4:], 4)
    geo_keys = {
        key: value for key, tag_location, _, value in entries if tag_location == 0
    }
    epsg = geo_keys.get(_PROJECTED_KEY, geo_keys.get(_GEOGRAPHIC_KEY))
    _require(epsg in SUPPORTED_EPSG_CODES, f"unsupported coordinate system {epsg}")
    cell_width, cell_height = tags[Tag.PIXEL_SCALE][:2]
    column, row, _, x, y, _ = tags[Tag.TIE_POINT]
    geotransform = (
        x - column * cell_width,
        y + row * cell_height,
        cell_width,
        cell_height,
    )
    is_valid = (
        all(map(math.isfinite, geotransform)) and cell_width > 0 and cell_height > 0
    )
    _require(is_valid, "impossible pixel scale or tie point")
    return Grid(int(epsg), *map(float, geotransform))


def _parse_nodata(tags: Tags) -> int | None:
    """Return the declared nodata value, or None if it is missing, not an integer or out of range."""
    try:
        value = float(bytes(tags.get(Tag.NODATA, [])).rstrip(b"\0"))
    except ValueError:
        return None
    return int(value) if value.is_integer() and abs(value) < 2**31 else None


def _validate_chunks(header: TiffHeader, file_size: int) -> None:
    n_chunk_rows = math.ceil(header.height / header.chunk_height)
    n_chunks = n_chunk_rows * math.ceil(header.width / header.chunk_width)
    _require(
        len(header.offsets) == len(header.byte_counts) == n_chunks,
        "strips or tiles are missing",
    )
    _require(
        np.add(header.offsets, header.byte_counts).max() <= file_size,
        "the file is cut short",
    )
    if header.compression == "none":
        required_bytes = np.full(n_chunks, header.chunk_width * header.chunk_height)
        if header.layout == "strips":
            required_bytes[-1] = header.width * (
                header.height - (n_chunk_rows - 1) * header.chunk_height
            )
        _require(
            (required_bytes <= header.byte_counts).all(), "a strip or tile is too short"
        )
