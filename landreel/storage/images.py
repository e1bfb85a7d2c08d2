"""Export a zoom pyramid as ``<zoom>/<column>/<row>.png`` images for a tile server."""

import json
import uuid
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from landreel.operators.raster.piece import Piece
from landreel.operators.raster.raster import Raster, Record
from landreel.storage.files import Folder
from landreel.storage.png import decode_png, encode_png
from landreel.storage.streams import resolve_uri
from landreel.storage.versions import new_version

# Colours of the land-cover classes: blue water, red development, green forest, yellow farmland.
CLASS_COLOURS = {
    11: 0x3B6FB6,
    21: 0xF2C9C0,
    22: 0xE8968A,
    23: 0xD4483B,
    24: 0x8F1D18,
    31: 0xB5AFA5,
    41: 0x6BAF5E,
    42: 0x20663A,
    43: 0xA9C98B,
    52: 0xC7B57A,
    71: 0xE6E8BF,
    81: 0xE0D84E,
    82: 0xB07A32,
    90: 0xB9DAE8,
    95: 0x66A3B8,
}
MAX_CLASSES = 2**16
# An odd step cycles through all 24-bit colours, and this value keeps successive colours far apart.
_COLOUR_STEP = 0x9E3779
_OPAQUE = 0xFF
_INDEX_SCHEMA = "zoom int, tile_x bigint, tile_y bigint, opaque_pixels bigint, colours int, n_bytes bigint"


def build_legend(tiles: DataFrame) -> dict[int, int]:
    """Map each class present in the tiles to a unique RGB colour."""
    classes_df = Raster.of(tiles).to_columns(
        lambda tile: [np.unique(tile.values[tile.has_data()])], "class int"
    )
    classes = sorted(row[0] for row in classes_df.distinct().take(MAX_CLASSES + 1))
    if len(classes) > MAX_CLASSES:
        raise ValueError(
            f"A layer with more than {MAX_CLASSES} values is not a map of classes."
        )
    generated_colours = (n * _COLOUR_STEP % 2**24 for n in count(1))
    fallback_colours = (
        colour for colour in generated_colours if colour not in CLASS_COLOURS.values()
    )
    return {
        value: CLASS_COLOURS.get(value) or next(fallback_colours) for value in classes
    }


def write_images(tiles: DataFrame, path: str) -> DataFrame:
    """Publish the tile images, ``legend.json`` and an image ``index``, and return the index.

    Each task writes its images and reads them back to compute the statistics for the index.
    """
    spark = tiles.sparkSession
    legend = build_legend(tiles)
    with new_version(spark, path) as version_path:
        folder = Folder(spark, version_path)
        folder.create(
            "legend.json", json.dumps({c: f"#{rgb:06x}" for c, rgb in legend.items()})
        )
        uri = folder.uri
        index_df = Raster.of(tiles).to_rows(
            lambda tile: [_write_image(tile, legend, uri)], _INDEX_SCHEMA
        )
        index_df.write.parquet(f"{version_path}/index")
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{version_path}/index")


def _render_tile(tile: Piece, legend: dict[int, int]) -> bytes:
    values = tile.padded().values
    classes = np.unique(values)
    colours = [
        0 if c == tile.nodata else legend[c] << 8 | _OPAQUE for c in classes.tolist()
    ]
    return encode_png(np.searchsorted(classes, values), np.array(colours))


def _write_image(tile: Piece, legend: dict[int, int], uri: str) -> Record:
    zoom, (tile_x, tile_y) = tile.labels["zoom"], tile.tile
    filesystem, root = resolve_uri(uri)
    column_dir = f"{root}/{zoom}/{tile_x}"
    filesystem.create_dir(column_dir)
    # Retried or speculative tasks write the same bytes; renaming a temp file prevents interleaved writes.
    temp_path = f"{column_dir}/.{uuid.uuid4().hex}"
    final_path = f"{column_dir}/{tile_y}.png"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(_render_tile(tile, legend))
    filesystem.move(temp_path, final_path)

    with filesystem.open_input_stream(final_path) as stream:
        image = stream.read()
    pixels = decode_png(image)
    opaque_pixels = pixels[pixels & _OPAQUE == _OPAQUE]
    stats = {
        "opaque_pixels": opaque_pixels.size,
        "colours": np.unique(opaque_pixels).size,
        "n_bytes": len(image),
    }
    return {"zoom": zoom, "tile_x": tile_x, "tile_y": tile_y, **stats}
