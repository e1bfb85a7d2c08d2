"""Land-cover maps ingested as blocks of 32 by 32 cells, each of which may have multiple versions."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, posexplode

from landreel.functions.numbers import floor_div
from landreel.functions.projection import EPSG_ALBERS
from landreel.operators.joins import Lookup
from landreel.operators.ranking import top_per_group
from landreel.operators.raster.grid import TILE_SIZE, Grid
from landreel.operators.raster.piece import TILE_KEY, Piece, with_nodata
from landreel.operators.raster.raster import (
    Batches,
    Raster,
    merge_consecutive_pieces,
    split_batches,
)
from landreel.runtime import spread

BLOCK_SCHEMA = "block_id bigint, map_year int, block_x int, block_y int, issued_at timestamp, cells array<int>"
BLOCK_SIZE = 32
BLOCK_CELLS = BLOCK_SIZE**2
BLOCK_KEY = ("map_year", "block_x", "block_y")

COVER_GRID = Grid(
    EPSG_ALBERS,
    x_min=-2_400_000.0,
    y_max=3_300_000.0,
    cell_width=30.0,
    cell_height=30.0,
)
HECTARES_PER_CELL = 0.09
# Developed land classes range from open space to high intensity.
FIRST_DEVELOPED, LAST_DEVELOPED = 21, 24
MAX_MAP_YEARS = 1000
MAX_SHUFFLED_VERSIONS = 16


def is_developed(classes: Column | np.ndarray) -> Column | np.ndarray:
    """Return true where the land-cover class is developed land."""
    return (classes >= FIRST_DEVELOPED) & (classes <= LAST_DEVELOPED)


def filter_by_year(df: DataFrame, *years: int) -> DataFrame:
    """Filter blocks or tiles to the given map years."""
    return df.filter(col("map_year").isin(*years))


def list_map_years(blocks: DataFrame) -> list[int]:
    """Return the distinct map years in ascending order."""
    years = blocks.select("map_year").distinct().take(MAX_MAP_YEARS + 1)
    if len(years) > MAX_MAP_YEARS:
        raise ValueError(f"The blocks name more than {MAX_MAP_YEARS} map years.")
    return sorted(row.map_year for row in years)


def get_latest_blocks(
    blocks: DataFrame, key_cols: Sequence[str] = BLOCK_KEY
) -> DataFrame:
    """Deduplicate blocks by key, keeping the entire latest version even if its cells are null."""
    return top_per_group(blocks, key_cols, [desc("block_id")], 1).drop("rank")


def get_newer_blocks(blocks: DataFrame, existing_blocks: DataFrame) -> DataFrame:
    """Return the latest version of each block if it is missing from, or newer than, ``existing_blocks``."""
    existing_ids = existing_blocks.select(*BLOCK_KEY, col("block_id").alias("held_id"))
    joined_df = get_latest_blocks(blocks).join(existing_ids, list(BLOCK_KEY), "left")
    return joined_df.filter("held_id IS NULL OR block_id > held_id").drop("held_id")


def explode_block_cells(latest_blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row of ``map_year``, ``cell_x``, ``cell_y`` and ``land_cover`` per non-null cell."""
    return (
        latest_blocks.select(*BLOCK_KEY, posexplode("cells").alias("at", "land_cover"))
        .filter(f"at < {BLOCK_CELLS} AND land_cover IS NOT NULL")
        .selectExpr(
            "map_year",
            f"block_x * {BLOCK_SIZE}L + at % {BLOCK_SIZE} AS cell_x",
            f"block_y * {BLOCK_SIZE}L + at DIV {BLOCK_SIZE} AS cell_y",
            "land_cover",
        )
    )


def get_latest_blocks_by_tile(blocks: DataFrame) -> DataFrame:
    """Like ``get_latest_blocks``, but also partition and sort by year and tile, in a single shuffle.

    A scan of only the key columns finds hot keys with many versions. Only those are deduplicated
    before the shuffle, to avoid partition skew.
    """
    version_counts = blocks.groupBy(*BLOCK_KEY).count()
    hot_keys = Lookup.of(
        version_counts.filter(col("count") > MAX_SHUFFLED_VERSIONS).drop("count")
    )
    pruned_df = hot_keys.onto(blocks, BLOCK_KEY, "left_anti").unionByName(
        get_latest_blocks(hot_keys.onto(blocks, BLOCK_KEY, "left_semi"))
    )
    tile_cols = {
        f"tile_{axis}": floor_div(col(f"block_{axis}"), TILE_SIZE // BLOCK_SIZE)
        for axis in "xy"
    }
    partition_key = ["map_year", *TILE_KEY]
    partitioned_df = spread(pruned_df.withColumns(tile_cols), *partition_key)
    latest_df = top_per_group(
        partitioned_df, [*partition_key, "block_x", "block_y"], [desc("block_id")], 1
    )
    return latest_df.sortWithinPartitions(*partition_key).select(
        *BLOCK_KEY, coalesce("cells", array()).alias("cells")
    )


def blocks_to_tiles(blocks: DataFrame, nodata_fill: int | None = None) -> Raster:
    """Merge the latest block versions into tiles on the map's native grid, labelled with their ``map_year``.

    If given, ``nodata_fill`` replaces NoData inside a block, to distinguish it from a missing block.
    """

    def read_pieces(batches: Batches) -> Iterator[Piece]:
        for batch in split_batches(batches):
            block_keys = zip(
                *(batch[name].to_pylist() for name in BLOCK_KEY), strict=True
            )
            cell_arrays = _to_square_arrays(batch["cells"], nodata_fill)
            for (year, x, y), values in zip(block_keys, cell_arrays, strict=True):
                yield Piece(x * BLOCK_SIZE, y * BLOCK_SIZE, values, {"map_year": year})

    blocks = Raster(get_latest_blocks_by_tile(blocks), read_pieces, {"map_year": "int"})
    return blocks.map_partitions(
        lambda pieces: merge_consecutive_pieces(pieces, ["map_year"])
    )


def _to_square_arrays(cell_lists: pa.ListArray, nodata_fill: int | None) -> np.ndarray:
    """Convert variable-length lists to square arrays, padding short lists and truncating long ones."""
    cells = pc.list_slice(
        cell_lists, 0, BLOCK_CELLS, return_fixed_size_list=True
    ).flatten()
    if nodata_fill is not None:
        cells = cells.cast(pa.int64()).fill_null(nodata_fill)
    has_data = cells.is_valid().to_numpy(zero_copy_only=False)
    return with_nodata(cells.fill_null(0).to_numpy(), has_data).reshape(
        -1, BLOCK_SIZE, BLOCK_SIZE
    )
