"""Jobs that clip the land-cover maps to many areas of interest in one run."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from landreel.operators.ranking import with_share
from landreel.operators.raster.areas import (
    clip_to_boxes,
    count_classes_by_area,
    has_valid_bbox,
    has_valid_outline,
    clip_to_outlines,
)
from landreel.operators.raster.grid import DEFAULT_ZOOM, TILE_SIZE, mercator_grid
from landreel.operators.raster.piece import TILE_KEY
from landreel.operators.raster.resample import pyramid
from landreel.plans.cover_layers import mercator_cover
from landreel.plans.loading import quarantine_rows
from landreel.runtime import create_literal_df, run_concurrently
from landreel.sources.cover import (
    COVER_GRID,
    HECTARES_PER_CELL,
    blocks_to_tiles,
    filter_by_year,
)
from landreel.storage.table import Table, cluster_by_range, save_table


def _find_skipped_areas(areas: DataFrame, results: DataFrame) -> DataFrame:
    """Return the areas that have no results, with the reason each was skipped."""
    reason = (
        when(has_valid_bbox(), "no cells with data")
        .otherwise("invalid bounds")
        .alias("reason")
    )
    unmatched = areas.join(results.select("area_id").distinct(), "area_id", "left_anti")
    return unmatched.select("area_id", "area_name", reason)


def write_area_cover_stats(
    blocks: DataFrame, areas: DataFrame, output: str
) -> DataFrame:
    """Write land ``cover`` statistics for each area's bounding box and map year, and list the ``skipped`` areas."""
    tiles = blocks_to_tiles(blocks).frame()
    counts = count_classes_by_area(tiles, COVER_GRID, areas, "map_year")
    stats = counts.withColumn("hectares", col("cells") * HECTARES_PER_CELL)
    cover = save_table(
        with_share(stats, "cells", ["area_id", "map_year"]), f"{output}/cover"
    )
    quarantine_rows(_find_skipped_areas(areas, cover), f"{output}/skipped")
    return cover


def cut_outlines(
    blocks: DataFrame, year: int, areas: DataFrame, output: str
) -> DataFrame:
    """Clip a map to each area's outline, write the ``cutouts`` sorted by area, and list the ``skipped`` areas."""
    spark = blocks.sparkSession
    tiles = blocks_to_tiles(filter_by_year(blocks, year)).frame()
    clipped = cluster_by_range(
        clip_to_outlines(tiles, COVER_GRID, areas).frame(), "area_id", *TILE_KEY
    )
    invalid_areas = areas.filter(~has_valid_outline()).select("area_id", "area_name")
    cutouts = Table(spark, f"{output}/cutouts")
    run_concurrently(
        spark,
        lambda: cutouts.replace(
            clipped, lambda: {"grid": asdict(COVER_GRID), "map_year": year}
        ),
        lambda: quarantine_rows(invalid_areas, f"{output}/skipped"),
    )
    return cutouts.read()


class AreaCatalogue:
    """Stores a masked tile pyramid per area.

    A folder per area would create millions of small files, so all pyramids share one table that is
    upserted by area, and whose parts are sorted by zoom and area.
    """

    def __init__(self, spark: SparkSession, folder: str, zoom: int = DEFAULT_ZOOM):
        self._table = Table(
            spark, f"{folder}/tiles", key=["area_id"], partition_by=["zoom"]
        )
        self._skipped = Table(spark, f"{folder}/skipped", key=["area_id"])
        self._zoom = zoom

    def build(self, blocks: DataFrame, year: int, areas: DataFrame) -> None:
        """Replace the pyramids of the given areas only. Areas that produce no tiles are listed in ``skipped``."""
        grid = mercator_grid(self._zoom)
        # No need to merge the reprojected pieces before clipping: the final merge combines them.
        clipped = clip_to_boxes(
            mercator_cover(blocks, year, self._zoom).frame(), grid, areas
        )
        tiles = pyramid(clipped, self._zoom).merged().frame()
        self._table.upsert(
            tiles,
            removed=areas,
            describe=lambda: {"grid": asdict(grid), "tile_size": TILE_SIZE},
        )
        self._skipped.upsert(
            _find_skipped_areas(areas, self._table.around(areas)), removed=areas
        )

    def tiles(self, area_id: int | None = None, zoom: int | None = None) -> DataFrame:
        """Return the stored tiles, optionally filtered by area and zoom level."""
        if area_id is None:
            df = self._table.read()
        else:
            area_key = create_literal_df(
                self._table.spark, [(area_id,)], "area_id bigint"
            )
            df = self._table.around(area_key).filter(col("area_id") == area_id)
        return df if zoom is None else df.filter(col("zoom") == zoom)
