"""Land-cover raster queries: ingestion, reprojection, pyramids, areas of interest and development."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from landreel.operators.raster import cover
from landreel.operators.raster.development import MapPair, expected_development
from landreel.operators.raster.grid import DEFAULT_BBOX, DEFAULT_ZOOM
from landreel.operators.raster.piece import PIECE_SCHEMA
from landreel.operators.raster.summaries import class_totals, tile_checksums, tile_means
from landreel.plans import cover_layers, development, geotiff_layers, study_areas
from landreel.runtime import create_literal_df, new_scratch_path
from landreel.sources.tables import read_table
from landreel.storage.images import write_images
from landreel.storage.layers import TILE_KEY, Layer, read_window

EARLIER_YEAR, LATER_YEAR = 2001, 2011
# pyramid_refresh applies blocks issued at or after this timestamp as corrections.
REFRESH_TIME = "2024-07-01 00:00:00Z"


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_blocks")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raster_files")


def _read_study_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_areas")


def _read_map_pair(spark: SparkSession, data_dir: str) -> MapPair:
    return MapPair(_blocks(spark, data_dir), EARLIER_YEAR, LATER_YEAR)


def _union_yearly_tiles(spark: SparkSession, layers: dict[int, Layer]) -> DataFrame:
    yearly_tiles = [
        layer.tiles().withColumn("map_year", lit(year))
        for year, layer in layers.items()
    ]
    empty_df = create_literal_df(spark, [], f"map_year int, zoom int, {PIECE_SCHEMA}")
    return reduce(DataFrame.unionByName, yearly_tiles, empty_df)


def land_cover_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GeoTIFF zoom pyramid, masked to the default bounding box, and return tile checksums."""
    files = _files(spark, data_dir)
    catalogue_path = new_scratch_path(spark, "catalogue")
    layer = geotiff_layers.build_layer(
        files, catalogue_path, "area-of-interest", DEFAULT_BBOX
    )
    return tile_checksums(layer.tiles())


def raster_mosaic_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mosaic all GeoTIFF files into one unmasked Web Mercator zoom level and return tile checksums."""
    files = _files(spark, data_dir)
    catalogue_path = new_scratch_path(spark, "catalogue")
    layer = geotiff_layers.build_layer(
        files, catalogue_path, "mosaic", min_zoom=DEFAULT_ZOOM
    )
    return tile_checksums(layer.tiles().drop("zoom"))


def raster_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input file's readability, projection, dimensions, origin and storage format."""
    file_metadata = geotiff_layers.catalogue_files(
        _files(spark, data_dir), new_scratch_path(spark, "files")
    )
    georef_columns = [
        "epsg",
        "width",
        "height",
        "x_min",
        "y_max",
        "cell_width AS cell_size",
    ]
    return file_metadata.selectExpr(
        "file_id", "readable", *georef_columns, "compression", "layout", "nodata"
    )


def raster_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raster files and return cell totals by file and class."""
    pieces = geotiff_layers.ingest_files(
        _files(spark, data_dir), new_scratch_path(spark, "ingest")
    )
    totals = class_totals(pieces, "file_id")
    return totals.withColumnsRenamed({"x_sum": "column_sum", "y_sum": "row_sum"})


def raster_scene_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each file as georeferenced 256x256 windows, including empty ones, and return checksums."""
    windows = geotiff_layers.write_windows(
        _files(spark, data_dir), new_scratch_path(spark, "windows")
    )
    checksums = tile_checksums(windows.withColumn("size", struct("width", "height")))
    georef_columns = [
        "int(tile_x) AS window_x",
        "int(tile_y) AS window_y",
        "epsg",
        "x_min",
        "y_max",
        "size.*",
    ]
    return checksums.selectExpr(
        "file_id", *georef_columns, "pixels AS cells", "checksum"
    )


def cover_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the later map to Web Mercator and return one row per pixel."""
    pixels = cover_layers.mercator_cover(
        _blocks(spark, data_dir), LATER_YEAR, DEFAULT_ZOOM
    )
    return pixels.cells("px", "py", "land_cover")


def cover_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retile each year's blocks on the native grid, write the tiles and return their checksums."""
    blocks = _blocks(spark, data_dir)
    catalogue_path = new_scratch_path(spark, "catalogue")
    layers = cover_layers.for_each_year(
        cover_layers.store_tiles, blocks, catalogue_path
    )
    checksums = tile_checksums(_union_yearly_tiles(spark, layers).drop("zoom"))
    return checksums.withColumnRenamed("pixels", "cells")


def cover_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each year's map within the default bounding box."""
    return cover.cells_in_box(_blocks(spark, data_dir), DEFAULT_BBOX)


def cover_pyramid_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each year's full pyramid using a resumable build and return tile checksums."""
    blocks = _blocks(spark, data_dir)
    catalogue_path = new_scratch_path(spark, "catalogue")
    layers = cover_layers.for_each_year(
        cover_layers.complete_pyramid, blocks, catalogue_path
    )
    return tile_checksums(_union_yearly_tiles(spark, layers))


def pyramid_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the later map's pyramid and return tile checksums and changed-pixel counts."""
    blocks = _blocks(spark, data_dir)
    is_correction = expr(f"issued_at >= TIMESTAMP '{REFRESH_TIME}'")
    pyramid = cover_layers.RefreshablePyramid(
        spark, new_scratch_path(spark, "catalogue"), LATER_YEAR
    )
    pyramid.build(blocks.filter(~is_correction))
    changes = pyramid.refresh(blocks.filter(is_correction))
    checksums = tile_checksums(pyramid.layer.tiles())
    return checksums.join(changes, list(TILE_KEY), "left").fillna(0, ["changed_pixels"])


def layer_window_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every year's pyramid, then read back a window of the later map at one zoom level."""
    blocks = _blocks(spark, data_dir)
    catalogue_path = new_scratch_path(spark, "catalogue")
    if LATER_YEAR not in cover_layers.for_each_year(
        cover_layers.store_pyramid, blocks, catalogue_path
    ):
        return create_literal_df(spark, [], "px bigint, py bigint, land_cover int")
    return read_window(
        spark, catalogue_path, str(LATER_YEAR), DEFAULT_ZOOM - 1, DEFAULT_BBOX
    )


def layer_image_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the later map's pyramid as PNG files and return a summary of each decoded image."""
    output_path = new_scratch_path(spark, "images")
    layer = cover_layers.store_pyramid(
        _blocks(spark, data_dir), LATER_YEAR, output_path
    )
    return write_images(layer.tiles(), f"{output_path}/images")


def cover_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the maps to a 300 m modelling grid with each cell's dominant class and developed share."""
    return cover.aggregate_cover(_blocks(spark, data_dir))


def cover_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the land-cover transition matrix between the two map years."""
    return cover.compute_transition_matrix(
        _blocks(spark, data_dir), EARLIER_YEAR, LATER_YEAR
    )


def cover_change_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's persistence, gains and losses between the two map years."""
    return cover.compute_change_budget(
        _blocks(spark, data_dir), EARLIER_YEAR, LATER_YEAR
    )


def cover_at_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the earlier map against ground-truth observations."""
    cells = read_table(spark, data_dir, "land_cells")
    return cover.compute_confusion_matrix(cells, _blocks(spark, data_dir), EARLIER_YEAR)


def cover_map_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earlier map's producer's and user's accuracy per class against ground truth."""
    cells = read_table(spark, data_dir, "land_cells")
    return cover.map_accuracy(cells, _blocks(spark, data_dir), EARLIER_YEAR)


def area_cover_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return land-cover statistics for each study area's bounding box, per map year."""
    blocks = _blocks(spark, data_dir)
    areas = _read_study_areas(spark, data_dir)
    return study_areas.write_area_cover_stats(
        blocks, areas, new_scratch_path(spark, "areas")
    )


def area_outline_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the later map clipped to each study area's polygon and return totals by area and class."""
    blocks = _blocks(spark, data_dir)
    areas = _read_study_areas(spark, data_dir)
    clipped = study_areas.cut_outlines(
        blocks, LATER_YEAR, areas, new_scratch_path(spark, "cutouts")
    )
    return class_totals(clipped, "area_id")


def area_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a masked zoom pyramid of the later map for each study area and return tile checksums."""
    catalogue = study_areas.AreaCatalogue(spark, new_scratch_path(spark, "area-layers"))
    catalogue.build(
        _blocks(spark, data_dir), LATER_YEAR, _read_study_areas(spark, data_dir)
    )
    return tile_checksums(catalogue.tiles())


def change_observations_from_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the change label, land cover and distance to developed land of each undeveloped cell."""
    output_path = new_scratch_path(spark, "observations")
    return development.export_observations(_read_map_pair(spark, data_dir), output_path)


def developed_neighbourhood_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly layers of the developed share within 150 m of each cell and return tile statistics."""
    blocks = _blocks(spark, data_dir)
    catalogue_path = new_scratch_path(spark, "catalogue")
    layers = cover_layers.for_each_year(
        cover_layers.store_developed_shares, blocks, catalogue_path
    )
    means = tile_means(_union_yearly_tiles(spark, layers))
    return means.selectExpr(
        "map_year",
        "tile_x",
        "tile_y",
        "pixels AS cells",
        "mean AS mean_share",
        "checksum",
    )


def developed_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected patches of developed land with the amount of new development in each."""
    return _read_map_pair(spark, data_dir).patches()


def change_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected development per land-cover class over the next decade."""
    output_path = new_scratch_path(spark, "projection")
    return expected_development(
        development.project_development(_read_map_pair(spark, data_dir), output_path)
    )


def change_projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the next decade's projection cell by cell against the input GeoTIFF files."""
    map_pair = _read_map_pair(spark, data_dir)
    files = _files(spark, data_dir)
    return development.backtest_projection(
        map_pair, files, new_scratch_path(spark, "backtest")
    )


def change_risk_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a zoom pyramid of predicted change probabilities and return the mean risk per tile."""
    cells = read_table(spark, data_dir, "land_cells")
    layer = development.publish_risk_map(cells, new_scratch_path(spark, "catalogue"))
    means = tile_means(layer.tiles())
    return means.selectExpr(
        *TILE_KEY, "points AS n_cells", "pixels", "mean AS mean_risk"
    )
