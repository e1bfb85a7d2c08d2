"""Jobs that validate, ingest and tile GeoTIFF files. Unreadable files are quarantined and never fail a job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from landreel.operators.joins import lookup_join
from landreel.operators.ranking import with_running_totals
from landreel.operators.raster.grid import DEFAULT_ZOOM, Box, mercator_grid
from landreel.operators.raster.resample import mask, mosaic, pyramid
from landreel.plans.loading import quarantine_rows
from landreel.runtime import staged, run_concurrently
from landreel.sources.geotiff import decode_files, build_file_catalogue
from landreel.sources.tables import max_batch_bytes
from landreel.storage.layers import Layer
from landreel.storage.table import Table, save_table

SCENE_PARTITIONS = 100


def catalogue_files(files: DataFrame, output: str) -> DataFrame:
    """Write the ``catalogue`` of all files, and list the ``unreadable`` ones with the failure reason."""
    catalogue = save_table(build_file_catalogue(files), f"{output}/catalogue")
    unreadable = catalogue.filter("NOT readable").select(
        "file_id", "file_name", "reason"
    )
    quarantine_rows(unreadable, f"{output}/unreadable")
    return catalogue


def ingest_files(
    files: DataFrame, output: str, batch_bytes: int | None = None
) -> DataFrame:
    """Append each unprocessed file to either ``cells`` or ``quarantine``, and return ``cells``.

    Files are committed in batches of about ``batch_bytes``, by default 1 GiB per core. Each file is
    committed atomically, so an interrupted run loses at most its current batch, and the next run
    processes only the files that are in neither table.
    """
    spark = files.sparkSession
    cells = Table(spark, f"{output}/cells")
    quarantine = Table(spark, f"{output}/quarantine")
    for table in (cells, quarantine):
        if table.exists():
            processed_ids = table.read().select("file_id").distinct()
            files = lookup_join(files, processed_ids, "file_id", "left_anti")
    for batch in _split_into_waves(files, batch_bytes or max_batch_bytes(spark)) or [
        files
    ]:
        decoded = decode_files(batch)
        run_concurrently(
            spark,
            partial(cells.append, decoded.pieces),
            partial(quarantine.append, decoded.unreadable),
        )
    return cells.read()


def _split_into_waves(files: DataFrame, batch_bytes: int) -> list[DataFrame]:
    """Split the files into batches by ``file_id`` range, so that each batch's scan can skip the other files."""
    size_expr = (
        "file_bytes"
        if "file_bytes" in files.columns
        else "ifnull(length(content), 0) AS file_bytes"
    )
    running_totals = with_running_totals(
        staged(files.selectExpr("file_id", size_expr)), [], ["file_id"], ["file_bytes"]
    )
    batches = running_totals.groupBy(
        expr(f"(file_bytes_so_far - file_bytes) div {batch_bytes} AS wave")
    )
    id_ranges = sorted(batches.agg(F.min("file_id"), F.max("file_id")).collect())
    return [
        files.filter(col("file_id").between(min_id, max_id))
        for _, min_id, max_id in id_ranges
    ]


def write_windows(
    files: DataFrame, output: str, num_partitions: int = SCENE_PARTITIONS
) -> DataFrame:
    """Write each file as tile-sized ``windows`` on its native grid, and list the ``unreadable`` files."""
    decoded = decode_files(files)
    windows, _ = run_concurrently(
        files.sparkSession,
        lambda: save_table(decoded.windows(num_partitions), f"{output}/windows"),
        lambda: quarantine_rows(decoded.unreadable, f"{output}/unreadable"),
    )
    return windows


def build_layer(
    files: DataFrame,
    catalogue_dir: str,
    name: str,
    bbox: Box | None = None,
    zoom: int = DEFAULT_ZOOM,
    min_zoom: int = 0,
) -> Layer:
    """Mosaic the files into one Web Mercator layer with zoom levels from ``zoom`` down to ``min_zoom``.

    Where files overlap, the highest ``file_id`` with data takes precedence. If ``bbox`` is given, the layer
    is masked to it and distant data is skipped before reprojection. Unreadable files go to ``unreadable/<name>``.
    """
    spark = files.sparkSession
    grid = mercator_grid(zoom)
    levels = range(min_zoom, zoom + 1)
    layer = Layer(spark, catalogue_dir, name)
    decoded = decode_files(files, within=bbox)
    pieces = mosaic(decoded.raster, grid)
    if bbox is not None:
        pieces = mask(pieces, grid, bbox)
    tiles = pyramid(pieces, zoom, levels).merged(precedence=["file_id"])
    run_concurrently(
        spark,
        lambda: layer.write(tiles.frame(), grid, levels),
        lambda: quarantine_rows(
            decoded.unreadable, f"{catalogue_dir}/unreadable/{name}"
        ),
    )
    return layer
