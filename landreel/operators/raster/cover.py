"""Analyses of land-cover blocks on their native grid: masking, downsampling and cross-tabulation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    pmod,
    size,
    when,
)

from landreel.functions.numbers import finite_or_null, floor_div
from landreel.operators.ranking import with_share
from landreel.operators.raster.grid import Box
from landreel.operators.raster.resample import mask
from landreel.sources.cover import (
    BLOCK_CELLS,
    BLOCK_SIZE,
    COVER_GRID,
    HECTARES_PER_CELL,
    BLOCK_KEY,
    explode_block_cells,
    blocks_to_tiles,
    get_latest_blocks,
    get_latest_blocks_by_tile,
    is_developed,
    filter_by_year,
)

_BLOCK_KEYS = ["block_x", "block_y"]


def cells_in_box(blocks: DataFrame, bbox: Box) -> DataFrame:
    """Return the current cells whose centre lies in the bounding box, reading only nearby blocks."""
    nearby_blocks = blocks.filter(
        COVER_GRID.around(bbox).coarsened(BLOCK_SIZE).condition(*_BLOCK_KEYS)
    )
    return mask(blocks_to_tiles(nearby_blocks), COVER_GRID, bbox).cells(
        "cell_x", "cell_y", "land_cover"
    )


def aggregate_cover(blocks: DataFrame, factor: int = 10) -> DataFrame:
    """Downsample the current maps to coarse cells of ``factor`` by ``factor`` cells.

    Each coarse cell has its count of cells with data, their most frequent class (the lowest on ties)
    and their developed share. Neighbouring blocks are in the same partition, so most coarse cells are
    fully aggregated before the shuffle.
    """
    coarse_coords = [
        floor_div(col(f"cell_{axis}"), factor).alias(f"coarse_{axis}") for axis in "xy"
    ]
    developed_count = F.sum(
        when(is_developed(col("land_cover")), col("count")).otherwise(0)
    )
    return (
        explode_block_cells(get_latest_blocks_by_tile(blocks))
        .groupBy("map_year", *coarse_coords, "land_cover")
        .count()
        .groupBy("map_year", "coarse_x", "coarse_y")
        .agg(
            expr("int(sum(count)) AS data_cells"),
            # Pack count and class into one bigint ordering key; a struct would force a sort-based aggregate.
            expr("max_by(land_cover, shiftleft(count, 32) - land_cover) AS land_cover"),
            (developed_count / F.sum("count")).alias("developed_share"),
        )
    )


def compute_transition_matrix(
    blocks: DataFrame, earlier_year: int, later_year: int
) -> DataFrame:
    """Return the cell count, hectares and share of the earlier class per class pair; null means NoData."""
    class_cols = [f"class_{earlier_year}", f"class_{later_year}"]
    # Deduplicate to the latest block versions on the join key, so the join needs no extra shuffle.
    earlier_blocks, later_blocks = (
        get_latest_blocks(filter_by_year(blocks, year), _BLOCK_KEYS).select(
            *_BLOCK_KEYS, col("cells").alias(name)
        )
        for year, name in zip((earlier_year, later_year), class_cols, strict=True)
    )
    counts = (
        earlier_blocks.join(later_blocks, _BLOCK_KEYS, "full")
        .withColumn("at", expr(f"explode(sequence(0, {BLOCK_CELLS - 1}))"))
        .groupBy(*[get(name, "at").alias(name) for name in class_cols])
        .agg(count("*").alias("cells"))
        .dropna(how="all", subset=class_cols)
        .withColumn("hectares", col("cells") * HECTARES_PER_CELL)
    )
    return with_share(counts, "cells", class_cols[:1])


def _marginal_totals(
    crosstab: DataFrame, first_col: str, second_col: str, count_col: str
) -> DataFrame:
    """Return the marginal totals (``as_first``, ``as_second``) and diagonal (``as_both``) per ``land_cover``."""
    stack_expr = f"""stack(2, {first_col}, {count_col}, 0L, if({first_col} = {second_col}, {count_col}, 0), {second_col}, 0L, {count_col}, 0L)
                AS (land_cover, as_first, as_second, as_both)"""
    totals = [F.sum(name).alias(name) for name in ("as_first", "as_second", "as_both")]
    return (
        crosstab.dropna(subset=[first_col, second_col])
        .selectExpr(stack_expr)
        .groupBy("land_cover")
        .agg(*totals)
    )


def compute_change_budget(
    blocks: DataFrame, earlier_year: int, later_year: int
) -> DataFrame:
    """Compute each class's persistence, gain and loss over the cells with data in both years.

    ``swapped`` is the change excluded from the net figure: losses offset by gains in other locations.
    """
    transitions = compute_transition_matrix(blocks, earlier_year, later_year)
    return _marginal_totals(transitions, *transitions.columns[:2], "cells").selectExpr(
        "land_cover",
        "as_both AS kept",
        "as_second - as_both AS gained",
        "as_first - as_both AS lost",
        "as_second - as_first AS net_change",
        "2 * (least(as_first, as_second) - as_both) AS swapped",
    )


def compute_confusion_matrix(
    points: DataFrame, blocks: DataFrame, year: int
) -> DataFrame:
    """Count points (``x``, ``y``, ``land_cover``) by their ``observed`` class and the ``mapped`` class.

    Points are pre-aggregated per cell, so each block joins to a bounded number of rows however skewed
    the points are.
    """
    x, y = COVER_GRID.position(col("x"), col("y"), COVER_GRID.epsg)
    cell_x = floor(finite_or_null(x))
    cell_y = floor(finite_or_null(y))
    cell_index = pmod(cell_y, BLOCK_SIZE) * BLOCK_SIZE + pmod(cell_x, BLOCK_SIZE)
    cell_counts = points.groupBy(
        floor_div(cell_x, BLOCK_SIZE).alias("block_x"),
        floor_div(cell_y, BLOCK_SIZE).alias("block_y"),
        cell_index.cast("int").alias("at"),
        col("land_cover").alias("observed"),
    ).count()
    # Force a sort-merge join: the arrays compress so well that their on-disk size would trigger an oversized broadcast.
    latest_blocks = (
        get_latest_blocks(filter_by_year(blocks, year))
        .select(*_BLOCK_KEYS, "cells")
        .hint("merge")
    )
    counts = (
        cell_counts.join(latest_blocks, _BLOCK_KEYS, "left")
        .groupBy("observed", get("cells", "at").alias("mapped"))
        .agg(F.sum("count").alias("n_cells"))
    )
    return with_share(counts, "n_cells", ["observed"])


def map_accuracy(points: DataFrame, blocks: DataFrame, year: int) -> DataFrame:
    """Compute per-class map accuracy over the points that have both an observed and a mapped class.

    Producer's accuracy (recall) is the share of observed cells that are mapped correctly. User's
    accuracy (precision) is the share of mapped cells that match the ground truth.
    """
    return _marginal_totals(
        compute_confusion_matrix(points, blocks, year), "observed", "mapped", "n_cells"
    ).selectExpr(
        "land_cover",
        "as_first AS n_observed",
        "as_second AS n_mapped",
        "try_divide(as_both, as_first) AS producers_accuracy",
        "try_divide(as_both, as_second) AS users_accuracy",
    )


def summarise_blocks(latest_blocks: DataFrame) -> DataFrame:
    """Return the ``block_id``, ``data_cells`` and ``developed_cells`` of each block of a current map."""
    cells = F.slice(coalesce("cells", array()), 1, BLOCK_CELLS)
    return latest_blocks.select(
        *BLOCK_KEY,
        "block_id",
        size(array_compact(cells)).cast("bigint").alias("data_cells"),
        size(F.filter(cells, is_developed)).cast("bigint").alias("developed_cells"),
    )
