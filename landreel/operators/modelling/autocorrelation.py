"""Spatial autocorrelation of point data, measured as Moran's I per distance band."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    expr,
    try_divide,
    var_pop,
)

from landreel.operators.joins import Lookup
from landreel.runtime import spread, staged

# Grid cells with more sites than this are hashed into blocks of about this size and joined block by block.
BLOCK_SITES = 512
# Offsets to the cell itself and half of its neighbours. The other half are covered by symmetry.
_STEPS = ((0, 0), (1, -1), (1, 0), (1, 1), (0, 1))
_FARTHEST_SQUARE = 2**52


def compute_correlogram(
    points: DataFrame, values: Sequence[str], band_width: int = 150, bands: int = 5
) -> DataFrame:
    """Return one row per distance band with its ``band_end``, ``n_pairs`` and a ``<value>_moran`` per value column.

    Moran's I is the mean product of centred values over the band's point pairs, divided by the variance.
    It is null for a band with no pairs. Points must have finite ``x`` and ``y``. Coincident points are
    aggregated into one site before pairing, so pairs at distance zero are not counted in any band.
    """
    moments = points.agg(
        *[array(avg(name), var_pop(name)).alias(name) for name in values]
    ).first()
    centred_sums = [
        F.sum(col(name) - moments[name][0]).alias(f"sum_{name}") for name in values
    ]
    sites = staged(points.groupBy("x", "y").agg(count("*").alias("n"), *centred_sums))

    distance = expr("sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))")
    products = [
        F.sum(col(f"a.sum_{name}") * col(f"b.sum_{name}")).alias(name)
        for name in values
    ]
    band_sums = (
        _find_candidate_pairs(sites, bands * band_width)
        .filter(distance <= bands * band_width)
        .groupBy(ceil(distance / band_width).alias("id"))
        .agg(expr("sum(a.n * b.n) AS n_pairs"), *products)
    )
    moran_columns = [
        try_divide(name, col("n_pairs") * moments[name][1]).alias(f"{name}_moran")
        for name in values
    ]
    all_bands = (
        points.sparkSession.range(1, bands + 1)
        .join(band_sums, "id", "left")
        .fillna(0, ["n_pairs"])
    )
    return all_bands.select(
        expr(f"int(id * {band_width}) AS band_end"), "n_pairs", *moran_columns
    )


def _find_candidate_pairs(sites: DataFrame, max_distance: float) -> DataFrame:
    """Return each pair of sites ``a`` and ``b`` in the same or adjacent grid cells once.

    The result includes every pair within ``max_distance``.
    """
    # Pad the cell size so that rounding cannot put sites exactly max_distance apart in non-adjacent cells.
    cell_size = max_distance * (1 + 1e-6)
    cell_exprs = [
        f"least(greatest(floor({axis} / {cell_size}D), -{_FARTHEST_SQUARE}), {_FARTHEST_SQUARE}) AS square_{axis}"
        for axis in "xy"
    ]
    gridded_sites = sites.selectExpr("struct(*) AS site", *cell_exprs)
    cell_keys = ["square_x", "square_y"]
    block_count = ceil(count("*") / BLOCK_SITES).alias("blocks")
    dense_cells = Lookup.of(
        gridded_sites.groupBy(*cell_keys).agg(block_count).filter("blocks > 1")
    )
    block_key = "named_struct('x', square_x, 'y', square_y, 'block', pmod(xxhash64(site.x, site.y), ifnull(blocks, 1)))"
    blocked_sites = dense_cells.onto(gridded_sites, cell_keys, "left").selectExpr(
        "site", f"{block_key} AS own"
    )

    def replicate_to_neighbours(sign: int) -> DataFrame:
        offsets = ", ".join(
            f"struct({sign * dx} AS across, {sign * dy} AS up)" for dx, dy in _STEPS
        )
        with_offsets = blocked_sites.selectExpr("*", f"inline(array({offsets}))")
        neighbours = with_offsets.selectExpr(
            "site", "own", "own.x + across AS square_x", "own.y + up AS square_y"
        )
        return (
            dense_cells.onto(neighbours, cell_keys, "left")
            .withColumn("block", expr("explode(sequence(0, ifnull(blocks, 1) - 1))"))
            .selectExpr(
                "site",
                "own",
                "named_struct('x', square_x, 'y', square_y, 'block', block)",
            )
        )

    keys = ["block_a", "block_b"]
    left = replicate_to_neighbours(1).toDF("a", *keys)
    right = replicate_to_neighbours(-1).toDF("b", *reversed(keys))
    joined = spread(left, *keys).join(spread(right, *keys).hint("merge"), keys)
    return joined.filter(
        "a.x < b.x OR (a.x = b.x AND a.y < b.y) OR block_a.x != block_b.x OR block_a.y != block_b.y"
    )
