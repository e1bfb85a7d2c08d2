"""Exact, unbounded Euclidean distance transform: the distance from each cell to the nearest *site* (target cell).

For a cell outside a tile, only the tile's *boundary* sites (the ``rim`` column) can be nearest: the
first and last site in each of its rows and columns. Tiles therefore exchange only boundaries, never
cells. A tile that contains a site needs only the boundaries of nearby tiles. A tile without one finds
its few candidate tiles by descending a spatial tree of the occupied tiles, with one join per level.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, struct

from landreel.operators.joins import Lookup, lookup_join
from landreel.operators.raster.grid import TILE_SIZE
from landreel.operators.raster.piece import TILE_KEY, Piece
from landreel.operators.raster.raster import Raster, Record, band, join_band
from landreel.runtime import materialize, materialize_with_metrics, spread

# Each level of the tree splits a node into 2**3 by 2**3 children.
_LEVEL_BITS = 3
# A cell is at most one tile diagonal from a site in its own tile; these offsets cover the tiles within that range.
_NEIGHBOUR_OFFSETS = [
    (x, y) for x in range(-2, 3) for y in range(-2, 3) if 0 < abs(x) + abs(y) < 4
]
_NODE_KEYS = ["node_x", "node_y"]
# Boundaries are processed in vertical strips this many tiles wide; the central strip contains all neighbours.
_STRIP_TILES = 5
_SAMPLING_STRIDE = 16
_FLOAT32_MAX_EXACT_INT = 2**24

SitePredicate = Callable[[np.ndarray], np.ndarray]


def cells_with_distance(
    tiles: DataFrame, is_site: SitePredicate, cell_size: float, **bands: DataFrame
) -> DataFrame:
    """Return one row per non-site cell with data. ``tiles`` must be materialized.

    The columns are ``cell_x``, ``cell_y``, ``land_cover``, the centre-to-centre ``distance`` to the
    nearest site (null if there are no sites), and the cell's class in each of the other tiled ``bands``.
    """
    band_names = list(bands)

    def compute_tile_distances(tile: Piece) -> list[np.ndarray]:
        site_mask = tile.has_data() & is_site(tile.values)
        non_site_mask = tile.has_data() & ~site_mask
        rows, columns = non_site_mask.nonzero()
        squared_dist = _squared_distance_to_nearest_site(tile, site_mask)[
            non_site_mask
        ].astype(float)
        band_pieces = [band(tile, name) for name in band_names]
        return [
            columns + tile.x0,
            rows + tile.y0,
            tile.values[non_site_mask],
            np.ma.masked_invalid(np.sqrt(squared_dist) * cell_size),
            *[
                np.ma.masked_equal(piece.values[non_site_mask], piece.nodata)
                for piece in band_pieces
            ],
        ]

    boundaries = spread(_get_candidate_boundaries(tiles, is_site), *TILE_KEY)
    boundaries_by_tile = boundaries.groupBy(*TILE_KEY).agg(
        collect_list(struct(*_NODE_KEYS, "rim")).alias("rims")
    )
    enriched_tiles = spread(tiles, *TILE_KEY)
    for name, band_tiles in bands.items():
        enriched_tiles = join_band(enriched_tiles, band_tiles, name)
    enriched_tiles = enriched_tiles.join(
        boundaries_by_tile.hint("merge"), list(TILE_KEY), "left"
    )
    schema = "cell_x bigint, cell_y bigint, land_cover int, distance double"
    return Raster.of(enriched_tiles).to_columns(
        compute_tile_distances, schema + "".join(f", {n} int" for n in band_names)
    )


def _get_candidate_boundaries(tiles: DataFrame, is_site: SitePredicate) -> DataFrame:
    """Pair each tile with the ``rim`` of every other tile (``node_x``, ``node_y``) that may hold a nearest site."""

    def extract_boundary(tile: Piece) -> list[Record]:
        padded_tile = tile.padded()
        boundary = _encode_site_boundary(
            padded_tile.has_data() & is_site(padded_tile.values)
        )
        return [{"node_x": tile.tile[0], "node_y": tile.tile[1], "rim": boundary}]

    boundaries, metrics = materialize_with_metrics(
        Raster.of(tiles).to_rows(
            extract_boundary, "node_x bigint, node_y bigint, rim binary"
        ),
        empty=expr("count_if(rim IS NULL)"),
        origin=expr("array(min(node_x), min(node_y))"),
        span=expr("greatest(max(node_x) - min(node_x), max(node_y) - min(node_y))"),
    )
    occupied_lookup = Lookup.of(boundaries.filter("rim IS NOT NULL"))
    query_tiles = boundaries.selectExpr(
        "node_x AS tile_x", "node_y AS tile_y", "rim IS NULL AS empty"
    )
    neighbour_exprs = [
        f"struct(tile_x + {x} AS node_x, tile_y + {y} AS node_y)"
        for x, y in _NEIGHBOUR_OFFSETS
    ]
    candidates = query_tiles.filter("NOT empty").selectExpr(
        *TILE_KEY, f"inline(array({', '.join(neighbour_exprs)}))"
    )
    if metrics["empty"] and occupied_lookup.count:
        empty_tile_candidates = _find_candidate_tiles(
            query_tiles.filter("empty"),
            occupied_lookup.rows,
            metrics["origin"],
            metrics["span"],
        )
        candidates = candidates.union(empty_tile_candidates)
    return occupied_lookup.onto(candidates, _NODE_KEYS)


def _find_candidate_tiles(
    query_tiles: DataFrame, occupied_tiles: DataFrame, origin: Sequence[int], span: int
) -> DataFrame:
    """For each query tile, find the occupied tiles that may hold the nearest site of any of its cells.

    A node is a square of tiles, identified by its first tile. It is pruned once its minimum distance
    exceeds the maximum distance to another occupied node.
    """
    origin_by_key = dict(zip(_NODE_KEYS, origin, strict=True))
    key_pairs = list(zip(_NODE_KEYS, TILE_KEY, strict=True))
    nodes = query_tiles.selectExpr(
        *TILE_KEY,
        *[
            f"bigint({start}) AS {node_key}"
            for node_key, start in origin_by_key.items()
        ],
    )
    for bits in reversed(range(0, span.bit_length(), _LEVEL_BITS)):
        node_size = 1 << bits
        node_key_exprs = [
            f"{node_key} - ({node_key} - {start}) % {node_size} AS {node_key}"
            for node_key, start in origin_by_key.items()
        ]
        for node_key in _NODE_KEYS:
            children = f"sequence({node_key}, {node_key} + {(node_size << _LEVEL_BITS) - node_size}, {node_size}L)"
            nodes = nodes.withColumn(node_key, expr(f"explode({children})"))
        min_deltas = ", ".join(
            f"greatest({n} - {t} - 1, {t} - {n} - {node_size}, 0)" for n, t in key_pairs
        )
        max_deltas = ", ".join(
            f"greatest({n} + {node_size} - {t}, {t} + 1 - {n})" for n, t in key_pairs
        )
        nodes = materialize(
            lookup_join(
                nodes,
                occupied_tiles.selectExpr(*node_key_exprs).distinct(),
                _NODE_KEYS,
                "left_semi",
            )
            .withColumn(
                "bound",
                expr(f"min(hypot({max_deltas}))").over(Window.partitionBy(*TILE_KEY)),
            )
            .filter(f"hypot({min_deltas}) <= bound")
            .select(*TILE_KEY, *_NODE_KEYS)
        )
    return nodes


def _encode_site_boundary(site_mask: np.ndarray) -> bytes | None:
    """Encode the flat indices of the first and last site in each row and column of a full tile; None if it has no sites."""
    boundary = np.zeros_like(site_mask)
    for rotations in range(4):
        rotated = np.rot90(site_mask, rotations)
        np.rot90(boundary, rotations)[
            np.arange(TILE_SIZE), rotated.argmax(axis=1)
        ] |= rotated.any(axis=1)
    return np.flatnonzero(boundary).astype(np.uint16).tobytes() or None


def _squared_distance_to_nearest_site(tile: Piece, site_mask: np.ndarray) -> np.ndarray:
    """Return each cell's squared distance to the nearest site in the tile or in its joined boundaries.

    The boundaries around an empty region can span the map, and each column with a site needs about
    15 KB of memory, so they are processed one strip at a time.
    """
    strips: dict[int, list[Record]] = {}
    for boundary in tile.labels["rims"] or []:
        strips.setdefault(
            (boundary["node_x"] - tile.tile[0] + _STRIP_TILES // 2) // _STRIP_TILES, []
        ).append(boundary)
    min_squared = squared_distances(
        site_mask, *_external_site_coords(tile, strips.pop(0, []))
    )
    for boundaries in strips.values():
        min_squared = np.minimum(
            min_squared,
            squared_distances(
                np.zeros_like(site_mask),
                *_external_site_coords(tile, boundaries),
                min_squared.max(),
            ),
        )
    return min_squared


def _external_site_coords(
    tile: Piece, boundaries: Sequence[Record]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode boundaries into site column and row indices, relative to the first cell of ``tile``."""
    columns = [np.empty(0, int)]
    rows = [np.empty(0, int)]
    for boundary in boundaries:
        row, column = np.divmod(
            np.frombuffer(boundary["rim"], np.uint16).astype(int), TILE_SIZE
        )
        columns.append(column + boundary["node_x"] * TILE_SIZE - tile.x0)
        rows.append(row + boundary["node_y"] * TILE_SIZE - tile.y0)
    return np.concatenate(columns), np.concatenate(rows)


def squared_distances(
    site_mask: np.ndarray,
    external_x: np.ndarray,
    external_y: np.ndarray,
    max_squared: float = np.inf,
) -> np.ndarray:
    """Return each cell's squared distance, in cells, to the nearest site in the mask or external to it.

    The first pass finds the nearest site within each occupied column; the second takes each cell's
    minimum across columns. A result above ``max_squared`` only guarantees that the true value exceeds it too.
    """
    height, width = site_mask.shape
    local_y, local_x = site_mask.nonzero()
    columns, column_idx = np.unique(
        np.concatenate([local_x, external_x]), return_inverse=True
    )
    if not columns.size:
        return np.full(site_mask.shape, np.inf)
    vertical = (
        _vertical_distances(column_idx, np.concatenate([local_y, external_y]), height)
        ** 2
    )
    horizontal = (columns[:, None] - np.arange(width)).astype(float) ** 2

    # Distances at a few sampled x positions give an upper bound on all others, limiting each column's search range.
    sample_xs = range(0, width, _SAMPLING_STRIDE)
    sampled_max = max(
        (vertical + horizontal[:, [x]]).min(axis=0).max() for x in sample_xs
    )
    upper_bound = min((np.sqrt(sampled_max) + _SAMPLING_STRIDE) ** 2, max_squared)
    in_range = horizontal + vertical.min(axis=1, keepdims=True) <= upper_bound
    starts = in_range.argmax(axis=1)
    counts = in_range.sum(axis=1)

    dtype = np.float32 if upper_bound < _FLOAT32_MAX_EXACT_INT else np.float64
    vertical, horizontal = vertical.astype(dtype), horizontal.astype(dtype)
    min_squared = np.full((width, height), np.inf, dtype)
    for column in np.flatnonzero(counts):
        span = slice(starts[column], starts[column] + counts[column])
        np.minimum(
            min_squared[span],
            horizontal[column, span, None] + vertical[column],
            out=min_squared[span],
        )
    return min_squared.T


def _vertical_distances(
    column_idx: np.ndarray, site_y: np.ndarray, height: int
) -> np.ndarray:
    """For each occupied column and row in ``range(height)``, return the distance to that column's nearest site."""
    shape = (column_idx.max() + 1, height + 2)
    indices = (column_idx, site_y.clip(-1, height) + 1)
    above = np.full(shape, -np.inf)
    below = np.full(shape, np.inf)
    np.maximum.at(above, indices, site_y.astype(float))
    np.minimum.at(below, indices, site_y.astype(float))
    rows = np.arange(height)
    distance_up = rows - np.maximum.accumulate(above, axis=1)[:, 1:-1]
    distance_down = np.minimum.accumulate(below[:, ::-1], axis=1)[:, -2:0:-1] - rows
    return np.minimum(distance_up, distance_down)
