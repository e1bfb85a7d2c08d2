"""Aggregate co-ratings into the per-pair sums from which every similarity metric is derived.

The input is a table of rating matrix *cells*: one row per ``group_id`` and ``item_id`` with the rating
count ``n``, their ``total`` and the sum of their ``squares``. Usually a group is a user and an item a
movie. Pre-aggregating into cells collapses any number of duplicate ratings into one row.

The output has one row per pair, ``item_a < item_b``, with ``strength`` (the number of co-ratings)
and ``sum_x``, ``sum_y``, ``sum_xx``, ``sum_yy`` and ``sum_xy``, where x is the rating of ``item_a``. If the cells
include ``lowest`` and ``highest``, the output also has ``min_x``, ``min_y``, ``max_x`` and ``max_y``.
"""

from collections.abc import Callable, Sequence
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    every,
    lit,
    sort_array,
    struct,
    when,
)

from landreel.operators.grouping import aggregate_by_key
from landreel.operators.joins import Lookup, lookup_join
from landreel.runtime import (
    bounded_scans,
    materialize_with_metrics,
    observed,
    spread,
    staged,
    task_count,
)

# Larger groups are split into blocks of about this many items and paired block by block.
BLOCK_ITEMS = 256
# Number of most frequent items treated as hot keys. Any other item has less than 1 / HITS of the cells.
HITS = 256
# Tasks buffer the partner arrays they shuffle. This many array entries are about the size of one row.
ENTRIES_PER_ROW = 8

PAIR = ("item_a", "item_b")
SUMS = ("strength", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
CELL_VALUES = ("item_id", "n", "total", "squares")
_CELL_KEY = {"user_id": "group_id", "movie_id": "item_id"}
_EXTREMES = {"lowest": "min", "highest": "max"}
# Defaults for a cell with a single rating in half-star steps, derived from the one-byte ``halves``. Matching values are
# shuffled as nulls to save space; others are shuffled in full. Each expression may depend on earlier ones.
_USUAL = {
    "total": "CAST({side}halves / 2 AS {kind})",
    "n": "1",
    "squares": "{side}total * {side}total",
    "lowest": "{side}total",
    "highest": "{side}total",
}


def _cell_aggregates(extremes: bool = False) -> list[Column]:
    return [
        F.expr("count(*) AS n"),
        F.expr("sum(rating) AS total"),
        F.expr("sum(rating * rating) AS squares"),
        *[
            F.expr(f"{agg_func}(rating) AS {name}")
            for name, agg_func in _EXTREMES.items()
            if extremes
        ],
    ]


def aggregate_ratings(
    ratings: DataFrame, extremes: bool = False, like: DataFrame | None = None
) -> DataFrame:
    """Aggregate ratings into cells, with users as groups and movies as items. See ``aggregate_by_key`` for ``like``."""
    return aggregate_by_key(
        ratings, list(_CELL_KEY), *_cell_aggregates(extremes), like=like
    ).withColumnsRenamed(_CELL_KEY)


def stage_rating_cells(
    ratings: DataFrame, extremes: bool = False, like: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``ratings`` into cells and stage them, since the pairing functions read them repeatedly."""
    cells = aggregate_by_key(
        ratings, list(_CELL_KEY), *_cell_aggregates(extremes), like=like, store=staged
    )
    return cells.withColumnsRenamed(_CELL_KEY)


def scans_cells(pairing: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a pairing function so that it scans the staged cells in tasks of bounded size."""

    @wraps(pairing)
    def wrapper(cells: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with bounded_scans(cells.sparkSession, cells.count()):
            return pairing(cells, *args, **kwargs)

    return wrapper


def cell_value_columns(cells: DataFrame) -> list[str]:
    """Return the names of the cell columns to retain during pairing."""
    return [*CELL_VALUES, *[name for name in _EXTREMES if name in cells.columns]]


def cosine_similarity() -> Column:
    """The cosine over co-raters only, or 0 where one side has no length."""
    return F.expr("coalesce(try_divide(sum_xy, sqrt(sum_xx) * sqrt(sum_yy)), 0D)")


def with_other_prefix(cells: DataFrame, *keys: str) -> DataFrame:
    """Prefix all columns except the join ``keys`` with ``other_``."""
    return cells.toDF(
        *[name if name in keys else f"other_{name}" for name in cells.columns]
    )


def co_rating_terms(joined: DataFrame, *more: str) -> DataFrame:
    """Compute the contribution of each cell and its joined ``other_`` cell to their pair's sums."""

    def order_by_item_id(
        own_expr: str, other_expr: str, alias_a: str, alias_b: str
    ) -> list[str]:
        return [
            f"if(item_id < other_item_id, {own_expr}, {other_expr}) AS {alias_a}",
            f"if(item_id < other_item_id, {other_expr}, {own_expr}) AS {alias_b}",
        ]

    min_max_exprs = [
        expr
        for name, agg_func in _EXTREMES.items()
        if name in joined.columns
        for expr in order_by_item_id(
            name, f"other_{name}", f"{agg_func}_x", f"{agg_func}_y"
        )
    ]
    return joined.selectExpr(
        *order_by_item_id("item_id", "other_item_id", *PAIR),
        "n * other_n AS strength",
        *order_by_item_id("total * other_n", "other_total * n", "sum_x", "sum_y"),
        *order_by_item_id("squares * other_n", "other_squares * n", "sum_xx", "sum_yy"),
        "total * other_total AS sum_xy",
        *min_max_exprs,
        *more,
    )


def sum_pair_terms(terms: DataFrame, *partition_columns: str) -> DataFrame:
    """Aggregate terms or partial sums by pair. Pass the input's ``partition_columns`` to avoid a shuffle."""
    value_columns = terms.drop(*PAIR, *partition_columns).columns
    agg_funcs = {
        name: name[:3] if name[:3] in ("min", "max") else "sum"
        for name in value_columns
    }
    aggregates = [
        F.expr(f"{agg_func}({name}) AS {name}") for name, agg_func in agg_funcs.items()
    ]
    return (
        terms.groupBy(*PAIR, *partition_columns)
        .agg(*aggregates)
        .drop(*partition_columns)
    )


def find_large_groups(cells: DataFrame, min_items: int) -> Lookup:
    """Return a lookup of the ``items`` count for each group with more than ``min_items``."""
    group_sizes = cells.groupBy("group_id").agg(count("*").alias("items"))
    return Lookup.of(group_sizes.filter(col("items") > min_items))


def join_within_groups(
    sized_cells: DataFrame,
    block_items: int = BLOCK_ITEMS,
    left_side: Column | None = None,
    work: float = 0,
) -> DataFrame:
    """Self-join cells within each group in blocks of bounded size, prefixing the right side with ``other_``.

    ``items`` is the size of a cell's group, or null for a small group. To avoid skew, a large group is hashed
    into blocks and each pair of blocks gets its own join key. No key then holds much more than
    two blocks, and the work for a large group is distributed across all tasks. ``left_side`` filters the
    left side of the join, and ``work`` is the expected row count.
    """
    join_keys = ("group_id", "low", "high")
    values = [name for name in sized_cells.columns if name not in ("group_id", "items")]
    replicated = (
        sized_cells.withColumn(
            "blocks", F.expr(f"int(coalesce(ceil(items / {block_items}), 1))")
        )
        .withColumn("block", F.expr("pmod(hash(item_id), blocks)"))
        .withColumn("met", F.expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            "group_id",
            "least(block, met) AS low",
            "greatest(block, met) AS high",
            "block",
            *values,
        )
    )
    replicated = spread(replicated, *join_keys, work=work)
    left = replicated if left_side is None else replicated.filter(left_side)
    joined = left.join(
        with_other_prefix(replicated, *join_keys).hint("merge"), list(join_keys)
    )
    return joined.filter("low = high OR block != other_block")


def find_hits(cells: DataFrame) -> tuple[list[int], int]:
    """Return the ids of the hot items (the ``HITS`` most frequent) and the total cell count."""
    item_counts, metrics = materialize_with_metrics(
        cells.groupBy("item_id").count(), cells=F.sum("count")
    )
    hot_items = item_counts.orderBy(desc("count"), "item_id").take(HITS)
    return [row.item_id for row in hot_items], metrics["cells"] or 0


def pair_owner(hot_item_ids: Sequence[int]) -> Column:
    """Return the item whose task aggregates a pair: the lower id, unless only that item is hot."""
    return when(
        col("item_a").isin(hot_item_ids) & ~col("item_b").isin(hot_item_ids),
        col("item_b"),
    ).otherwise(col("item_a"))


def sum_over_pairs(
    sized_cells: DataFrame,
    terms_fn: Callable[..., DataFrame],
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Aggregate the output of ``terms_fn`` by item pair across all groups. It is called like ``co_rating_terms``.

    Co-ratings are never shuffled as individual rows. Each cell is shuffled to its item's task with an array of
    its partners, and that task fully aggregates the pairs the item owns (the "stripes" pattern of Lin and Dyer,
    2010). The task count scales with the number of co-ratings. To avoid skew, hot items own only their few pairs
    with each other, and those are pre-aggregated map-side, so no task receives all the cells of a hot item.
    """
    sized_cells = sized_cells.filter("group_id IS NOT NULL AND item_id IS NOT NULL")
    sized_cells = sized_cells.withColumn(
        "halves", F.expr("try_cast(total * 2D AS tinyint)")
    )
    values = sized_cells.drop("group_id", "items", "item_id").columns
    has_long_ids = dict(sized_cells.dtypes)["item_id"] == "bigint"
    block_arrays, observation = observed(
        _build_block_arrays(sized_cells, values, block_items),
        work=F.expr("sum(pow(size(item_id), 2) * blocks / 2)"),
        ids_fit=every(
            F.expr(
                "forall(item_id, id -> try_cast(id AS int) IS NOT NULL)"
                if has_long_ids
                else "false"
            )
        ),
    )
    block_arrays = staged(block_arrays)
    work = observation.get["work"] or 0
    stripes = _stripes(block_arrays, values, work / ENTRIES_PER_ROW)
    n_tasks = task_count(sized_cells.sparkSession, work)
    regular_stripes = stripes.filter("NOT hit").withColumn(
        "task", F.expr(f"int(pmod(xxhash64(item_id), {n_tasks}))")
    )
    if observation.get["ids_fit"]:
        regular_stripes = regular_stripes.withColumn(
            "other_item_id", col("other_item_id").cast("array<int>")
        )
    regular_terms = terms_fn(
        _explode_cell_pairs(
            regular_stripes.repartitionById(n_tasks, "task"), values, "task"
        ),
        "task",
    )
    hot_terms = terms_fn(_explode_cell_pairs(stripes.filter("hit"), values))
    return sum_pair_terms(regular_terms, "task").unionByName(sum_pair_terms(hot_terms))


def _null_defaults(cells: DataFrame, side: str = "") -> dict[str, str]:
    """Map each null-encoded column with the prefix ``side`` to the SQL expression for its default."""
    dtypes = dict(cells.dtypes)
    return {
        side + name: template.format(side=side, kind=dtypes[name])
        for name, template in _USUAL.items()
        if name in dtypes
    }


def _build_block_arrays(
    sized_cells: DataFrame, values: Sequence[str], block_items: int
) -> DataFrame:
    """Collect one row per group and block, with an array per value column.

    The ``n_plain`` regular items come first, then the hot items, each sorted by id.
    """
    hot_item_ids, n_cells = find_hits(sized_cells)
    defaults = _null_defaults(sized_cells)
    encoded_exprs = [
        f"nullif({name}, {defaults[name]}) AS {name}" if name in defaults else name
        for name in values
    ]
    blocked_cells = (
        sized_cells.withColumn(
            "blocks", F.expr(f"int(coalesce(ceil(items / {block_items}), 1))")
        )
        .withColumn("hit", col("item_id").isin(hot_item_ids))
        .selectExpr(
            "group_id",
            "blocks",
            "pmod(hash(item_id), blocks) AS block",
            "hit",
            "item_id",
            *encoded_exprs,
        )
    )
    return (
        spread(blocked_cells, "group_id", "block", work=n_cells)
        .groupBy("group_id", "block", "blocks")
        .agg(
            sort_array(collect_list(struct("hit", "item_id", *values))).alias("cells"),
            F.expr("count_if(NOT hit) AS n_plain"),
        )
        .select(
            "group_id",
            "block",
            "blocks",
            "n_plain",
            *[f"cells.{name}" for name in ("item_id", *values)],
        )
    )


def _stripes(lists: DataFrame, values: Sequence[str], work: float) -> DataFrame:
    """Emit each cell once per block of its group, with arrays of that block's ``other_`` cells that sort after it.

    The output is many times larger than ``lists``, so the task count is scaled to ``work``.
    """

    def slice_stripes(block_pairs: DataFrame, offset_expr: str) -> DataFrame:
        return (
            block_pairs.selectExpr("*", "posexplode(item_id) AS (place, own_id)")
            .withColumn("hit", F.expr("place >= n_plain"))
            .withColumn("passed", F.expr(offset_expr))
            .selectExpr(
                "hit",
                "own_id AS item_id",
                *[f"{name}[place] AS {name}" for name in values],
                *[
                    f"slice({name}, passed + 1, size({name})) AS {name}"
                    for name in array_columns
                ],
            )
        )

    array_columns = [f"other_{name}" for name in ("item_id", *values)]
    other_aliases = [
        f"{name} AS other_{name}" for name in ("n_plain", "item_id", *values)
    ]
    # Replace all-null arrays with a single null to save space.
    lists = lists.withColumns(
        {
            name: F.expr(f"if(array_max({name}) IS NULL, NULL, {name})")
            for name in values
            if name in _USUAL
        }
    )
    small_groups = spread(lists.filter("blocks = 1"), "group_id", work=work)
    large_groups = lists.filter("blocks > 1")
    join_keys = ["group_id", "block", "met"]
    explode_blocks = "explode(sequence(0, blocks - 1))"
    left = large_groups.selectExpr("*", f"{explode_blocks} AS met")
    right = large_groups.withColumnRenamed("block", "met").selectExpr(
        "group_id", "met", f"{explode_blocks} AS block", *other_aliases
    )
    joined = spread(left, *join_keys, work=work).join(
        spread(right, *join_keys, work=work).hint("merge"), join_keys
    )
    precedes = "if(at < other_n_plain, hit OR id <= own_id, hit AND id <= own_id)"
    return slice_stripes(
        small_groups.selectExpr("*", *other_aliases), "place + 1"
    ).unionByName(
        slice_stripes(joined, f"size(filter(other_item_id, (id, at) -> {precedes}))")
    )


def _explode_cell_pairs(
    stripes: DataFrame, values: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Explode stripes into one row per cell and ``other_`` cell, restoring null-encoded defaults."""
    other_id_expr = (
        f"CAST(partner AS {dict(stripes.dtypes)['item_id']}) AS other_item_id"
    )
    cell_pairs = stripes.selectExpr(
        "*", "posexplode(other_item_id) AS (at, partner)"
    ).selectExpr(
        *passthrough_columns,
        "item_id",
        *values,
        other_id_expr,
        *[f"other_{name}[at] AS other_{name}" for name in values],
    )
    for name, default in (
        _null_defaults(cell_pairs) | _null_defaults(cell_pairs, "other_")
    ).items():
        cell_pairs = cell_pairs.withColumn(name, F.expr(f"coalesce({name}, {default})"))
    return cell_pairs


def sized_pair_sums(
    sized_cells: DataFrame, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Compute ``pair_sums`` for cells that already have their group size in ``items``."""
    return sum_over_pairs(
        sized_cells.select("group_id", "items", *cell_value_columns(sized_cells)),
        co_rating_terms,
        block_items,
    )


@scans_cells
def pair_sums(cells: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Compute the sums for every pair with at least one co-rating.

    The output is quadratic in group size. If low-strength pairs are not needed,
    use ``strong_pair_sums``, which avoids generating most of them.
    """
    sized_cells = find_large_groups(cells, block_items).onto(cells, "group_id", "left")
    return sized_pair_sums(sized_cells, block_items)


def target_pair_sums(ratings: DataFrame, target: int) -> DataFrame:
    """Compute the sums for the pairs that contain ``target``, directly from the ratings.

    Only the target's ratings are pre-aggregated. Every other rating is joined to its user's target cell, if any.
    """
    aggregated = (
        ratings.filter(col("movie_id") == target)
        .groupBy(*_CELL_KEY)
        .agg(*_cell_aggregates())
    )
    target_cells = with_other_prefix(
        aggregated.withColumnsRenamed(_CELL_KEY), "group_id"
    )
    non_target_cells = ratings.filter(col("movie_id") != target).selectExpr(
        "user_id AS group_id",
        "movie_id AS item_id",
        "1L AS n",
        "rating AS total",
        "rating * rating AS squares",
    )
    return sum_pair_terms(
        co_rating_terms(lookup_join(non_target_cells, target_cells, "group_id"))
    )


def incremental_pair_sums(
    new_cells: DataFrame, existing_cells: DataFrame, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Compute the pair sum deltas from pairing ``new_cells`` with each other and their group's ``existing_cells``.

    Existing cells are never paired with each other, and may have several rows per group and item.
    """
    affected_cells = lookup_join(
        existing_cells, new_cells.select("group_id").distinct(), "group_id", "left_semi"
    )
    history = affected_cells.groupBy("group_id", "item_id").agg(
        *[F.sum(name).alias(name) for name in ("n", "total", "squares")]
    )
    cells = staged(
        new_cells.withColumn("fresh", lit(True)).unionByName(
            history.withColumn("fresh", lit(False))
        )
    )
    (work,) = (
        cells.groupBy("group_id")
        .agg(F.expr("count_if(fresh) * count(*) AS rows"))
        .agg(F.sum("rows"))
        .first()
    )
    sized_cells = find_large_groups(cells, block_items).onto(cells, "group_id", "left")
    joined = join_within_groups(
        sized_cells, block_items, left_side=col("fresh"), work=work or 0
    )
    dedup_condition = (
        "item_id < other_item_id OR (item_id > other_item_id AND NOT other_fresh)"
    )
    return sum_pair_terms(co_rating_terms(joined.filter(dedup_condition)))
