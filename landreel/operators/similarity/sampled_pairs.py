"""Estimate pair sums by sampling the co-ratings of large groups.

A large group's items are hashed into a few buckets (the ``lot`` column) and paired only within a bucket. Each
co-rating is thus sampled with a known probability, independently across groups, and weighted by the inverse
of that probability (Horvitz and Thompson, 1952). The sample also gives the variance of each strength estimate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from landreel.operators.joins import Lookup
from landreel.operators.similarity.pairs import (
    CELL_VALUES,
    PAIR,
    SUMS,
    sum_pair_terms,
    with_other_prefix,
    co_rating_terms,
    scans_cells,
    sum_over_pairs,
)
from landreel.operators.similarity.strong_pairs import promising_cells
from landreel.runtime import materialize

LOT_ITEMS = 64
MAX_LOTS = 4
# Estimates whose relative standard error exceeds this are corrected to their exact values.
MAX_RELATIVE_ERROR = 0.1


@scans_cells
def estimated_pair_sums(
    cells: DataFrame, min_strength: int, matters: Column
) -> DataFrame:
    """Estimate the sums for pairs that exceed ``min_strength`` and satisfy the predicate ``matters``.

    High-variance estimates are corrected by looking up the co-ratings that were not sampled.
    Bucketing depends only on the ids, so the result is deterministic.
    """
    sized_cells, _ = promising_cells(cells, min_strength, LOT_ITEMS)
    bucketed = sized_cells.withColumn(
        "lots", expr(f"least(ceil(ifnull(items, 1) / {LOT_ITEMS}), {MAX_LOTS})")
    )
    bucketed = bucketed.withColumn(
        "lot", expr("pmod(xxhash64(group_id, item_id), lots)")
    )
    keyed_by_bucket = bucketed.selectExpr(
        "struct(group_id, lot) AS group_id",
        "items / lots AS items",
        "lots",
        *CELL_VALUES,
    )
    sampled_sums = sum_over_pairs(keyed_by_bucket, _sampled_terms)
    estimates = materialize(
        sampled_sums.filter((col("strength") > min_strength) & matters)
    )
    high_variance_pairs = estimates.filter(
        f"sqrt(variance) > {MAX_RELATIVE_ERROR} * strength"
    ).select(*PAIR)
    corrected = sum_pair_terms(
        estimates.drop("variance").union(
            _correction_terms(high_variance_pairs, bucketed.filter("lots > 1"))
        )
    )
    return corrected.filter(col("strength") > min_strength)


def _weighted_sum_exprs(weight: str) -> list[str]:
    return [*PAIR, *[f"{name} * {weight} AS {name}" for name in SUMS]]


def _sampled_terms(joined: DataFrame, *more: str) -> DataFrame:
    terms = co_rating_terms(joined, "lots", *more)
    return terms.selectExpr(
        *_weighted_sum_exprs("lots"),
        "pow(strength, 2) * lots * (lots - 1) AS variance",
        *more,
    )


def _correction_terms(pairs: DataFrame, large_group_cells: DataFrame) -> DataFrame:
    """Return terms that adjust the weight of each co-rating of ``pairs`` in ``large_group_cells`` to 1."""
    cells = Lookup.of(large_group_cells.select("group_id", "lots", "lot", *CELL_VALUES))
    item_counts = cells.reduced(lambda df: df.groupBy("item_id").count())
    for side in "ab":
        pairs = item_counts.renamed(f"item_{side}", side).onto(pairs, f"item_{side}")
    rarer_first = pairs.selectExpr(
        "if(a <= b, item_a, item_b) AS item_id",
        "if(a <= b, item_b, item_a) AS other_item_id",
    )
    other_cells = cells.reduced(lambda df: with_other_prefix(df, "group_id"))
    joined = other_cells.onto(
        cells.onto(rarer_first, "item_id"), ["group_id", "other_item_id"]
    )
    terms = co_rating_terms(joined, "1 - if(lot = other_lot, lots, 0) AS weight")
    return terms.selectExpr(*_weighted_sum_exprs("weight"))
