"""Exact k-nearest-neighbour search on dense vectors by cosine similarity, without an all-pairs comparison.

Unit vectors are partitioned into the Voronoi cells of sampled pivots. Each vector first searches its
own cell, which gives an upper bound on the distance to its k-th neighbour. It then probes only the
cells whose boundary lies within that distance, and keeps only the candidates within it.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, expr, lit, size, xxhash64

from landreel.operators.joins import Lookup
from landreel.operators.ranking import top_per_group
from landreel.runtime import (
    materialize_with_count,
    materialize,
    observed,
    spread,
    staged,
)

CELL_VECTORS = 512
# Target shard size. A task compares one query shard with one member shard at a time.
SHARD_VECTORS = 2048
MAX_PIVOTS = 16_384
_DECIMALS = 9
_MARGIN = 1e-4
_PIVOT_BATCH = 256

# Parallel arrays of row indices within a batch and the cells assigned to them.
CellAssignments = tuple[np.ndarray, np.ndarray]


def nearest_neighbours(
    vectors: DataFrame, k: int, cell_vectors: int = CELL_VECTORS
) -> DataFrame:
    """Return the top ``k`` matches per (``id``, ``vector``) row as ``id``, ``rank``, ``neighbour_id``, ``similarity``.

    Ties are broken by lowest id. A zero vector has no direction and is similar only to other zero vectors.
    """
    unit_vectors, n_vectors = materialize_with_count(_normalize_vectors(vectors))
    sample = unit_vectors.orderBy(xxhash64("id")).limit(
        min(math.ceil(n_vectors / cell_vectors), MAX_PIVOTS)
    )
    pivots = np.unique([row.vector for row in sample.collect()], axis=0)

    assigned, _ = _assign_cells(
        unit_vectors.withColumn("bound", lit(-1.0)), pivots, _select_nearest_cell
    )
    # Among duplicate vectors, only the k + 1 lowest ids can be returned as neighbours.
    members = materialize(
        top_per_group(assigned, ["vector"], ["id"], k + 1).drop("rank")
    )
    order = [desc("similarity"), "neighbour_id"]
    local_top_k = staged(
        top_per_group(_search_cells(assigned, members, k, n_vectors), ["id"], order, k)
    )

    bounds = local_top_k.where(col("rank") == k).selectExpr("id", "similarity AS bound")
    bounded = unit_vectors.join(bounds, "id", "left").fillna(-1.0, ["bound"])
    probes, n_probes = _assign_cells(bounded, pivots, _select_probe_cells)
    candidates = local_top_k.drop("rank").unionByName(
        _search_cells(probes, members, k, n_probes)
    )
    return top_per_group(candidates, ["id"], order, k).select(
        "id", "rank", "neighbour_id", "similarity"
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize the vectors and append a dimension that is 1 for zero vectors and 0 otherwise."""
    normalized_expr = "transform(vector, v -> coalesce(try_divide(v, length), 0D))"
    with_norm = vectors.withColumn(
        "length", expr("sqrt(aggregate(vector, 0D, (sum, v) -> sum + v * v))")
    )
    return with_norm.selectExpr(
        "id", f"array_append({normalized_expr}, double(length = 0)) AS vector"
    )


def _select_nearest_cell(
    batch: pd.DataFrame, closeness: np.ndarray, pivots: np.ndarray
) -> CellAssignments:
    return np.arange(len(batch)), closeness.argmax(axis=1)


def _select_probe_cells(
    batch: pd.DataFrame, closeness: np.ndarray, pivots: np.ndarray
) -> CellAssignments:
    """Select the other cells whose bisecting hyperplane with a vector's own cell is within its search radius."""
    rows, own_cells = _select_nearest_cell(batch, closeness, pivots)
    radius = np.sqrt(np.maximum(2 - 2 * batch["bound"].to_numpy(), 0)) + _MARGIN
    pivot_distances = (
        np.sqrt(np.maximum(2 - 2 * pivots[own_cells] @ pivots.T, 0)) + _MARGIN
    )
    should_probe = (
        closeness[rows, own_cells][:, None] - closeness
        <= radius[:, None] * pivot_distances
    )
    should_probe[rows, own_cells] = False
    return should_probe.nonzero()


def _assign_cells(
    unit_vectors: DataFrame,
    pivots: np.ndarray,
    select_cells: Callable[..., CellAssignments],
) -> tuple[DataFrame, int]:
    """Return one row per vector and ``cell`` chosen by ``select_cells``, along with the row count.

    Each vector is staged once with its list of cells. ``bound`` is the minimum similarity a candidate must reach.
    """

    def assign_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), _PIVOT_BATCH):
                batch = pdf.iloc[start : start + _PIVOT_BATCH]
                closeness = (np.stack(batch["vector"]) @ pivots.T).round(12)
                rows, cells = select_cells(batch, closeness, pivots)
                cells_per_row = np.split(
                    cells, rows.searchsorted(np.arange(1, len(batch)))
                )
                yield batch.assign(cells=pd.Series(cells_per_row, batch.index, object))

    assigned = unit_vectors.mapInPandas(
        assign_batches,
        "id bigint, vector array<double>, bound double, cells array<bigint>",
    )
    assigned, metrics = observed(assigned, picks=F.sum(size("cells")))
    return (
        staged(assigned).selectExpr("id", "vector", "bound", "explode(cells) AS cell"),
        metrics.get["picks"] or 0,
    )


def _search_cells(
    queries: DataFrame, members: DataFrame, k: int, n_queries: int
) -> DataFrame:
    """Find each query's top ``k`` candidates per shard of its cell. Large cells are sharded on both sides."""

    def count_shards(df: DataFrame, shard_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / SHARD_VECTORS).alias(shard_col))

    def group_by_shard(
        df: DataFrame, shard_col: str, other_shard_col: str
    ) -> GroupedData:
        sharded = shard_counts.onto(df, "cell").withColumn(
            shard_col, expr(f"pmod(xxhash64(id), {shard_col})")
        )
        replicated = sharded.withColumn(
            other_shard_col, expr(f"explode(sequence(0, {other_shard_col} - 1))")
        )
        keys = ("cell", "visitor_shard", "member_shard")
        # Re-alias the columns to avoid ambiguous references, as both sides of the cogroup share lineage.
        return spread(
            replicated.toDF(*replicated.columns), *keys, work=n_queries
        ).groupBy(*keys)

    shard_counts = Lookup.of(
        count_shards(queries, "visitor_shard").join(
            count_shards(members, "member_shard"), "cell"
        )
    )
    cogrouped = group_by_shard(queries, "visitor_shard", "member_shard").cogroup(
        group_by_shard(members, "member_shard", "visitor_shard")
    )
    return cogrouped.applyInPandas(
        lambda query_pdf, member_pdf: _top_k_candidates(query_pdf, member_pdf, k),
        "id bigint, neighbour_id bigint, similarity double",
    )


def _top_k_candidates(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's candidates above its k-th highest similarity, plus the first ``k`` tied with it.

    Candidates below the query's ``bound`` are pruned, as ``k`` better ones have already been found.
    """
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates, kth = candidates.sort_values("id"), -min(k, len(candidates))
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    similarity = (np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T).round(
        _DECIMALS
    )
    similarity[
        (query_ids[:, None] == candidate_ids)
        | (similarity < queries[["bound"]].to_numpy())
    ] = -np.inf
    cutoff = np.partition(similarity, kth, axis=1)[:, [kth]]
    tied = (similarity == cutoff) & np.isfinite(cutoff)
    rows, columns = (
        (similarity > cutoff) | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= k))
    ).nonzero()
    return pd.DataFrame(
        {
            "id": query_ids[rows],
            "neighbour_id": candidate_ids[columns],
            "similarity": similarity[rows, columns],
        }
    )
