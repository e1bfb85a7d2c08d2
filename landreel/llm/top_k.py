"""Exact top-k search by inner product.

Queries are partitioned into blocks and the corpus into shards, and each (block, shard) pair is processed
in one task. The task computes scores tile by tile and keeps only the running top k. Each query's per-shard
results are then combined by tree aggregation. Nothing is broadcast, so both inputs can be large.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    forall,
    least,
    lit,
    posexplode,
    size,
    sort_array,
)
from pyspark.sql.types import IntegralType

from landreel.functions.numbers import is_finite
from landreel.llm.columns import named
from landreel.runtime import observed, spread, staged

_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TilingConfig:
    """Block, tile and merge sizes. These bound memory usage and do not affect the result."""

    block_values: int = 1 << 21
    tile_queries: int = 256
    tile_rows: int = 4096
    merge_fan_in: int = 32


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Ties are broken by ascending id, and ``exclude_own`` skips corpus rows with the query's id. If both
    inputs have integer vectors, scores are exact and saturate at the bigint limits; otherwise they are
    doubles. Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Duplicate corpus rows count as separate candidates,
    while duplicate queries are deduplicated. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, corpus)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )

    def prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
        vector = named(vector_column).cast(f"array<{numeric_type}>")
        valid_vectors = df.select(
            named(id_column).cast("bigint").alias("id"), vector.alias("vector")
        ).filter(
            col("id").isNotNull() & forall("vector", lambda value: is_finite(value))
        )
        # Cap the duplicate count, since a top-k list can contain at most k copies of a row.
        distinct_vectors = valid_vectors.groupBy("id", "vector").agg(
            least(F.count("*"), lit(k)).alias("copies")
        )
        distinct_vectors, observation = observed(
            distinct_vectors, values=F.sum(size("vector") + k)
        )
        return staged(distinct_vectors), math.ceil(
            (observation.get["values"] or 1) / tiling.block_values
        )

    (query_vectors, num_blocks), (corpus_vectors, num_shards) = prepare_vectors(
        queries
    ), prepare_vectors(corpus)
    query_vectors = query_vectors.selectExpr(
        "id AS query_id",
        "xxhash64(vector) AS variant",
        "vector AS query",
        f"int(pmod(xxhash64(id, vector), {num_blocks})) AS block",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
    )
    corpus_vectors = corpus_vectors.selectExpr(
        "*",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
        f"int(pmod(xxhash64(id, vector), {num_shards})) AS shard",
    )
    query_groups, corpus_groups = (
        spread(df, "block", "shard").groupBy("block", "shard")
        for df in (query_vectors, corpus_vectors)
    )
    shard_hits = query_groups.cogroup(corpus_groups).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, exclude_own, tiling),
        f"query_id bigint, variant bigint, shard int, hits array<struct<loss {numeric_type}, id bigint>>",
    )
    hits = _merge_top_k_lists(shard_hits, num_shards, k, tiling.merge_fan_in).select(
        "query_id", posexplode("hits")
    )
    return hits.selectExpr(
        "query_id", "pos + 1 AS rank", "col.id AS vec_id", "0 - col.loss AS score"
    )


def _merge_top_k_lists(
    shard_hits: DataFrame, num_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Recursively merge top-k lists, ``fan_in`` at a time. Hits store negated scores so the best sorts first."""
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k)
    merged = shard_hits.groupBy(
        "query_id", "variant", expr(f"shard div {fan_in} AS shard")
    ).agg(top_hits.alias("hits"))
    return (
        merged
        if num_shards <= fan_in
        else _merge_top_k_lists(merged, math.ceil(num_shards / fan_in), k, fan_in)
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool, tiling: TilingConfig
) -> pa.Table:
    id_order = np.argsort(shard["id"].to_numpy())
    shard = shard.take(np.repeat(id_order, shard["copies"].to_numpy()[id_order]))
    queries = _to_matrix(block["query"])
    vectors = _to_matrix(shard["vector"])
    num_dims = min(queries.shape[1], vectors.shape[1])
    query_ids = block["query_id"].to_numpy()[:, None]
    corpus_ids = shard["id"].to_numpy()
    sentinel_score = -_INT64_MAX - 1 if queries.dtype.kind == "i" else -np.inf

    top_scores = np.full((len(queries), k), sentinel_score, queries.dtype)
    top_ids = np.zeros(top_scores.shape, np.int64)
    for query_slice in _batch_slices(len(queries), tiling.tile_queries):
        for corpus_slice in _batch_slices(len(vectors), tiling.tile_rows):
            tile_scores = _dot_products(
                queries[query_slice, :num_dims], vectors[corpus_slice, :num_dims]
            )
            if exclude_own:
                tile_scores[query_ids[query_slice] == corpus_ids[corpus_slice]] = (
                    sentinel_score
                )
            # Put the running top k before the tile so that ids stay ascending in each row for tie-breaking.
            candidate_scores = np.hstack([top_scores[query_slice], tile_scores])
            candidate_ids = np.hstack(
                [
                    top_ids[query_slice],
                    np.broadcast_to(corpus_ids[corpus_slice], tile_scores.shape),
                ]
            )
            is_top_k = _top_k_mask(candidate_scores, k)
            top_scores[query_slice], top_ids[query_slice] = candidate_scores[
                is_top_k
            ].reshape(-1, k), candidate_ids[is_top_k].reshape(-1, k)

    is_hit = top_scores != sentinel_score
    hits = pa.StructArray.from_arrays(
        [-top_scores[is_hit], top_ids[is_hit]], ["loss", "id"]
    )
    hit_lists = pa.ListArray.from_arrays(np.r_[0, is_hit.sum(axis=1).cumsum()], hits)
    return block.select(["query_id", "variant", "shard"]).append_column(
        "hits", hit_lists
    )


def _batch_slices(count: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _dot_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    left = queries.astype(float)
    right = vectors.astype(float)
    if queries.dtype.kind != "i":
        return np.nan_to_num(left @ right.T)
    # Floating-point matmul is fastest, and is exact for integers as long as no partial sum can exceed 2**53.
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(-_INT64_MAX, _INT64_MAX)
        .astype(np.int64)
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` scores in each row without a full sort. Ties favour the lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return is_above | is_tied & (
        is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots
    )
