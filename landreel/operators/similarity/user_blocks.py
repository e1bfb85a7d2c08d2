"""User rating histories, partitioned into cached blocks so that only movie data moves between ALS iterations.

Each block solves for its users locally, so their offsets, normal equations and factors are never shuffled. It emits
*terms* for its movies' normal equations: the ``sums`` over ``n`` ratings or, when a movie has so few ratings
that it takes less space, each rating's ``residual`` with its user's ``factors``.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, explode, expr, struct

from landreel.functions.arrays import split_by_budget
from landreel.functions.linear_algebra import to_list_array, solve_linear_systems_numpy
from landreel.operators.joins import Lookup
from landreel.runtime import cached, staged

RATINGS_PER_BLOCK = 2_000_000
_RATINGS_PER_BATCH = 50_000


@dataclass(frozen=True)
class UserBlocks:
    """Users in ``count`` blocks. ``histories`` has one row per user: an offset and arrays of movies and residuals."""

    histories: DataFrame
    count: int
    rank: int
    penalty: float

    def user_factors(self, movies: Lookup) -> DataFrame:
        """Return each user's ``offset`` and least-squares ``factors``, holding the factors of ``movies`` fixed."""
        id_type = dict(self.histories.dtypes)["user_id"]
        return self._meet(
            movies,
            _build_user_factors_table,
            f"user_id {id_type}, offset double, factors array<double>",
        )

    def movie_terms(self, movies: Lookup) -> DataFrame:
        """Solve for the user factors and return their contributions to each movie's normal equations."""
        id_type = dict(movies.rows.dtypes)["movie_id"]
        schema = f"movie_id {id_type}, n bigint, sums array<double>, factors array<double>, residual double"
        return self._meet(movies, _build_movie_terms_table, schema)

    @cached_property
    def _routes(self) -> DataFrame:
        """Routing table from each movie to the ``blocks`` in which it is rated."""
        block_movies = self.histories.selectExpr(
            "block", "explode(movie_id) AS movie_id"
        ).distinct()
        return staged(
            block_movies.groupBy("movie_id").agg(collect_list("block").alias("blocks"))
        )

    def _meet(
        self, movies: Lookup, block_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``block_fn`` to each block cogrouped with the movies it rated, or all movies if they can be broadcast."""
        if movies.is_small:
            block_ids = self.histories.sparkSession.range(self.count).selectExpr(
                "int(id) AS block"
            )
            movies_by_block = block_ids.repartitionById(self.count, "block").crossJoin(
                broadcast(movies.rows)
            )
        else:
            routed = movies.rows.join(self._routes, "movie_id").withColumn(
                "block", explode("blocks")
            )
            movies_by_block = routed.drop("blocks").repartitionById(self.count, "block")
        rank, penalty = self.rank, self.penalty
        cogrouped = self.histories.groupBy("block").cogroup(
            movies_by_block.groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda histories, movie_factors: block_fn(
                histories, movie_factors, rank, penalty
            ),
            schema,
        )


@contextmanager
def user_blocks(
    residuals: DataFrame, n_ratings: int, rank: int, penalty: float, damping: float
) -> Iterator[UserBlocks]:
    """Partition ``residuals`` by user and cache them, using one block per core or more to limit block size.

    A user's offset is the damped mean of their residuals, ``sum / (count + damping)``. The factors are fitted
    to the residuals minus this offset.
    """
    n_cores = residuals.sparkSession.sparkContext.defaultParallelism
    n_blocks = n_cores * max(math.ceil(n_ratings / (n_cores * RATINGS_PER_BLOCK)), 1)
    offset = F.sum("residual") / (F.count("*") + damping)
    histories = (
        residuals.withColumn("block", expr(f"int(pmod(xxhash64(user_id), {n_blocks}))"))
        .repartitionById(n_blocks, "block")
        .groupBy("block", "user_id")
        .agg(
            collect_list(struct("movie_id", "residual")).alias("rated"),
            offset.alias("offset"),
        )
        .select("block", "user_id", "offset", "rated.movie_id", "rated.residual")
    )
    with cached(histories):
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        histories.count()
        yield UserBlocks(histories, n_blocks, rank, penalty)


def _iter_normal_equations(
    lengths: np.ndarray,
    factors: np.ndarray,
    factor_indices: np.ndarray,
    residuals: np.ndarray,
) -> Iterator[tuple]:
    """Yield batches of segment lengths and normal equation sums (upper-triangular matrix, then right-hand side).

    Ratings form contiguous segments of the given ``lengths``. Each rating has an entry in ``residuals`` and
    an entry in ``factor_indices`` that selects a row of the fixed ``factors``.
    """
    rank = factors.shape[1]
    bounds = np.concatenate([[0], lengths.cumsum()])
    index_pairs = [
        *zip(*np.triu_indices(rank), strict=True),
        *[(i, rank) for i in range(rank)],
    ]
    for batch in split_by_budget(lengths, _RATINGS_PER_BATCH):
        span = slice(bounds[batch.start], bounds[batch.stop])
        values, starts = [
            *factors[factor_indices[span]].T.copy(),
            residuals[span],
        ], bounds[batch] - span.start
        yield lengths[batch], np.stack(
            [np.add.reduceat(values[i] * values[j], starts) for i, j in index_pairs],
            axis=1,
        )


def _solve_user_factors(
    histories: pa.Table, movies: pa.Table, rank: int, penalty: float
) -> tuple[np.ndarray, ...]:
    """Return each user's factors and rating count, and each rating's index into ``movies`` and residual."""
    lengths = pc.list_value_length(histories["movie_id"]).to_numpy()
    movie_indices = pc.index_in(
        pc.list_flatten(histories["movie_id"]), movies["movie_id"]
    ).to_numpy()
    residuals = pc.list_flatten(histories["residual"]).to_numpy() - histories[
        "offset"
    ].to_numpy().repeat(lengths)
    movie_factors = pc.list_flatten(movies["factors"]).to_numpy().reshape(-1, rank)
    is_diagonal = np.equal(*np.triu_indices(rank))
    factors = [
        solve_linear_systems_numpy(
            sums[:, :-rank] + penalty * np.outer(n, is_diagonal), sums[:, -rank:]
        )
        for n, sums in _iter_normal_equations(
            lengths, movie_factors, movie_indices, residuals
        )
    ]
    return np.concatenate(factors), lengths, movie_indices, residuals


def _build_user_factors_table(
    histories: pa.Table, movies: pa.Table, rank: int, penalty: float
) -> pa.Table:
    factors, *_ = _solve_user_factors(histories, movies, rank, penalty)
    return pa.table(
        {
            "user_id": histories["user_id"],
            "offset": histories["offset"],
            "factors": to_list_array(factors),
        }
    )


def _build_movie_terms_table(
    histories: pa.Table, movies: pa.Table, rank: int, penalty: float
) -> pa.Table:
    factors, lengths, movie_indices, residuals = _solve_user_factors(
        histories, movies, rank, penalty
    )
    user_indices = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    rating_counts = np.bincount(movie_indices)
    should_aggregate = rating_counts * (rank + 1) > rank * (rank + 3) // 2
    raw_indices = np.flatnonzero(~should_aggregate[movie_indices])
    agg_indices = np.flatnonzero(should_aggregate[movie_indices])
    agg_indices = agg_indices[movie_indices[agg_indices].argsort(kind="stable")]
    batches = _iter_normal_equations(
        rating_counts[should_aggregate],
        factors,
        user_indices[agg_indices],
        residuals[agg_indices],
    )
    aggregated_terms = {
        "movie_id": movies["movie_id"].take(np.flatnonzero(should_aggregate)),
        "n": rating_counts[should_aggregate],
        "sums": pa.chunked_array([to_list_array(sums) for _, sums in batches]),
    }
    raw_terms = {
        "movie_id": movies["movie_id"].take(movie_indices[raw_indices]),
        "factors": to_list_array(factors[user_indices[raw_indices]]),
        "residual": residuals[raw_indices],
    }
    return pa.concat_tables(
        [pa.table(aggregated_terms), pa.table(raw_terms)], promote_options="default"
    )
