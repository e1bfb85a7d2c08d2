"""Latent factor model: a global mean, user and movie offsets (biases), and ALS on the residuals."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from landreel.functions.linear_algebra import (
    solve_linear_system,
    weighted_gram_matrix,
    weighted_vector_sum,
)
from landreel.operators.grouping import aggregate_by_key
from landreel.operators.joins import Lookup, lookup_join
from landreel.operators.similarity.nearest import nearest_neighbours
from landreel.operators.similarity.user_blocks import user_blocks
from landreel.runtime import observed, spread, staged

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
# Offsets are shrunk towards zero as if there were this many extra ratings with zero residual.
OFFSET_DAMPING = 5.0
# Users with more rated movies than this are partially aggregated across tasks instead of kept in one block.
LONG_HISTORY = 200_000


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. ``users`` and ``movies`` each contain an id, an ``offset`` and a ``factors`` array."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale, and ``known`` (user and movie are both in the model)."""
        for entity, factors_df in (("user", self.users), ("movie", self.movies)):
            renames = {"offset": f"{entity}_offset", "factors": f"{entity}_factors"}
            rows = lookup_join(
                rows, factors_df.withColumnsRenamed(renames), f"{entity}_id", "left"
            )
        dot_product = expr(
            "aggregate(zip_with(user_factors, movie_factors, (u, m) -> u * m), 0D, (a, b) -> a + b)"
        )
        terms = (col("user_offset"), col("movie_offset"), dot_product)
        estimate = self.mean + sum(coalesce(term, lit(0.0)) for term in terms)
        return rows.withColumns(
            {
                "known": expr("user_offset IS NOT NULL AND movie_offset IS NOT NULL"),
                "prediction": _clip_rating(estimate),
            }
        ).drop("user_offset", "user_factors", "movie_offset", "movie_factors")

    def similar_movies(self, k: int) -> DataFrame:
        """Return each movie's ``k`` nearest neighbours by cosine similarity of factors, co-rated or not."""
        vectors = self.movies.selectExpr("movie_id AS id", "factors AS vector")
        return nearest_neighbours(vectors, k).withColumnRenamed("id", "movie_id")


def _clip_rating(rating: Column | str) -> Column:
    return least(greatest(rating, lit(LOWEST_RATING)), lit(HIGHEST_RATING))


def fit_factors(
    ratings: DataFrame,
    rank: int = 6,
    penalty: float = 0.15,
    iterations: int = 8,
    seed: int = 100,
) -> FactorModel:
    """Learn offsets and factors. A user's repeated ratings of a movie count once, as their mean.

    The ratings are dealt by user once, and only the movies' factors and equations travel after that.
    A hit is summed partially in every block, exactly; MLlib's ALS would keep its ratings in one. The
    penalty grows with an id's ratings (Zhou et al., 2008). The start depends on the ids and the seed
    alone, and so does the result.
    """
    cells, metrics = observed(
        aggregate_by_key(
            ratings,
            ["user_id", "movie_id"],
            avg(_clip_rating("rating")).alias("rating"),
        ),
        mean=avg("rating"),
        count=count("*"),
    )
    cells = staged(cells)
    mean = metrics.get["mean"] or (LOWEST_RATING + HIGHEST_RATING) / 2
    n_ratings = metrics.get["count"]
    residuals, movie_offsets = _remove_offsets(
        cells.withColumn("residual", col("rating") - mean), "movie_id"
    )
    heavy_users = Lookup.of(
        cells.groupBy("user_id")
        .count()
        .filter(col("count") > LONG_HISTORY)
        .drop("count")
    )
    regular_df = heavy_users.onto(
        residuals.filter("user_id IS NOT NULL"), "user_id", "left_anti"
    )
    heavy_df = None
    if heavy_users.count:
        heavy_df, heavy_offsets = _remove_offsets(
            staged(heavy_users.onto(residuals, "user_id", "left_semi")), "user_id"
        )

    initial_factors = array(
        *[xxhash64(lit(seed), lit(i), "movie_id") / 2.0**63 for i in range(rank)]
    )
    movie_factors = Lookup.of(
        movie_offsets.select("movie_id", initial_factors.alias("factors")), staged
    )
    with user_blocks(regular_df, n_ratings, rank, penalty, OFFSET_DAMPING) as blocks:
        for _ in range(iterations):
            user_factors, terms = blocks.user_factors(
                movie_factors
            ), blocks.movie_terms(movie_factors)
            if heavy_df is not None:
                heavy_factors = _solve_factors(
                    movie_factors.onto(heavy_df, "movie_id"), "user_id", rank, penalty
                )
                user_factors = user_factors.unionByName(
                    heavy_offsets.join(heavy_factors.rows, "user_id")
                )
                terms = terms.unionByName(
                    heavy_factors.onto(heavy_df, "user_id").drop("user_id"),
                    allowMissingColumns=True,
                )
            movie_factors = _solve_factors_from_terms(
                spread(terms, "movie_id", work=n_ratings), rank, penalty
            )
        return FactorModel(
            mean,
            staged(user_factors),
            staged(movie_offsets.join(movie_factors.rows, "movie_id")),
        )


def _remove_offsets(residuals: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Subtract each key's damped mean, returning the new residuals and the ``offset`` per key."""
    damped_mean = F.sum("residual") / (count("*") + OFFSET_DAMPING)
    offsets = Lookup.of(residuals.groupBy(key).agg(damped_mean.alias("offset")), staged)
    return (
        offsets.onto(residuals, key).selectExpr(
            "user_id", "movie_id", "residual - offset AS residual"
        ),
        offsets.rows,
    )


def _solve_factors_from_terms(terms: DataFrame, rank: int, penalty: float) -> Lookup:
    """Solve for movie factors like ``_solve_factors``, where rows may be pre-aggregated ``sums`` of ``n`` ratings."""
    triu_indices = list(combinations_with_replacement(range(rank), 2))
    products = [f"factors[{i}] * factors[{j}]" for i, j in triu_indices] + [
        f"residual * factors[{i}]" for i in range(rank)
    ]
    totals = [
        expr(f"sum(coalesce(sums[{idx}], {product}))")
        for idx, product in enumerate(products)
    ]
    ridge = penalty * expr("sum(coalesce(n, 1))")
    matrix = [
        totals[idx] + ridge if i == j else totals[idx]
        for idx, (i, j) in enumerate(triu_indices)
    ]
    systems = terms.groupBy("movie_id").agg(
        array(*matrix).alias("matrix"), array(*totals[-rank:]).alias("vector")
    )
    return Lookup.of(
        systems.select(
            "movie_id", solve_linear_system("matrix", "vector", rank).alias("factors")
        ),
        staged,
    )


def _solve_factors(residuals: DataFrame, key: str, rank: int, penalty: float) -> Lookup:
    """Solve a ridge regression per key, fitting its residuals to the other side's fixed ``factors``."""
    features = [f"factors[{i}]" for i in range(rank)]
    systems = residuals.groupBy(key).agg(
        weighted_gram_matrix(features, "1", [f"{penalty!r}D * count(*)"] * rank).alias(
            "matrix"
        ),
        weighted_vector_sum(features, "residual").alias("vector"),
    )
    return Lookup.of(
        systems.select(
            key, solve_linear_system("matrix", "vector", rank).alias("factors")
        )
    )
