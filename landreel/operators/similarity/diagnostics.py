"""Profiling statistics on ratings and movie pairs, for tuning thresholds and sizing jobs."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    count,
    count_distinct,
    expr,
    inline,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from landreel.operators.ranking import with_share
from landreel.operators.similarity.neighbours import Thresholds, filter_by_thresholds
from landreel.operators.similarity.pairs import (
    aggregate_ratings,
    pair_sums,
    stage_rating_cells,
)
from landreel.operators.similarity.strong_pairs import strong_pair_sums

# Retaining 2**13 hashes gives a relative standard error of 1.1%, and exact counts at lower cardinalities.
AUDIENCE_SKETCH_BITS = 13
_WORD_BITS = 32


def movie_statistics(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating count, distinct users, and rating mean, standard deviation, min and max."""
    return ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        avg("rating").alias("mean_rating"),
        stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def estimate_audience_sizes(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating count and approximate distinct user count in bounded memory.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    sketch = theta_sketch_agg("user_id", AUDIENCE_SKETCH_BITS)
    return ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"),
        theta_sketch_estimate(sketch).alias("users_estimate"),
    )


def pair_load_by_activity(ratings: DataFrame) -> DataFrame:
    """Count users, ratings and co-ratings per ``band``: a user's rating count rounded down to a power of two.

    A user with n ratings has n * n ordered pairs, of which same-movie pairs are excluded. Co-ratings
    can therefore be derived from counts without generating any pairs.
    """
    user_counts = (
        aggregate_ratings(ratings)
        .groupBy("group_id")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(CAST(n AS decimal(18, 0)) * n) AS within_movies"),
        )
    )
    bands = user_counts.groupBy(expr("shiftleft(1L, length(bin(n)) - 1) AS band")).agg(
        expr("count(*) AS n_users"),
        expr("sum(n) AS n_ratings"),
        expr(
            "sum((CAST(n AS decimal(18, 0)) * n - within_movies) DIV 2) AS co_ratings"
        ),
    )
    return with_share(bands, "co_ratings", name="co_rating_share")


def sweep_thresholds(
    ratings: DataFrame,
    min_scores: Sequence[float] = (0.9, 0.95, 0.97, 0.99),
    min_strengths: Sequence[int] = (0, 10, 50, 100),
) -> DataFrame:
    """Report the number of passing pairs, their movie count and the coverage for each threshold combination."""
    scores = sorted(min_scores)
    strengths = sorted(min_strengths)
    cells = stage_rating_cells(ratings)
    sums = strong_pair_sums(cells, strengths[0]) if strengths[0] else pair_sums(cells)

    def build_grade_expr(column: str, thresholds: Sequence[float]) -> str:
        return " + ".join(f"int({column} > {threshold!r}D)" for threshold in thresholds)

    # A grade is the number of thresholds a pair exceeds. A bitmask records which combinations it passes.
    combos = list(product(enumerate(scores), enumerate(strengths)))
    combo_bits = [
        (f"passed_{idx // _WORD_BITS}", 1 << idx % _WORD_BITS)
        for idx in range(len(combos))
    ]
    mask_exprs = defaultdict(list)
    for (mask_col, bit), ((i, _), (j, _)) in zip(combo_bits, combos, strict=True):
        mask_exprs[mask_col].append(
            f"if(score_grade > {i} AND strength_grade > {j}, {bit}L, 0L)"
        )
    graded_pairs = filter_by_thresholds(
        sums, Thresholds(scores[0], strengths[0])
    ).selectExpr(
        "movie_a",
        "movie_b",
        f"{build_grade_expr('score', scores)} AS score_grade",
        f"{build_grade_expr('strength', strengths)} AS strength_grade",
    )
    # Flag both movies but count the pair by its grades only, so each task shuffles one row per movie.
    flags = graded_pairs.selectExpr(
        "*", "explode(array(movie_a, movie_b, NULL)) AS item_id"
    ).selectExpr(
        "item_id",
        f"if(item_id IS NULL, score_grade * {len(strengths)} + strength_grade, NULL) AS grades",
        *[
            f"{' + '.join(bit_exprs)} AS {mask_col}"
            for mask_col, bit_exprs in mask_exprs.items()
        ],
    )
    # Union with the rating cells so that movies without a pair count towards the coverage denominator.
    aggregated = (
        flags.unionByName(cells.select("item_id"), allowMissingColumns=True)
        .groupBy("item_id", "grades")
        .agg(
            count("grades").alias("pairs"),
            *[bit_or(mask_col).alias(mask_col) for mask_col in mask_exprs],
        )
    )
    outcomes = []
    for (mask_col, bit), ((_, score), (_, strength)) in zip(
        combo_bits, combos, strict=True
    ):
        passes = f"({mask_col} & {bit}L) > 0"
        movie_count = f"count_if(grades IS NULL AND {passes})"
        outcome = f"""struct({score!r}D AS min_score, int({strength}) AS min_strength,
                             coalesce(sum(if({passes}, pairs, 0)), 0) AS pairs, {movie_count} AS movies,
                             try_divide({movie_count}, count_if(grades IS NULL)) AS coverage)"""
        outcomes.append(expr(outcome))
    return aggregated.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
