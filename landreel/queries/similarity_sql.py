"""DuckDB reference SQL that gives the expected results of the similarity queries using plain self-joins."""

from landreel.queries.loading_sql import RATING_LINES_CTES, TITLES_CTES

USABLE_RATINGS_CTE = """used AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""


def pair_ctes(
    table: str, entity_key: str = "movie_id", join_key: str = "user_id"
) -> str:
    """Build CTEs for scored ``pairs``, their directed edges (``sides``) and edges above the thresholds (``good``)."""
    return f"""pairs AS (
    SELECT x.{entity_key} AS a, y.{entity_key} AS b, count(*) AS strength, sum(x.rating * x.rating) AS sum_xx,
           sum(y.rating * y.rating) AS sum_yy, sum(x.rating * y.rating) AS sum_xy,
           coalesce(sum_xy / nullif(sqrt(sum_xx) * sqrt(sum_yy), 0), 0) AS score,
           CASE WHEN min(x.rating) < max(x.rating) AND min(y.rating) < max(y.rating)
                THEN corr(x.rating, y.rating) END AS correlation
    FROM {table} x JOIN {table} y ON x.{join_key} = y.{join_key} AND x.{entity_key} < y.{entity_key}
    GROUP BY a, b
), sides AS (
    SELECT a AS {entity_key}, b AS neighbour_id, score, correlation, strength FROM pairs
    UNION ALL
    SELECT b, a, score, correlation, strength FROM pairs
), good AS (
    SELECT * FROM sides WHERE score > 0.97 AND strength > 50
)"""


def _rank_sql(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INTEGER AS rank"


_SCORE_ORDER = "score DESC, strength DESC, neighbour_id"

SIMILAR_MOVIES_REPORT = f"""
WITH {RATING_LINES_CTES}, {TITLES_CTES}, {pair_ctes("delivered")}
SELECT {_rank_sql("good.movie_id", _SCORE_ORDER)}, neighbour_id AS movie_id, title, score, strength,
       (SELECT title FROM titles WHERE movie_id = 50) AS target_title
FROM good LEFT JOIN titles ON titles.movie_id = neighbour_id
WHERE good.movie_id = 50 QUALIFY rank <= 10"""

MOVIE_SIMILARITY_EXPORT = f"""
WITH {RATING_LINES_CTES}, {pair_ctes("delivered")}
SELECT a AS movie_a, b AS movie_b, score, strength FROM pairs"""

SIMILARITY_REFRESH = f"""
WITH {USABLE_RATINGS_CTE}, {pair_ctes("used")}, added AS (
    SELECT x.movie_id AS a, y.movie_id AS b, count(*) AS n
    FROM used x JOIN used y ON x.user_id = y.user_id AND x.movie_id < y.movie_id
    WHERE greatest(x.loaded_on, y.loaded_on) >= DATE '2023-12-01' GROUP BY a, b
)
SELECT a AS movie_a, b AS movie_b, score, strength, coalesce(n, 0) AS added_strength
FROM pairs LEFT JOIN added USING (a, b) WHERE strength > 50"""

MOVIE_PAIR_SIMILARITIES = f"""
WITH {USABLE_RATINGS_CTE}, {pair_ctes("used")}
SELECT a AS movie_a, b AS movie_b, sum_xx, sum_yy, sum_xy, score, strength FROM pairs"""

SIMILAR_MOVIES_ALL = f"""
WITH {USABLE_RATINGS_CTE}, {TITLES_CTES}, {pair_ctes("used")}
SELECT good.movie_id, {_rank_sql("good.movie_id", _SCORE_ORDER)}, neighbour_id, title, score, strength
FROM good LEFT JOIN titles ON titles.movie_id = neighbour_id QUALIFY rank <= 10"""

SIMILAR_MOVIES_CENTRED = f"""
WITH {USABLE_RATINGS_CTE}, {pair_ctes("used")}
SELECT movie_id, {_rank_sql("movie_id", "round(correlation, 9) DESC, strength DESC, neighbour_id")},
       neighbour_id, correlation, strength
FROM sides WHERE strength > 50 AND round(correlation, 9) > 0 QUALIFY rank <= 10"""

MOVIE_AUDIENCE_OVERLAP = f"""
WITH viewers AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
), shared AS (
    SELECT x.movie_id, y.movie_id AS neighbour_id, count(*) AS shared_users,
           count(*) / (x.audience + y.audience - count(*)) AS jaccard
    FROM viewers x JOIN viewers y ON x.user_id = y.user_id AND x.movie_id != y.movie_id
    GROUP BY x.movie_id, y.movie_id, x.audience, y.audience HAVING count(*) > 50
)
SELECT movie_id, {_rank_sql("movie_id", "jaccard DESC, shared_users DESC, neighbour_id")},
       neighbour_id, jaccard, shared_users
FROM shared QUALIFY rank <= 10"""

SIMILARITY_THRESHOLD_SWEEP = f"""
WITH {USABLE_RATINGS_CTE}, {pair_ctes("used")}, choices AS (
    SELECT min_score, unnest([0, 10, 50, 100]) AS min_strength
    FROM (SELECT unnest([0.9e0, 0.95e0, 0.97e0, 0.99e0]) AS min_score)
)
SELECT min_score, min_strength, count(movie_id) // 2 AS pairs, count(DISTINCT movie_id) AS movies,
       movies / (SELECT nullif(count(DISTINCT movie_id), 0) FROM used) AS coverage
FROM choices LEFT JOIN sides ON score > min_score AND strength > min_strength
GROUP BY min_score, min_strength"""

SIMILAR_USERS = f"""
WITH {USABLE_RATINGS_CTE}, latest AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
), active AS (
    SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY user_id) > 50
), {pair_ctes("active", "user_id", "movie_id")}
SELECT user_id, {_rank_sql("user_id", _SCORE_ORDER)}, neighbour_id, score, strength
FROM sides WHERE strength > 50 QUALIFY rank <= 10"""

USER_RECOMMENDATIONS = f"""
WITH {USABLE_RATINGS_CTE}, {pair_ctes("used")}, rated AS (
    SELECT user_id, movie_id, avg(rating) AS rating FROM used GROUP BY user_id, movie_id
), candidates AS (
    SELECT user_id, neighbour_id AS movie_id, sum(score * rating) AS weight, count(*) AS support
    FROM rated JOIN good USING (movie_id) GROUP BY user_id, neighbour_id
)
SELECT user_id, {_rank_sql("user_id", "round(weight, 6) DESC, movie_id")}, movie_id, weight, support
FROM candidates ANTI JOIN rated USING (user_id, movie_id) QUALIFY rank <= 10"""

NEIGHBOUR_RATING_HOLDOUT = f"""
WITH {USABLE_RATINGS_CTE}, marked AS (
    SELECT *, row_number() OVER () AS row_id, md5(user_id || ':' || movie_id || ':100') < '4ccccccd' AS held
    FROM used
), train AS (
    SELECT * FROM marked WHERE NOT held
), {pair_ctes("train")}, predicted AS (
    SELECT t.movie_id, t.rating, sum(score * k.rating) / sum(score) AS prediction
    FROM marked t JOIN good USING (movie_id)
    JOIN train k ON k.user_id = t.user_id AND k.movie_id = neighbour_id
    WHERE t.held GROUP BY t.row_id, t.movie_id, t.rating
)
SELECT (SELECT count(*) FROM marked WHERE held) AS n_test, count(*) AS n_predicted,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse, sqrt(avg(pow(rating - mean, 2))) AS baseline_rmse
FROM predicted JOIN (SELECT movie_id, avg(rating) AS mean FROM train GROUP BY movie_id) USING (movie_id)"""

MOVIE_RATING_STATS = f"""
WITH {USABLE_RATINGS_CTE}, {TITLES_CTES}
SELECT movie_id, title, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM used LEFT JOIN titles USING (movie_id) GROUP BY movie_id, title"""

USER_PAIR_LOAD = f"""
WITH {USABLE_RATINGS_CTE}, paired AS (
    SELECT user_id, count(*) AS n_pairs FROM used x JOIN used y USING (user_id)
    WHERE x.movie_id < y.movie_id GROUP BY user_id
), bands AS (
    SELECT pow(2, floor(log2(n)))::BIGINT AS band, count(*) AS n_users, sum(n)::BIGINT AS n_ratings,
           coalesce(sum(n_pairs), 0)::BIGINT AS co_ratings
    FROM (SELECT user_id, count(*) AS n FROM used GROUP BY user_id) LEFT JOIN paired USING (user_id)
    GROUP BY band
)
SELECT *, co_ratings / nullif(sum(co_ratings) OVER (), 0) AS co_rating_share FROM bands"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE {USABLE_RATINGS_CTE}, {pair_ctes("used")}, reached AS (
    SELECT movie_id, movie_id AS origin FROM good
    UNION
    SELECT neighbour_id, origin FROM reached JOIN good USING (movie_id)
), members AS (
    SELECT movie_id, min(origin) AS family_id FROM reached GROUP BY movie_id
)
SELECT movie_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, degree
FROM members JOIN (SELECT movie_id, count(*) AS degree FROM good GROUP BY movie_id) USING (movie_id)"""
