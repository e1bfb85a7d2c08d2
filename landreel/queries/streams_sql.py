"""DuckDB batch queries that give the expected results of the streaming jobs in tests."""

from landreel.queries.loading_sql import RATING_LINES_CTES, OBSERVATION_LINES_CTES
from landreel.queries.profiling_sql import class_profile_sql
from landreel.queries.similarity_sql import USABLE_RATINGS_CTE, pair_ctes

STREAM_RATING_FILES = f"""
WITH {RATING_LINES_CTES}
SELECT file_name, count(*) FILTER (status = 'ok') AS loaded, count(*) FILTER (status != 'ok') AS rejected,
       count(DISTINCT user_id) FILTER (status = 'ok') AS users,
       avg(rating) FILTER (status = 'ok') AS mean_rating
FROM rating_statuses GROUP BY file_name"""

STREAM_SIMILAR_MOVIES = f"""
WITH {USABLE_RATINGS_CTE}, {pair_ctes("used")}
SELECT a AS movie_a, b AS movie_b, score, strength FROM pairs WHERE score > 0.97 AND strength > 50"""

STREAM_DAILY_RATINGS = f"""
WITH {USABLE_RATINGS_CTE}, arrivals AS (
    SELECT make_timestamp(epoch_us(rated_at))::DATE AS rating_day, movie_id, rating,
           min(loaded_on) AS loaded_on
    FROM used WHERE rated_at IS NOT NULL GROUP BY user_id, movie_id, rated_at, rating
)
SELECT rating_day, movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) FILTER (loaded_on - rating_day > 7) AS n_late
FROM arrivals GROUP BY rating_day, movie_id"""

STREAM_LAND_PROFILE = f"WITH {OBSERVATION_LINES_CTES} {class_profile_sql('observed')}"

STREAM_COVER_MOSAIC = """
SELECT map_year, block_x, block_y, block_id, coalesce(list_count(cells[:1024]), 0) AS data_cells,
       coalesce(len([c FOR c IN cells[:1024] IF c BETWEEN 21 AND 24]), 0) AS developed_cells
FROM cover_blocks
QUALIFY row_number() OVER (PARTITION BY map_year, block_x, block_y ORDER BY block_id DESC) = 1"""
