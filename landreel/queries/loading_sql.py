"""DuckDB reference SQL that gives the expected results of the loading queries in tests."""


def parse_integer_sql(text: str) -> str:
    """Return a SQL expression that parses ``text`` as an integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]{{1,18}}') THEN try_cast({text} AS BIGINT) END"


def number(text: str) -> str:
    """Return a SQL expression that parses ``text`` as a finite double, or yields null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


RATING_LINES_CTES = rf"""
rating_fields AS (
    SELECT line_no, file_name, regexp_extract_all(line, '[^ \t]+') AS f FROM rating_lines
), rating_values AS (
    SELECT line_no, file_name, len(f) AS n_fields, {parse_integer_sql("f[1]")} AS user_id,
           {parse_integer_sql("f[2]")} AS movie_id, {number("f[3]")} AS rating, {parse_integer_sql("f[4]")} AS rated_second
    FROM rating_fields
), rating_statuses AS (
    SELECT *, CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields < 3 THEN 'short'
                   WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                   WHEN rating IS NULL THEN 'bad_rating' ELSE 'ok' END AS status
    FROM rating_values
), delivered AS (
    SELECT * FROM rating_statuses WHERE status = 'ok'
)"""

TITLES_CTES = f"""
title_fields AS (
    SELECT line_no, string_split(decode(unhex(coalesce(array_to_string(
        [pair FOR pair IN regexp_extract_all(hex(line), '..') IF pair < '80'], ''), ''))), '|') AS f
    FROM movie_lines
), title_lines AS (
    SELECT line_no, {parse_integer_sql("trim(f[1], ' ' || chr(9))")} AS movie_id, f[2] AS title FROM title_fields
), titles AS (
    SELECT movie_id, arg_max(title, line_no) AS title, count(*) AS listings
    FROM title_lines WHERE movie_id IS NOT NULL AND title IS NOT NULL GROUP BY movie_id
)"""

OBSERVATION_LINES_CTES = f"""
land_fields AS (
    SELECT line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_first,
           [trim(field, ' ' || chr(9)) FOR field IN string_split(line, ',')] AS f
    FROM land_lines
), land_values AS (
    SELECT *, {parse_integer_sql("f[1]")} AS cell_id, {number("f[2]")} AS x, {number("f[3]")} AS y,
           {parse_integer_sql("f[4]")} AS land_cover, {number("f[5]")} AS slope, {number("f[6]")} AS roads_dist,
           {number("f[7]")} AS developped_dist, {parse_integer_sql("f[8]")} AS change
    FROM land_fields
), land_statuses AS (
    SELECT * EXCLUDE (f, is_first),
           CASE WHEN is_first AND f[1] = 'cell_id' THEN 'header' WHEN f = [''] THEN 'blank'
                WHEN len(f) != 8 THEN 'field_count'
                WHEN list_count([cell_id, x, y, land_cover, slope, roads_dist, developped_dist, change])
                     < len([field FOR field IN f IF field NOT IN ('', 'NA')]) THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM land_values
), observed AS (
    SELECT * EXCLUDE (status) FROM land_statuses WHERE status = 'ok'
)"""

RATING_FILES_LOAD = f"""
WITH {RATING_LINES_CTES}
SELECT s.line_no, s.status, d.user_id, d.movie_id, d.rating
FROM rating_statuses s LEFT JOIN delivered d USING (line_no)"""

MOVIE_TITLES_LOAD = f"WITH {TITLES_CTES} SELECT * FROM titles"

LAND_CSV_LOAD = f"""
WITH {OBSERVATION_LINES_CTES}
SELECT * FROM (SELECT line_no, status FROM land_statuses) LEFT JOIN observed USING (line_no)"""

LAND_CSV_SCHEMA = f"""
WITH split AS (
    SELECT file_name, line_no, [trim(field, ' ' || chr(9)) FOR field IN string_split(line, ',')] AS f
    FROM land_lines
), headers AS (
    SELECT * FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
), header_fields AS (
    SELECT file_name, line_no, len(f) AS width, unnest(f) AS column_name,
           generate_subscripts(f, 1)::INTEGER AS position
    FROM headers
), fields AS (
    SELECT h.file_name, h.position, h.column_name, d.line_no,
           nullif(nullif(d.f[h.position], ''), 'NA') AS text
    FROM header_fields h
    LEFT JOIN split d ON d.file_name = h.file_name AND d.line_no > h.line_no AND len(d.f) = h.width
)
SELECT file_name, position, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN count(text) = count({parse_integer_sql("text")}) THEN 'bigint'
            WHEN count(text) = count({number("text")}) THEN 'double' ELSE 'string' END AS data_type,
       count(line_no) AS n_rows, count(line_no) - count(text) AS n_missing
FROM fields GROUP BY file_name, position, column_name"""

SPARSE_VECTORS_LOAD = rf"""
WITH split AS (
    SELECT line_no, regexp_extract_all(line, '[^ \t]+') AS f FROM vector_lines
), parts AS (
    SELECT line_no, generate_subscripts(f[2:], 1) AS place, string_split(unnest(f[2:]), ':') AS p FROM split
), entries AS (
    SELECT line_no, place, len(p) AS n_parts, {parse_integer_sql("p[1]")} AS idx, {number("p[2]")} AS value FROM parts
), flaws AS (
    SELECT line_no FROM entries
    QUALIFY (n_parts = 2 AND value IS NOT NULL AND idx <= 2147483647
             AND idx > lag(idx, 1, 0) OVER (PARTITION BY line_no ORDER BY place)) IS NOT TRUE
), sound AS (
    SELECT line_no, {number("f[1]")} AS label FROM split ANTI JOIN flaws USING (line_no)
    WHERE label IS NOT NULL
)
SELECT line_no, (idx - 1)::INTEGER AS slot, label, value, coalesce(max(idx) OVER (), 0)::INTEGER AS width
FROM sound LEFT JOIN entries USING (line_no)"""

RATINGS_UPSERT = f"""
WITH {RATING_LINES_CTES}, candidates AS (
    SELECT user_id, movie_id, rating, floor(epoch(rated_at))::BIGINT AS rated_second, 'stored' AS source
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    UNION ALL
    SELECT user_id, movie_id, rating, rated_second, 'delivered' FROM delivered
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_second DESC NULLS LAST, source, rating DESC) = 1"""
