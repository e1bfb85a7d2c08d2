"""DuckDB reference SQL that gives the expected results of the profiling queries in tests."""

from itertools import combinations

SPLIT_EXPR = (
    "CASE WHEN md5(cell_id || ':100') < '4ccccccd' THEN 'test' ELSE 'train' END"
)

_COLUMN_TYPES = {
    "cell_id": "bigint",
    "county": "string",
    "x": "double",
    "y": "double",
    "land_cover": "int",
    "slope": "double",
    "roads_dist": "double",
    "developped_dist": "double",
    "change": "int",
    "mv": "double",
}


def class_profile_sql(table: str) -> str:
    """Build SQL for the row count, share and numeric covariate means per ``change`` value."""
    return f"""
SELECT change, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       avg(slope) FILTER (isfinite(slope)) AS mean_slope,
       avg(roads_dist) FILTER (isfinite(roads_dist)) AS mean_roads_dist,
       avg(developped_dist) FILTER (isfinite(developped_dist)) AS mean_developped_dist
FROM {table} GROUP BY change"""


LAND_TABLE_SHAPE = " UNION ALL ".join(
    f"""
SELECT {position} AS position, '{name}' AS column_name, '{data_type}' AS data_type,
       count(*) AS n_rows, count(*) - count({name}) AS n_nulls
FROM land_cells"""
    for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), 1)
)

LAND_PREVIEW = """
SELECT (row_number() OVER (ORDER BY cell_id))::INTEGER AS position, cell_id, land_cover, slope,
       roads_dist, developped_dist, change, count(*) OVER () AS table_rows
FROM land_cells QUALIFY position <= 5"""

LAND_DESCRIBE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(v) AS n_values, count(*) - count(v) AS n_missing,
       avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS minimum, max(v) AS maximum
FROM (SELECT CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS v FROM land_cells)"""
    for name, data_type in _COLUMN_TYPES.items()
    if data_type != "string"
)

LAND_CLASS_PROFILE = class_profile_sql("land_cells")

LAND_VALUE_COUNTS = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM land_cells GROUP BY {name}""" for name in ("land_cover", "county"))

LAND_CORRELATIONS = " UNION ALL ".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM land_cells WHERE {"change IN (0, 1)" if a == "change" else f"isfinite({a})"} AND isfinite({b})"""
    for a, b in combinations(
        ("change", "developped_dist", "mv", "roads_dist", "slope"), 2
    )
)

CHANGE_RATE_BY_DISTANCE = """
WITH used AS (SELECT * FROM land_cells WHERE change IN (0, 1) AND isfinite(developped_dist))
SELECT land_cover, floor(developped_dist / 150) * 150 AS band_start, count(*) AS n_cells,
       sum(change)::BIGINT AS n_changed, avg(change) AS change_rate,
       avg(change) / (SELECT nullif(avg(change), 0) FROM used) AS lift
FROM used GROUP BY land_cover, band_start"""

LAND_SPLIT_PREVALENCE = f"""
SELECT split, count(*) AS n_rows, sum(change)::BIGINT AS n_changed, avg(change) AS prevalence
FROM (SELECT change, unnest([{SPLIT_EXPR}, 'all']) AS split FROM land_cells WHERE change IN (0, 1))
GROUP BY split"""
