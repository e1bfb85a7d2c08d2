"""DuckDB reference SQL that gives the expected results of the feature queries in tests."""

from landreel.operators.modelling.roles import DEFAULT_MEASURES
from landreel.queries.profiling_sql import SPLIT_EXPR

_EXAMPLES_CTE = f"""examples AS (
    SELECT *, {SPLIT_EXPR} AS split FROM land_cells
    WHERE change IN (0, 1) AND land_cover IS NOT NULL
      AND isfinite(slope) AND isfinite(roads_dist) AND isfinite(developped_dist)
), train AS (
    SELECT * FROM examples WHERE split = 'train'
), indicators AS (
    SELECT land_cover, count(*) AS n, sum(count(*)) OVER () AS total,
           2 + row_number() OVER (ORDER BY count(*) DESC, land_cover::VARCHAR) AS slot
    FROM train GROUP BY land_cover QUALIFY slot < 2 + count(*) OVER ()
)"""

LAND_HOLDOUT_SPLIT = f"SELECT cell_id, change, {SPLIT_EXPR} AS split FROM land_cells"

LAND_CATEGORY_INDEX = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, {name}::VARCHAR) - 1)::INTEGER AS category_index
FROM land_cells WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("land_cover", "change")
)

LAND_FEATURE_VECTORS = f"""
WITH {_EXAMPLES_CTE}, terms AS (
    SELECT cell_id, unnest([0, 1, 2]) AS slot, unnest({list(DEFAULT_MEASURES)}) AS term,
           unnest([{", ".join(DEFAULT_MEASURES)}]) AS value
    FROM examples
    UNION ALL
    SELECT cell_id, slot, 'land_cover=' || land_cover, 1 FROM examples JOIN indicators USING (land_cover)
)
SELECT cell_id, slot::INTEGER AS slot, split, change AS label, term, value,
       (SELECT 3 + count(*) FROM indicators)::INTEGER AS width
FROM terms JOIN examples USING (cell_id)"""

_STANDARD_SCALE_TEMPLATE = "coalesce({0} / (SELECT stddev_samp({0}) FROM train HAVING min({0}) < max({0})), 0) AS {0}_scaled"

LAND_STANDARD_SCALED = f"""
WITH {_EXAMPLES_CTE}
SELECT cell_id, split, {", ".join(map(_STANDARD_SCALE_TEMPLATE.format, DEFAULT_MEASURES))},
       coalesce(1 / sqrt(n * (1 - n / total) / (total - 1)), 0) AS cover_scaled
FROM examples LEFT JOIN indicators USING (land_cover)"""

_MINMAX_SCALE_TEMPLATE = """coalesce(({0} - (SELECT min({0}) FROM train))
                / (SELECT nullif(max({0}) - min({0}), 0) FROM train), 0.5) AS {0}_scaled"""

LAND_MINMAX_SCALED = f"""
WITH {_EXAMPLES_CTE}
SELECT cell_id, split, {", ".join(map(_MINMAX_SCALE_TEMPLATE.format, DEFAULT_MEASURES))}
FROM examples WHERE EXISTS (SELECT * FROM train)"""
