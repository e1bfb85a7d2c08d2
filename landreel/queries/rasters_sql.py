"""Cell-level DuckDB reference SQL that gives the expected results of the land-cover block queries.

The projections are reimplemented from their published constants and the inverse is solved
iteratively, so the reference SQL shares no code with the library under test.
"""

# The eccentricity of GRS80, and the cone constants n, C and rho-zero of EPSG:5070.
_ECCENTRICITY = "sqrt((2 - 1 / 298.257222101e0) / 298.257222101e0)"


def _albers_q_sql(lat: str) -> str:
    return f"""((1 - pow({_ECCENTRICITY}, 2)) * (sin({lat}) / (1 - pow({_ECCENTRICITY} * sin({lat}), 2))
        - ln((1 - {_ECCENTRICITY} * sin({lat})) / (1 + {_ECCENTRICITY} * sin({lat}))) / (2 * {_ECCENTRICITY})))"""


def _albers_m_squared_sql(lat: str) -> str:
    return f"(pow(cos({lat}), 2) / (1 - pow({_ECCENTRICITY} * sin({lat}), 2)))"


_SOUTH, _NORTH = "radians(29.5)", "radians(45.5)"
_ALBERS_N = f"(({_albers_m_squared_sql(_SOUTH)} - {_albers_m_squared_sql(_NORTH)}) / ({_albers_q_sql(_NORTH)} - {_albers_q_sql(_SOUTH)}))"
_ALBERS_C = f"({_albers_m_squared_sql(_SOUTH)} + {_ALBERS_N} * {_albers_q_sql(_SOUTH)})"


def _albers_rho_sql(lat: str) -> str:
    return f"(6378137 * sqrt({_ALBERS_C} - {_ALBERS_N} * {_albers_q_sql(lat)}) / {_ALBERS_N})"


_ALBERS_RHO_0 = _albers_rho_sql("radians(23)")
_BBOX_PREDICATE = (
    "lon BETWEEN -75.229225 AND -75.107345 AND lat BETWEEN 40.003686 AND 40.084375"
)
_AREA_PREDICATE = """lon BETWEEN west AND east AND lat BETWEEN south AND north
    AND NOT isnan(east) AND NOT isnan(north)"""


def _cells_cte(name: str = "cells", condition: str = "true") -> str:
    return f"""{name} AS (
    SELECT map_year, 32 * block_x::BIGINT + i % 32 AS cell_x, 32 * block_y::BIGINT + i // 32 AS cell_y,
           land_cover
    FROM (
        SELECT map_year, block_x, block_y, unnest(cells) AS land_cover,
               generate_subscripts(cells, 1) - 1 AS i
        FROM (
            SELECT * FROM cover_blocks WHERE {condition}
            QUALIFY row_number() OVER (PARTITION BY map_year, block_x, block_y ORDER BY block_id DESC) = 1
        )
    ) WHERE i < 1024 AND land_cover IS NOT NULL
)"""


def _lon_lat_cte() -> str:
    subquery = f"""
    SELECT *, -2400000 + 30 * (cell_x + 0.5e0) AS east_m,
           {_ALBERS_RHO_0} - (3300000 - 30 * (cell_y + 0.5e0)) AS down_m,
           ({_ALBERS_C} - pow({_ALBERS_N} / 6378137, 2) * (east_m * east_m + down_m * down_m)) / {_ALBERS_N} AS q,
           asin(q / 2) AS phi
    FROM cells"""
    for _ in range(4):
        derivative = f"2 * (1 - pow({_ECCENTRICITY}, 2)) * cos(phi) / pow(1 - pow({_ECCENTRICITY} * sin(phi), 2), 2)"
        subquery = f"SELECT * REPLACE (phi + (q - {_albers_q_sql('phi')}) / ({derivative}) AS phi) FROM ({subquery})"
    return f"""placed AS MATERIALIZED (
    SELECT map_year, cell_x, cell_y, land_cover,
           -96 + degrees(atan2(east_m, down_m)) / {_ALBERS_N} AS lon, degrees(phi) AS lat
    FROM ({subquery})
)"""


def _pixel_centre_sql(zoom: int) -> str:
    world_size_px = 256 * 2**zoom
    return f"""(px + 0.5e0) / {world_size_px} * 360 - 180 AS lon,
           degrees(atan(sinh(pi() * (1 - 2 * (py + 0.5e0) / {world_size_px})))) AS lat"""


_GEOLOCATED_CTES = f"{_cells_cte()}, {_lon_lat_cte()}"

# Generate 3x3 candidate pixels around each cell centre, then join each pixel to its source cell.
_RESAMPLE_CTES = f"""proposed AS (
    SELECT DISTINCT floor((lon + 180) / 360 * 1048576)::BIGINT + around % 3 - 1 AS px,
           floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 1048576)::BIGINT + around // 3 - 1 AS py
    FROM (SELECT lon, lat, unnest(range(9)) AS around FROM placed)
), sources AS (
    SELECT px, py, {_pixel_centre_sql(12)}, {_albers_rho_sql("radians(lat)")} AS rho, {_ALBERS_N} * radians(lon + 96) AS theta,
           floor((rho * sin(theta) + 2400000) / 30)::BIGINT AS cell_x,
           floor((3300000 - ({_ALBERS_RHO_0} - rho * cos(theta))) / 30)::BIGINT AS cell_y
    FROM proposed
), pixels AS (
    SELECT map_year, px, py, lon, lat, cell_x, cell_y, land_cover
    FROM sources JOIN cells USING (cell_x, cell_y)
)"""
_PIXELS_CTES = f"{_GEOLOCATED_CTES}, {_RESAMPLE_CTES}"

_CHECKSUM_AGGREGATES = """count(land_cover) AS pixels,
       sum(land_cover * (256 * ((py >> up) % 256) + (px >> up) % 256 + 1))::BIGINT AS checksum"""


def _pyramid_sql(
    pixel_table: str, group_columns: str = "", figures: str = _CHECKSUM_AGGREGATES
) -> str:
    return f"""
SELECT {group_columns} (12 - up)::INTEGER AS zoom, (px >> up) // 256 AS tile_x, (py >> up) // 256 AS tile_y,
       {figures}
FROM (SELECT *, unnest(range(13)) AS up FROM {pixel_table})
WHERE (px + 1) % (1 << up) = 0 AND (py + 1) % (1 << up) = 0 GROUP BY {group_columns} zoom, tile_x, tile_y"""


COVER_REPROJECT = (
    f"WITH {_PIXELS_CTES} SELECT px, py, land_cover FROM pixels WHERE map_year = 2011"
)

COVER_TILES = f"""
WITH {_cells_cte()}
SELECT map_year, cell_x >> 8 AS tile_x, cell_y >> 8 AS tile_y, count(*) AS cells,
       sum(land_cover * (256 * (cell_y & 255) + (cell_x & 255) + 1))::BIGINT AS checksum
FROM cells GROUP BY map_year, tile_x, tile_y"""

DEVELOPED_NEIGHBOURHOOD_LAYER = f"""
WITH {_cells_cte()},
visits AS (
    SELECT map_year, cell_x + dx AS cell_x, cell_y + dy AS cell_y, land_cover BETWEEN 21 AND 24 AS developed
    FROM cells, range(-5, 6) across(dx), range(-5, 6) down(dy)
    WHERE dx * dx + dy * dy BETWEEN 1 AND 25),
shares AS (
    SELECT map_year, cell_x, cell_y, avg(developed::INT) AS share
    FROM visits SEMI JOIN cells USING (map_year, cell_x, cell_y) GROUP BY ALL)
SELECT map_year, cell_x >> 8 AS tile_x, cell_y >> 8 AS tile_y, count(*) AS cells, avg(share) AS mean_share,
       sum(share * (256 * (cell_y & 255) + (cell_x & 255) + 1)) AS checksum
FROM shares GROUP BY map_year, tile_x, tile_y"""

COVER_MASK = f"WITH {_GEOLOCATED_CTES} SELECT map_year, cell_x, cell_y, land_cover FROM placed WHERE {_BBOX_PREDICATE}"

COVER_PYRAMID_FULL = f"WITH {_PIXELS_CTES} {_pyramid_sql('pixels', 'map_year,')}"

PYRAMID_REFRESH = f"""
WITH {_cells_cte("late", "map_year = 2011")},
{_cells_cte("early", "map_year = 2011 AND issued_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'")}, cells AS (
    SELECT * FROM late UNION ALL SELECT * REPLACE (0 AS map_year) FROM early
), {_lon_lat_cte()}, {_RESAMPLE_CTES}, compared AS (
    SELECT px, py, now.land_cover, now.land_cover IS DISTINCT FROM before.land_cover AS differs
    FROM (SELECT * FROM pixels WHERE map_year = 2011) now
    FULL JOIN (SELECT * FROM pixels WHERE map_year = 0) before USING (px, py)
)
{_pyramid_sql("compared", figures=f"{_CHECKSUM_AGGREGATES}, count(*) FILTER (differs) AS changed_pixels")}
HAVING count(land_cover) > 0"""

LAYER_WINDOW_READ = f"""
WITH {_PIXELS_CTES}, halved AS (
    SELECT px // 2 AS px, py // 2 AS py, land_cover FROM pixels
    WHERE map_year = 2011 AND pixels.px % 2 = 1 AND pixels.py % 2 = 1
)
SELECT px, py, land_cover FROM (SELECT *, {_pixel_centre_sql(11)} FROM halved) WHERE {_BBOX_PREDICATE}"""

COVER_AGGREGATE = f"""
WITH {_cells_cte()}, counts AS (
    SELECT map_year, floor(cell_x / 10)::BIGINT AS coarse_x, floor(cell_y / 10)::BIGINT AS coarse_y,
           land_cover AS class, count(*) AS n
    FROM cells GROUP BY ALL
)
SELECT map_year, coarse_x, coarse_y, sum(n)::INTEGER AS data_cells,
       first(class ORDER BY n DESC, class) AS land_cover,
       coalesce(sum(n) FILTER (class BETWEEN 21 AND 24), 0) / sum(n) AS developed_share
FROM counts GROUP BY map_year, coarse_x, coarse_y"""

COVER_TRANSITIONS = f"""
WITH {_cells_cte()}
SELECT a.land_cover AS class_2001, b.land_cover AS class_2011, count(*) AS cells,
       count(*) * 0.09e0 AS hectares, count(*) / sum(count(*)) OVER (PARTITION BY a.land_cover) AS share
FROM (SELECT * FROM cells WHERE map_year = 2001) a
FULL JOIN (SELECT * FROM cells WHERE map_year = 2011) b USING (cell_x, cell_y)
GROUP BY a.land_cover, b.land_cover"""

COVER_CHANGE_BUDGET = f"""
SELECT land_cover, sum((class_2001 = class_2011)::INTEGER * cells)::BIGINT AS kept,
       sum((class_2001 != land_cover)::INTEGER * cells)::BIGINT AS gained,
       sum((class_2011 != land_cover)::INTEGER * cells)::BIGINT AS lost,
       gained - lost AS net_change, 2 * least(gained, lost) AS swapped
FROM (SELECT *, unnest(list_distinct([class_2001, class_2011])) AS land_cover FROM ({COVER_TRANSITIONS}))
WHERE class_2001 IS NOT NULL AND class_2011 IS NOT NULL GROUP BY land_cover"""

COVER_AT_OBSERVATIONS = f"""
WITH {_cells_cte()}
SELECT o.land_cover AS observed, m.land_cover AS mapped, count(*) AS n_cells,
       count(*) / sum(count(*)) OVER (PARTITION BY o.land_cover) AS share
FROM land_cells o LEFT JOIN (SELECT * FROM cells WHERE map_year = 2001) m
  ON cell_x = floor((x + 2400000) / 30) AND cell_y = floor((3300000 - y) / 30)
GROUP BY o.land_cover, m.land_cover"""

COVER_MAP_ACCURACY = f"""
SELECT land_cover, sum((observed = land_cover)::INTEGER * n_cells)::BIGINT AS n_observed,
       sum((mapped = land_cover)::INTEGER * n_cells)::BIGINT AS n_mapped,
       sum((observed = mapped)::INTEGER * n_cells) / nullif(n_observed, 0) AS producers_accuracy,
       sum((observed = mapped)::INTEGER * n_cells) / nullif(n_mapped, 0) AS users_accuracy
FROM (SELECT *, unnest(list_distinct([observed, mapped])) AS land_cover FROM ({COVER_AT_OBSERVATIONS}))
WHERE observed IS NOT NULL AND mapped IS NOT NULL GROUP BY land_cover"""

AREA_COVER_STATS = f"""
WITH {_GEOLOCATED_CTES}
SELECT area_id, map_year, land_cover, count(*) AS cells, count(*) * 0.09e0 AS hectares,
       count(*) / sum(count(*)) OVER (PARTITION BY area_id, map_year) AS share
FROM placed JOIN study_areas ON {_AREA_PREDICATE} GROUP BY area_id, map_year, land_cover"""

AREA_OUTLINE_MASK = f"""
WITH {_GEOLOCATED_CTES}, rings AS (
    SELECT area_id, outline FROM study_areas
    WHERE len(outline) >= 3
      AND len(outline) = len([p FOR p IN outline IF isfinite(p.lon) AND isfinite(p.lat)])
), edges AS (
    SELECT area_id, unnest(outline) AS a, unnest(list_concat(outline[2:], outline[:1])) AS b FROM rings
), inside AS (
    SELECT area_id, cell_x, cell_y, land_cover
    FROM placed JOIN edges ON lat >= least(a.lat, b.lat) AND lat < greatest(a.lat, b.lat)
    WHERE map_year = 2011 AND lon < a.lon + (lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT area_id, land_cover, count(*) AS cells, sum(cell_x)::BIGINT AS x_sum, sum(cell_y)::BIGINT AS y_sum
FROM inside GROUP BY area_id, land_cover"""

AREA_LAYERS = f"""
WITH {_PIXELS_CTES}, masked AS (
    SELECT area_id, px, py, land_cover FROM pixels JOIN study_areas ON {_AREA_PREDICATE} WHERE map_year = 2011
)
{_pyramid_sql("masked", "area_id,")}"""
