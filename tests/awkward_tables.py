"""Edge-case and empty variants of the sample tables for the tests.

All added rows are synthetic test data, including the deliberately corrupted lines.
"""

from datetime import UTC, date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

TABLES = (
    "ratings",
    "rating_lines",
    "movie_lines",
    "land_cells",
    "land_lines",
    "vector_lines",
    "forecasts",
    "cover_blocks",
    "raster_files",
    "study_areas",
)
FIRST_ID = 10**12


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write each table as a directory containing the sample file and a file of edge-case rows."""
    for name in TABLES:
        sample = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            dict(zip(sample.column_names, row, strict=True))
            for row in _EDGE_CASE_BUILDERS[name](sample)
        ]
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(sample, table_dir / "sample.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, sample.schema), table_dir / "awkward.parquet"
        )


def _with_ids(rows):
    return [(FIRST_ID + 3 * index, *row) for index, row in enumerate(rows)]


def _edge_case_ratings(sample):
    noon = datetime(2023, 5, 1, 12, tzinfo=UTC)
    base_date = date(2023, 5, 1)
    late_date = date(2023, 12, 24)
    movie_ids = pc.unique(sample["movie_id"].drop_null()).to_pylist()
    return [
        *[(7, 50, 4.0, noon, base_date)] * (sample.num_rows // 2),
        *[
            (
                -5,
                movie_id,
                1.0 + movie_id % 5,
                noon,
                late_date if movie_id % 3 else base_date,
            )
            for movie_id in range(1, 700)
        ],
        *[(2**62, movie_id, 3.0, None, base_date) for movie_id in movie_ids],
        *[
            (user_id, movie_id, 0.0, noon, base_date)
            for user_id in range(1, 60)
            for movie_id in (-1, 2**40)
        ],
        (1, 2, 3.0, datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC), base_date),
        (7, 50, 4.0, noon, late_date),
        (8, 50, inf, noon, base_date),
        (8, 51, -inf, noon, base_date),
        (None, None, None, None, base_date),
    ]


def _edge_case_rating_lines(_):
    lines = [
        "1 2 1e999",
        "1 2 3\r",
        "1 2 3\n",
        "1 2 3 4",
        "1 2 ٣",
        "١ 2 3",
        "1 2 .",
        "1 2 -.5 -7",
        "+0 -0 3. 1e3",
        "1 2 0x10",
        "1 2 1d",
        "999999999999999999 1 1E0 9999999999999999999",
        "9999999999999999999 1 1",
        "1.0 2 3",
        "1\x0b2\x0c3",
        " \t ",
        *["7 50 4 1700000000"] * 500,
    ]
    return _with_ids(
        [*[("odd file.data", line) for line in lines], ("only-bad.data", "nothing")]
    )


def _edge_case_movie_lines(_):
    lines = [
        b'\xff5\xfe0| "Mis\xe9" |x',
        b"3|",
        b"+4\t|\xe2\x98\x85",
        b"5\n|x",
        b"|",
        b"-1|a\\b'c\x00d",
    ]
    return _with_ids((line,) for line in lines)


def _edge_case_land_cells(_):
    rows = [
        ("Far", 1e300, -1e300, 0, 1.0, 2.0, 3.0, 0, 1.0),
        ("Far", nan, 0.0, -7, inf, 2.0, -10.0, 1, -inf),
        ("", inf, -inf, 1000, 1.0, -inf, 150.0, 0, nan),
        (None, -2400001.0, 3300001.0, None, None, None, 1e22, 1, None),
        ("Far", 1745000.0, 2080000.0, 2**31 - 1, 1.0, 2.0, 3.0, -1, 5.0),
    ]
    return [*_with_ids(rows), (-3, "Far", 0.0, 0.0, 41, nan, 0.0, 0.0, None, 0.0)]


def _edge_case_land_lines(_):
    rows = [
        ("headless.csv", "1,2,3,41,5,6,7,1"),
        (
            "headless.csv",
            "cell_id,x,y,land_cover,slope,roads_dist,developped_dist,change",
        ),
        ("headless.csv", ",,,,,,,"),
        ("headless.csv", "NA, NA ,na,,,,,"),
        ("headless.csv", "+007,1e999,3,41,5,6,7,1"),
        ("headless.csv", "+007,2,3,9999999999,5,6,7,9999999999"),
        ("header-only.csv", " cell_id ,,other"),
        ("blank-first.csv", " "),
        ("blank-first.csv", ""),
        ("blank-first.csv", "12"),
        ("gaps.csv", "a,b"),
        ("gaps.csv", "NA,1.5"),
    ]
    return _with_ids(rows)


def _edge_case_vector_lines(_):
    lines = [
        "1 2147483647:1",
        "1 2147483648:1",
        "0 +3:0 4:-0",
        "1 3:1e999",
        "1e999",
        "1 3:4:5",
        "1 3:",
        "1 3.0:1",
        "1 -1:1",
        "2.5\t1:1 ",
        "1 1:1 # note",
        "  # note",
    ]
    return _with_ids((line,) for line in lines)


def _edge_case_forecasts(sample):
    return [
        *[(1, "smooth", "test", 1, 0.25)] * (sample.num_rows // 2),
        *[
            (cell_id, "tiny", "test", cell_id % 2, 1e-12 * (cell_id % 7))
            for cell_id in range(40)
        ],
        *[
            (cell_id, "untested", "train", cell_id % 2, cell_id / 10)
            for cell_id in range(11)
        ],
        *[
            (cell_id, "perfect", "test", cell_id % 2, 0.1 + cell_id % 2 / 2)
            for cell_id in range(6)
        ],
        (1, "Smooth", "validation", 1, 1.0),
        (2, "smooth", "train", 2, 0.5),
        (3, "smooth", "train", 0, -0.0),
        (4, "smooth", "train", 1, inf),
    ]


def _edge_case_cover_blocks(sample):
    max_x = pc.max(sample["block_x"]).as_py()
    max_y = pc.max(sample["block_y"]).as_py()
    earlier_ts = datetime(2024, 3, 1, tzinfo=UTC)
    later_ts = datetime(2024, 7, 1, tzinfo=UTC)
    edge_case_cells = [
        0,
        -1,
        127,
        -128,
        255,
        70_000,
        2**31 - 1,
        -(2**31),
        None,
        22,
    ] * 110
    rows = [
        (2011, max_x + 1, max_y, earlier_ts, edge_case_cells),
        (2001, max_x + 1, max_y, earlier_ts, []),
        (2011, max_x, max_y, later_ts, None),
        (2011, max_x + 40, max_y + 30, earlier_ts, [41] * 1024),
        (2011, max_x + 40, max_y + 30, later_ts, [None] * 1024),
        (2011, max_x + 70, max_y, later_ts, [21, 41] * 300),
        (2001, max_x + 70, max_y, earlier_ts, [81] * 1024),
        (2001, -1, -1, earlier_ts, [11] * 1024),
        (2011, -1, -1, earlier_ts, [11, 23, 23] * 300),
        (1992, max_x, max_y, earlier_ts, [90] * 1000),
    ]
    rows_with_ids = _with_ids(rows)
    return rows_with_ids + rows_with_ids[:1] * 30


def _edge_case_study_areas(_):
    def make_ring(*points):
        return [{"lon": lon, "lat": lat} for lon, lat in points]

    rows = [
        (
            "world",
            -180.0,
            -90.0,
            180.0,
            90.0,
            make_ring((-180, -90), (180, -90), (180, 90), (-180, 90)),
        ),
        ("endless", -inf, -inf, inf, inf, make_ring((-80, 30), (-70, 30), (inf, 50))),
        (
            "not a number",
            -80.0,
            30.0,
            nan,
            50.0,
            make_ring((-80, 30), (nan, 30), (-75, 50)),
        ),
        (
            "upside down",
            -80.0,
            50.0,
            -70.0,
            30.0,
            [*make_ring((-80, 30), (-70, 30), (-75, 50)), None],
        ),
        ("line", -75.2, 30.0, -75.2, 50.0, make_ring((-80, 30), (None, 30), (-75, 50))),
        (
            "huge",
            -1e300,
            -1e300,
            1e300,
            1e300,
            make_ring((-1e6, -1e6), (1e6, -1e6), (0, 1e6)),
        ),
        (None, None, None, None, None, []),
    ]
    return _with_ids(rows)


_EDGE_CASE_BUILDERS = {
    "ratings": _edge_case_ratings,
    "rating_lines": _edge_case_rating_lines,
    "movie_lines": _edge_case_movie_lines,
    "land_cells": _edge_case_land_cells,
    "land_lines": _edge_case_land_lines,
    "vector_lines": _edge_case_vector_lines,
    "forecasts": _edge_case_forecasts,
    "cover_blocks": _edge_case_cover_blocks,
    "raster_files": lambda _: _with_ids(
        [("short.tif", b"II*\0"), ("lost.tif", b"MM\0*\xff\xff\xff\xff")]
    ),
    "study_areas": _edge_case_study_areas,
}
