"""Tests for reading text files from disk and for the loads and merges built on the parsers.

All input lines are synthetic, and some are intentionally malformed.
"""

from datetime import UTC, date, datetime
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.ml.linalg import SparseVector

from landreel.plans import loading
from landreel.plans.current_ratings import CurrentRatings
from landreel.sources.lines import read_lines
from landreel.sources.ratings import RATING_SCHEMA
from landreel.sources.titles import parse_movie_titles
from landreel.storage.table import Table
from tests.helpers import (
    frame,
    track_scanned_folders,
    make_lines_df,
    collect_sorted_tuples,
)


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines_by_file = {
        "b.txt": [f"second {n}" for n in range(3000)],
        "a.txt": ["first", "", "x" * 9000, "last"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    actual = collect_sorted_tuples(
        read_lines(small_split_session, str(tmp_path)), "line_no", "line"
    )
    assert actual == list(enumerate(lines_by_file["a.txt"] + lines_by_file["b.txt"], 1))


def test_parses_titles_from_file_with_mixed_encodings(spark, tmp_path):
    # This synthetic catalogue intentionally mixes encodings.
    (tmp_path / "titles").write_bytes(
        b'\xef\xbb\xbf1|Mis\xe9rables|x\n2|old\n 2 |"Caf\xc3\xa9" \nnone\n'
    )
    assert collect_sorted_tuples(
        parse_movie_titles(read_lines(spark, str(tmp_path)))
    ) == [(1, "Misrables"), (2, '"Caf" ')]


def test_load_ratings_is_idempotent(spark, output):
    for _ in range(2):
        result = loading.load_ratings(
            make_lines_df(spark, ["\t1 2\t3 999 x", "1 2"]), output
        )
    assert collect_sorted_tuples(result.table) == [(1, "sample", 1, 2, 3.0, 999)]
    assert collect_sorted_tuples(result.quarantine) == [(2, "sample", "1 2", "short")]
    assert result.n_quarantined == 1


def test_strict_load_fails_before_publishing(spark, output):
    with pytest.raises(loading.MalformedInputError, match="bad_rating"):
        loading.load_ratings(
            make_lines_df(spark, ["1 2 3", "1 2 NaN"]), output, strict=True
        )
    assert not Table(spark, f"{output}/ratings").exists()


def test_header_differences_are_reported(spark, output):
    fields = {"id": "bigint", "name": "string", "size": "double"}
    result = loading.load_observations(
        make_lines_df(spark, ["id, label", "1,a b,NA"]), output, fields
    )
    assert collect_sorted_tuples(result.header_differences) == [
        ("sample", 2, "name", "label"),
        ("sample", 3, "size", None),
    ]
    assert collect_sorted_tuples(result.table, *fields) == [(1, "a b", None)]


def test_short_and_long_vectors_are_stored_as_mllib_vectors(spark, output):
    long_line = "0 " + " ".join(f"{index}:1" for index in range(1, 50_001))
    lines = make_lines_df(
        spark, ["1 2:0.1 5:-3e-9", "", "# note", "1 5:1 2:1", long_line]
    )
    result = loading.load_vectors(lines, output)
    short_row, long_row = result.table.orderBy("line_no").collect()
    assert (short_row.label, short_row.features) == (
        1.0,
        SparseVector(50_000, {1: 0.1, 4: -3e-9}),
    )
    assert long_row.features.numNonzeros() == 50_000
    assert collect_sorted_tuples(result.quarantine, "line_no", "status") == [
        (4, "bad_index")
    ]


def test_merge_is_order_independent_and_idempotent(spark, output):
    stored_at = datetime.fromtimestamp(100, UTC)
    history = frame(
        spark,
        RATING_SCHEMA,
        [(1, m, 5.0, stored_at, date(2023, 1, 1)) for m in (1, 2, 3)],
    )
    batches = {
        "a": ["1 1 1 99", "1 2 2 100", "1 4 1", "bad"],
        "b": ["1 2 3 100", "1 3 1 101", "1 4 2 x"],
    }
    for order in permutations(batches):
        current = CurrentRatings(spark, f"{output}/{order[0]}")
        for name in (*order, order[0]):
            current.start_from(history)
            current.merge(make_lines_df(spark, batches[name]), name)
        assert collect_sorted_tuples(current.table.read()) == [
            (1, 1, 5.0, 100, "stored"),
            (1, 2, 3.0, 100, "delivered"),
            (1, 3, 1.0, 101, "delivered"),
            (1, 4, 2.0, None, "delivered"),
        ]
        assert current.quarantine.read().count() == 1


def test_single_row_merge_reads_and_rewrites_one_partition(spark, output, monkeypatch):
    current = CurrentRatings(spark, output)
    current.merge(
        make_lines_df(spark, [f"{user} 1 3 10" for user in range(200)]), "history"
    )
    existing = set(Path(output).glob("ratings/*/key_part=*"))
    scanned = track_scanned_folders(monkeypatch)
    current.merge(make_lines_df(spark, ["7 1 5 20"]), "one row")
    written = set(Path(output).glob("ratings/*/key_part=*")) - existing
    assert len(existing) >= 8 and len(written) == 1
    assert [partition.name for partition in scanned & existing] == [
        partition.name for partition in written
    ]
    assert collect_sorted_tuples(current.table.read(), "user_id", "rating") == [
        (u, 5 if u == 7 else 3) for u in range(200)
    ]
