"""Tests for versioned directories and tables: overwrites, upserts, idempotent retries and failed writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from landreel.storage.table import Delivery, Table, load_table, save_table
from landreel.storage.versions import (
    VersionLog,
    current_folder,
    load_document,
    new_version,
    save_document,
)
from tests.helpers import frame, explain_plan, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, "key int, value string", values)


def test_load_document_returns_latest_version(spark, output):
    with pytest.raises(FileNotFoundError):
        load_document(spark, output)
    for version in range(1, 12):
        save_document(spark, output, {"number": version})
        assert load_document(spark, output) == {"number": version}


def test_conflicting_commit_is_rejected(spark, output):
    VersionLog(spark, output).publish({"writer": 1}, after=0)
    with pytest.raises(FileExistsError):
        VersionLog(spark, output).publish({"writer": 2}, after=0)
    assert load_document(spark, output) == {"writer": 1}


def test_failed_version_is_not_committed(spark, output):
    with new_version(spark, output) as first_version_dir:
        pass
    with pytest.raises(InterruptedError), new_version(spark, output):
        raise InterruptedError
    assert current_folder(spark, output) == first_version_dir


def test_overwrite_preserves_previous_version_and_unrelated_files(spark, rows, output):
    previous_df = save_table(rows((1, "a")), output)
    Path(output, "notes.txt").write_text("someone else's file")
    save_table(rows((2, "b")), output)
    assert (
        collect_sorted_tuples(previous_df),
        collect_sorted_tuples(load_table(spark, output)),
    ) == ([(1, "a")], [(2, "b")])
    assert Path(output, "notes.txt").exists()


@pytest.mark.parametrize("partition_by", [(), ("key",)])
def test_upsert_updates_deletes_and_reinserts_keys(spark, rows, output, partition_by):
    table = Table(spark, output, key=["key"], partition_by=partition_by)
    table.upsert(rows((1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a")))
    table.upsert(
        rows((1, "c"), (None, "c"), (4, "c")),
        Delivery("feed", 0),
        removed=rows((2, ""), (3, "")),
    )
    table.upsert(
        rows((3, "d"), (3, "e")), Delivery("feed", 1), removed=rows((3, ""), (4, ""))
    )
    table.upsert(rows((1, "replayed")), Delivery("feed", 0))
    assert collect_sorted_tuples(load_table(spark, output)) == [
        (None, "c"),
        (1, "c"),
        (3, "d"),
        (3, "e"),
    ]
    assert collect_sorted_tuples(table.read(col("key") == 3)) == [(3, "d"), (3, "e")]
    table.append(rows((2, "f")))
    assert collect_sorted_tuples(table.read(col("key") == 2)) == [(2, "f")]


def test_deleting_all_keys_leaves_empty_table_with_same_schema(spark, rows, output):
    table = Table(spark, output, key=["key"])
    table.upsert(rows((1, "a")))
    table.upsert(rows(), removed=rows((1, "")))
    assert table.read().dtypes == rows().dtypes and table.read().isEmpty()


def test_failed_append_leaves_table_readable_and_retry_is_idempotent(
    spark, rows, output
):
    table = Table(spark, output)
    table.append(rows((1, "a")))
    failing_df = rows((2, "b")).withColumn(
        "value", raise_error("stopped").cast("string")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, Delivery("week 2"))
    assert collect_sorted_tuples(table.read()) == [(1, "a")]
    for _ in range(2):
        table.append(rows((2, "b")), Delivery("week 2"))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_append_rejects_schema_mismatch(spark, rows, output):
    table = Table(spark, output)
    table.append(rows())
    with pytest.raises(ValueError, match="holds"):
        table.append(rows().withColumn("key", lit("text")))


def test_partitioned_table_reads_all_appends_in_one_scan(spark, rows, output):
    table = Table(spark, output, partition_by=["key"])
    for batch in ([(1, "a"), (2, "b")], [], [(2, "c"), (None, "d")]):
        table.append(rows(*batch))
    assert {value: key for key, value in table.read().collect()} == {
        "a": 1,
        "b": 2,
        "c": 2,
        "d": None,
    }
    assert collect_sorted_tuples(table.read(col("key") == 2)) == [(2, "b"), (2, "c")]
    assert "Union" not in explain_plan(table.read())
