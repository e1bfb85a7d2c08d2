"""Test helpers for building inputs and comparing results."""

import io
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landreel.runtime import create_literal_df
from landreel.sources.lines import LINE_SCHEMA
from landreel.storage.table import Table


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, list(rows), schema)


def make_lines_df(
    spark: SparkSession, lines: Iterable[str], file_name: str = "sample"
) -> DataFrame:
    return frame(
        spark,
        LINE_SCHEMA,
        [(line_number, file_name, line) for line_number, line in enumerate(lines, 1)],
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
):
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        t.sort_by([(f.name, "ascending") for f in sort_fields])
        for t in (actual, expected)
    )
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance / 1000,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def track_scanned_folders(monkeypatch) -> set[Path]:
    """Patch ``Table._scan`` and return a set that records the directories read by subsequent scans."""
    scanned_dirs, original_scan = set(), Table._scan

    def spy_scan(table: Table, *args) -> DataFrame:
        df = original_scan(table, *args)
        scanned_dirs.update(
            Path(uri.removeprefix("file://")).parent for uri in df.inputFiles()
        )
        return df

    monkeypatch.setattr(Table, "_scan", spy_scan)
    return scanned_dirs
