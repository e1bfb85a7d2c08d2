"""End-to-end CLI tests using input files exported from the sample tables."""

import os
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landreel.cli import main
from landreel.queries import models, rasters_sql
from landreel.storage.table import load_table
from tests.helpers import assert_tables_equal, run_sql, collect_sorted_tuples

BBOX_ARGS = ["--box", "-75.229225", "40.003686", "-75.107345", "40.084375"]


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def files(tables, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("files")
    for table in (
        "rating_lines",
        "movie_lines",
        "land_lines",
        "vector_lines",
        "raster_files",
    ):
        (root / table).mkdir()
    for table in ("rating_lines", "movie_lines", "land_lines", "vector_lines"):
        lines_by_file = defaultdict(list)
        for row in (
            pq.read_table(f"{tables}/{table}.parquet").sort_by("line_no").to_pylist()
        ):
            line = (
                row["line"] if isinstance(row["line"], bytes) else row["line"].encode()
            )
            lines_by_file[row.get("file_name", "all")].append(line + b"\n")
        for file_name, lines in lines_by_file.items():
            (root / table / file_name).write_bytes(b"".join(lines))
    for row in pq.read_table(f"{tables}/raster_files.parquet").to_pylist():
        path = root / "raster_files" / row["file_name"]
        path.write_bytes(row["content"] or b"")
        os.utime(path, (row["file_id"], row["file_id"]))
    return root


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_streaming_ingestion_matches_batch_load(spark, files, output):
    run("load", "ratings", files / "rating_lines", f"{output}/batch")
    run("stream-ratings", files / "rating_lines", f"{output}/stream")
    batch_df, stream_df = (
        load_table(spark, f"{output}/{mode}/ratings") for mode in ("batch", "stream")
    )
    assert_tables_equal(batch_df.drop("line_no"), stream_df.drop("line_no"))


def test_land_change_training_and_scoring_jobs(spark, tables, files, output):
    run("model-land-change", files / "land_lines", output)
    assert_tables_equal(
        load_table(spark, f"{output}/assessment"),
        models.land_change_model(spark, tables),
    )
    run("score-cells", f"{tables}/land_cells.parquet", f"{output}/model", output)
    run(
        "stream-observations",
        files / "land_lines",
        f"{output}/live",
        "--model",
        f"{output}/model",
    )
    for scores_path in ("scores", "live/scoring/scores"):
        assert (
            load_table(spark, f"{output}/{scores_path}")
            .filter("probability BETWEEN 0 AND 1")
            .count()
            > 400
        )


@pytest.mark.parametrize("job", ["model-land-change", "model-by-header"])
def test_trains_model_on_custom_columns(spark, tmp_path, output, job):
    lines = [
        f"{plot},{'wet' if plot % 3 else 'dry'},{plot % 7},{int(plot % 7 > 4)}"
        for plot in range(200)
    ]
    (tmp_path / "plots.csv").write_text("\n".join(["plot,soil,depth,flooded", *lines]))
    role_args = "--covariates soil depth --categorical soil --target flooded --key plot --holdout-share 0.5"
    run(job, tmp_path / "plots.csv", output, *role_args.split())
    assert [row.auc for row in load_table(spark, f"{output}/assessment").collect()] == [
        1,
        1,
    ]


def test_resolves_columns_by_header_name(spark, files, tmp_path, output):
    (tmp_path / "reordered").mkdir()
    for path in (files / "land_lines").iterdir():
        lines = [
            ",".join(["note", *reversed(line.split(","))])
            for line in path.read_text().splitlines()
        ]
        (tmp_path / "reordered" / path.name).write_text("\n".join(lines))
    run("model-land-change", files / "land_lines", f"{output}/usual")
    run("model-land-change", tmp_path / "reordered", f"{output}/reordered")
    assert_tables_equal(
        *(
            load_table(spark, f"{output}/{variant}/coefficients")
            for variant in ("usual", "reordered")
        ),
        1e-6,
    )
    assert load_table(spark, f"{output}/usual/header_differences").isEmpty()
    assert not load_table(spark, f"{output}/reordered/header_differences").isEmpty()


def test_profile_supports_custom_columns(spark, tmp_path, output):
    (tmp_path / "plots.csv").write_text("depth,flooded\n1,0\n3,0\n8,1\n")
    run(
        "profile-observations",
        tmp_path / "plots.csv",
        output,
        "--covariates",
        "depth",
        "--target",
        "flooded",
    )
    assert collect_sorted_tuples(
        load_table(spark, f"{output}/classes"), "flooded", "mean_depth"
    ) == [(0, 2), (1, 8)]


def test_profile_infers_column_types(spark, tmp_path, output):
    (tmp_path / "cells.csv").write_text(
        "slope,roads_dist,developped_dist,change\n1.5,2,NA,0\n2.5,4,6,1\n"
    )
    run("profile-observations", tmp_path / "cells.csv", output)
    columns = load_table(spark, f"{output}/columns").orderBy("position").collect()
    assert [(c.data_type, c.n_nulls) for c in columns] == [
        ("double", 0),
        ("int", 0),
        ("int", 1),
        ("int", 0),
    ]


def test_runs_query_by_name(spark, tables, output):
    run("query", "cover_transitions", tables, "--save", output)
    assert_tables_equal(
        load_table(spark, output), run_sql(tables, rasters_sql.COVER_TRANSITIONS)
    )


def test_list_unused_reports_superseded_version_directories(
    spark, tables, output, capsys
):
    run("query", "land_preview", tables, "--save", output)
    (first_version_dir,) = Path(output).glob("2*")
    Path(output, "not-ours").mkdir()
    run("query", "land_preview", tables, "--save", output)
    capsys.readouterr()
    run("list-unused", output)
    assert capsys.readouterr().out.split() == [str(first_version_dir)]
