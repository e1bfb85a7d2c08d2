"""Tests for the results and partition sizes of high-cardinality aggregations."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from landreel import runtime
from landreel.operators import grouping
from landreel.operators.similarity import neighbours, pairs
from landreel.queries import similarity
from tests.helpers import assert_tables_equal


def test_aggregate_by_key_handles_skewed_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(grouping, "HEAVY_ROWS", 1000)
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 > 0 THEN id div 4 END AS key"
    df = spark.range(30_000).selectExpr(key_expr, "nullif(id % 2, 0) AS kind", "id")
    total = F.sum("id").alias("total")
    assert_tables_equal(
        grouping.aggregate_by_key(df, ["key", "kind"], total),
        df.groupBy("key", "kind").agg(total),
    )
    assert grouping.aggregate_by_key(df.limit(0), ["key", "kind"], total).isEmpty()


@pytest.fixture
def rows_per_task(spark, tmp_path, monkeypatch) -> Callable[..., list[int]]:
    """Run a query on 60,000 ratings up to ``step`` and count the rows per partition of its last DataFrame argument."""
    ratings = spark.range(60_000).selectExpr(
        "id div 6 AS user_id", "id % 30000 AS movie_id", "1D + id % 5 AS rating"
    )
    ratings.write.parquet(f"{tmp_path}/ratings.parquet")
    spark.sql("SELECT 1L AS line_no, binary('1|Title') AS line").write.parquet(
        f"{tmp_path}/movie_lines.parquet"
    )
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2000)
    partition_sizes = []

    def record_sizes_and_abort(*args):
        df = [arg for arg in args if isinstance(arg, DataFrame)][-1]
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        raise InterruptedError

    def run(query: Callable, module=pairs, step: str = "staged") -> list[int]:
        monkeypatch.setattr(module, step, record_sizes_and_abort)
        with pytest.raises(InterruptedError):
            query(spark, str(tmp_path))
        return partition_sizes

    return run


def test_walk_rank_aggregates_ratings_in_bounded_partitions(rows_per_task):
    partition_sizes = rows_per_task(similarity.similarity_walk_rank)
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 3000


def test_medians_are_computed_in_bounded_partitions(rows_per_task):
    partition_sizes = rows_per_task(
        similarity.similar_movies_centred, neighbours, "lookup_join"
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1500


def test_audiences_are_built_in_bounded_partitions(rows_per_task):
    partition_sizes = rows_per_task(similarity.movie_audience_overlap, neighbours)
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 3000


def test_neighbour_table_aggregates_ratings_in_bounded_partitions(rows_per_task):
    partition_sizes = rows_per_task(similarity.similar_movies_all)
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 3000


def test_similarity_components_aggregate_ratings_in_bounded_partitions(rows_per_task):
    partition_sizes = rows_per_task(similarity.similarity_components)
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 3000


@pytest.mark.parametrize(
    "query", ["similar_movies_all", "similar_movies_approx", "movie_pair_similarities"]
)
def test_staged_cells_are_read_in_bounded_partitions(
    spark, tmp_path, rows_per_task, query
):
    ratings = spark.range(60_000).selectExpr(
        "id div 6 AS user_id", "id % 600 AS movie_id", "1D + id % 5 AS rating"
    )
    ratings.write.parquet(f"{tmp_path}/ratings.parquet", mode="overwrite")
    partition_sizes = rows_per_task(getattr(similarity, query), pairs, "find_hits")
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 5000
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_ratings_are_read_in_bounded_partitions(spark, tmp_path, monkeypatch):
    ratings = spark.range(0, 60_000, 1, 30).selectExpr(
        "id div 6 AS user_id", "id % 600 AS movie_id", "1D AS rating"
    )
    ratings.write.parquet(f"{tmp_path}/ratings")
    partition_sizes = []

    def record_partition_sizes(cells: DataFrame) -> DataFrame:
        partition_counts = (
            spark.read.parquet(f"{tmp_path}/ratings")
            .groupBy(spark_partition_id())
            .count()
        )
        partition_sizes.extend(size for _, size in partition_counts.collect())
        return cells

    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(pairs, "staged", record_partition_sizes)
    pairs.stage_rating_cells(spark.read.parquet(f"{tmp_path}/ratings"))
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 5000


@pytest.mark.parametrize(("own", "within"), [("3", "500"), ("900", "900")])
def test_bounded_scans_restores_session_config(spark, own, within):
    session = spark.newSession()
    session.conf.set(runtime.SCAN_TASKS_SETTING, own)
    with pytest.raises(InterruptedError), runtime.bounded_scans(
        session, 500 * runtime.ROWS_PER_TASK
    ):
        assert session.conf.get(runtime.SCAN_TASKS_SETTING) == within
        raise InterruptedError
    assert session.conf.get(runtime.SCAN_TASKS_SETTING) == own
