"""Tests for the join and ranking operators on skewed data, where one hot key holds a third of the rows."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from landreel.operators import joins
from landreel.operators.joins import Lookup, lookup_join, salted_join
from landreel.operators.ranking import with_running_totals, top_per_group, with_rank
from landreel.queries import (
    forecasts,
    forecasts_sql,
    loading,
    loading_sql,
    similarity,
    similarity_sql,
)
from landreel.runtime import get_shared_dir, staged
from tests.helpers import (
    assert_tables_equal,
    frame,
    explain_plan,
    run_sql,
    spark_settings,
)


@pytest.fixture
def facts(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN 1 + id % 997 END AS key"
    )
    return spark.range(0, 30_000, 1, 16).selectExpr(key_expr, "id")


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup_df = spark.range(700).selectExpr("id % 500 AS key", "id AS other")
    salted_df = lookup_join(facts, lookup_df, "key", how)
    assert "_salt" in explain_plan(salted_df)
    assert_tables_equal(salted_df, facts.join(lookup_df, "key", how))


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_salting_redistributes_hot_key_from_single_partition(spark, facts):
    lookup_df = spark.range(700).selectExpr("id AS key").hint("merge")
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(staged(facts.coalesce(1)), lookup_df, ["key"], "inner")
        key_partitions = (
            joined_df.select("key", spark_partition_id()).distinct().collect()
        )
    assert sum(key == 0 for key, _ in key_partitions) > 3


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (similarity.user_recommendations, similarity_sql.USER_RECOMMENDATIONS),
        (forecasts.forecast_cutoffs, forecasts_sql.FORECAST_CUTOFFS),
        (loading.land_csv_schema, loading_sql.LAND_CSV_SCHEMA),
    ],
    ids=["recommendations", "cutoffs", "schemas"],
)
@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_queries_match_reference_sql_when_lookups_exceed_broadcast_threshold(
    spark, data_root, query, sql
):
    data_dir = f"{data_root}/sf0.001"
    assert_tables_equal(query(spark, data_dir), run_sql(data_dir, sql))


def test_lookup_size_estimate_includes_nested_values(spark):
    rows = [(1, [("x" * 5000, b"y" * 3000)] * 2), (2, None)]
    lookup = Lookup.of(
        frame(spark, "key int, parts array<struct<a string, b binary>>", rows)
    )
    assert lookup.count == 2 and 16_000 < lookup.n_bytes < 16_500


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_window_function(facts, by):
    window = Window.partitionBy(*by)
    expected_df = facts.select(
        "*",
        F.sum("id").over(window.orderBy(desc("id"))).alias("id_so_far"),
        F.sum("id").over(window).alias("id_total"),
    )
    assert_tables_equal(
        with_running_totals(facts, by, [desc("id")], ["id"]), expected_df
    )


def test_ranks_have_no_gaps(facts):
    ranked_df = with_rank(facts, ["key"], ["id"]).filter("key = 0")
    assert ranked_df.filter("rank != id / 3 + 1 OR group_size != 10000").isEmpty()


def test_top_per_group_applies_partial_limit_before_shuffle(facts):
    assert "Partial" in explain_plan(top_per_group(facts, ["key"], ["id"], 3))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_running_totals_have_bounded_partition_sizes(facts, monkeypatch):
    monkeypatch.setattr("landreel.runtime.ROWS_PER_TASK", 1000)
    totals_df = with_running_totals(facts, [], ["id"], ["id"], work=30_000)
    correct_count = expr("count_if(id_so_far = id * (id + 1) / 2)")
    partition_counts = (
        totals_df.groupBy(spark_partition_id()).agg(correct_count).collect()
    )
    assert (
        sum(n for _, n in partition_counts) == 30_000
        and max(n for _, n in partition_counts) < 2000
    )


@pytest.mark.parametrize("rows_per_salt", [200, 10**6])
@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_shuffle_join_has_bounded_partition_sizes(
    spark, facts, monkeypatch, rows_per_salt
):
    monkeypatch.setattr("landreel.runtime.ROWS_PER_TASK", 600)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    facts = facts.filter("key > 0 OR (key = 0 AND id < 900)")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(facts, spark.range(1000).selectExpr("id AS key"), "key")
        partition_sizes = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == facts.count() and max(partition_sizes) < 1200
