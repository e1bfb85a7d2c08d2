"""Test stratified sharding: shard balance, source distribution, determinism and write order."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landreel.llm import queries
from landreel.llm.sharding import assign_shards, write_shards
from tests.helpers import frame, collect_sorted_tuples
from tests.llm.corpus import collect_sorted_by_id, read_sample_rows


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 400 + ["mid"] * 210 + [None] * 70 + ["rare"] * 7
    return frame(
        spark,
        "doc_id bigint, source string",
        [*enumerate(sources), *[(None, "same")] * 350],
    )


@pytest.fixture(scope="module")
def sharded(docs):
    return assign_shards(docs, 7)


def assert_balanced(rows, num_shards: int):
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(num_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (s, slot) for s in shard_sizes for slot in range(shard_sizes[s])
    }


def test_every_shard_preserves_source_distribution(docs, sharded):
    rows = sharded.collect()
    assert collect_sorted_tuples(sharded, *docs.columns) == collect_sorted_tuples(docs)
    assert_balanced(rows, 7)
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, count in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - count / 7) < 2
            for shard in range(7)
        )


def test_assignment_depends_on_seed_but_not_partitioning(docs, sharded):
    assert collect_sorted_tuples(
        assign_shards(docs.repartition(3), 7)
    ) == collect_sorted_tuples(sharded)
    assert collect_sorted_tuples(
        assign_shards(docs, 7, seed=1)
    ) != collect_sorted_tuples(sharded)


def test_single_row_sources_are_distributed_across_shards(spark):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "if(id < 200, id, -1) AS source"
    )
    singleton_counts = Counter(
        row.shard for row in assign_shards(docs, 4).filter("source >= 0").collect()
    )
    assert min(singleton_counts[shard] for shard in range(4)) > 30


def test_assigns_distinct_shards_when_fewer_rows_than_shards(docs):
    rows = assign_shards(docs.filter("doc_id < 3"), 24).collect()
    assert len({row.shard for row in rows}) == 3 and {row.slot for row in rows} == {0}


def test_part_files_are_written_in_slot_order(sharded, output):
    write_shards(sharded, output, rows_per_part=50)
    part_files = sorted(Path(output, "shard=3").glob("*/*.parquet"))
    assert [
        slot
        for path in part_files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ] == list(range(148))


def test_manifest_matches_sample_data(spark, data_dir):
    rows = collect_sorted_by_id(queries.stratified_shards(spark, data_dir))
    assert_balanced(rows, 24)
    payloads = [doc["text"].encode() for doc in read_sample_rows(data_dir)]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(payload) + 8, zlib.crc32(payload)) for payload in payloads
    ]
