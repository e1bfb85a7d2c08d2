"""Test source mixing against an iterative reference implementation of budget allocation."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from landreel.llm import queries
from landreel.llm.mixing import (
    mix_sources,
    repeat_documents,
    assign_round_robin_weights,
)
from tests.helpers import frame, collect_sorted_tuples
from tests.llm.corpus import collect_sorted_by_id, read_sample_rows

SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget: int) -> dict:
    targets, uncapped_sources = dict.fromkeys(sizes, 0), set(sizes) & set(weights)
    while uncapped_sources:
        shares = {
            s: budget * weights[s] / sum(map(weights.get, uncapped_sources))
            for s in uncapped_sources
        }
        capped = {s: 3 * sizes[s] for s in uncapped_sources if shares[s] > 3 * sizes[s]}
        targets |= capped or shares
        budget, uncapped_sources = budget - sum(
            capped.values()
        ), uncapped_sources - set(capped or shares)
    return targets


def assert_matches_reference(
    mixed_df, weights: dict, budget: int | None = None, seed: int = 0
):
    rows = mixed_df.orderBy(xxhash64(lit(seed), "doc_id")).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size or 0
    targets = reference_targets(
        sizes, weights, sizes.total() if budget is None else budget
    )
    remaining = {
        source: round(target) % (sizes[source] or 1)
        for source, target in targets.items()
    }
    for row in rows:
        size = row.size or 0
        epochs = round(targets[row.source]) // (sizes[row.source] or 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == epochs * size + min(size, remaining[row.source]) <= 3 * size
        remaining[row.source] -= min(size, remaining[row.source])


@pytest.mark.parametrize("budget", [None, 101, 10**7])
def test_budgets_are_redistributed_and_met_exactly(spark, budget):
    sources = (
        ["hot"] * 200 + ["small"] * 22 + [None] * 60 + ["tiny", "unlisted", "unwanted"]
    )
    rows = [
        (doc_id, source, 1 + doc_id * 37 % 90) for doc_id, source in enumerate(sources)
    ]
    docs = frame(
        spark,
        SIZE_SCHEMA,
        [*rows, (None, "hot", 7), (900, "blank", 0), (901, "hot", None)],
    ).repartition(5)
    weights = {
        "hot": 1.0,
        "small": 2.0,
        None: 2.5,
        "tiny": 3.0,
        "blank": 1.0,
        "absent": 9.0,
    }
    weights_df = frame(spark, WEIGHT_SCHEMA, [*weights.items(), ("unwanted", 0.0)])
    assert_matches_reference(
        mix_sources(docs, weights_df, budget, seed=5), weights, budget, seed=5
    )


def test_duplicate_rows_split_partial_epoch_evenly(spark):
    mixed_df = mix_sources(
        frame(spark, SIZE_SCHEMA, [(1, "a", 10)] * 4),
        frame(spark, WEIGHT_SCHEMA, [("a", 1.0)]),
        54,
    )
    assert collect_sorted_tuples(mixed_df, "taken") == [(13,)] * 4


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    docs = frame(
        spark,
        "source string",
        [(source,) for source in (None, "😀", "￿", "a", "Z", "a")],
    )
    assert dict(assign_round_robin_weights(docs).collect()) == {
        "Z": 1,
        "a": 2,
        "￿": 3,
        "😀": 1,
        None: 2,
    }


def test_repeats_documents_and_truncates_last_epoch(spark):
    rows = [
        (" one\ttwo\n three ", 3, 8, "x"),
        ("whole ", 1, 1, "x"),
        ("unused", 1, 0, "x"),
        (None, 0, 0, "x"),
    ]
    mixed_df = frame(
        spark, "text string, size bigint, taken bigint, epoch string", rows
    )
    expected = [
        (" one\ttwo", 2),
        (" one\ttwo\n three ", 0),
        (" one\ttwo\n three ", 1),
        ("whole ", 0),
    ]
    assert (
        collect_sorted_tuples(repeat_documents(mixed_df), "text", "epoch") == expected
    )


def test_sample_mixture_matches_reference(spark, data_dir):
    docs = read_sample_rows(data_dir)
    mixed_df = queries.source_mixture(spark, data_dir)
    assert [row.size for row in collect_sorted_by_id(mixed_df)] == [
        len(re.findall(r"[^ \t-\r]+", doc["text"])) for doc in docs
    ]
    sources = sorted({doc["source"] for doc in docs})
    assert_matches_reference(
        mixed_df, {source: index % 3 + 1 for index, source in enumerate(sources)}
    )
