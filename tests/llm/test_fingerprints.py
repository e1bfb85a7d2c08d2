"""Test fingerprint subtraction against exact set differences of paragraphs."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from landreel.llm.fingerprints import (
    WIDTH,
    compare_versions,
    compute_fingerprint,
    subtract_fingerprints,
)
from landreel.runtime import staged
from tests.helpers import frame
from tests.llm.corpus import EDGE_CASE_TEXTS

VERSION_PAIR_SCHEMA = "old string, new string"
SPARK_HASH_SEED = 42


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def digests(text: str | None) -> set[int]:
    paragraphs = {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}
    return {
        xxhash.xxh64_intdigest(paragraph.encode(), SPARK_HASH_SEED) >> 1
        for paragraph in paragraphs
    }


def test_recovers_exact_diffs_and_retries_large_ones_with_wider_sketch(spark):
    rng = random.Random(1)
    versions = [
        [lines(rng.sample(range(120), rng.randint(0, 100))) for _ in range(2)]
        for _ in range(300)
    ]
    versions += [[old, new] for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    versions.append([lines(range(6000)), lines(range(3000, 9000))])
    rows = compare_versions(
        frame(spark, VERSION_PAIR_SCHEMA, versions).repartition(4), "old", "new"
    ).collect()
    for row in rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.removed, row.added, row.complete) == (
            sorted(old - new),
            sorted(new - old),
            True,
        )
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
    assert {WIDTH, 4 * WIDTH} < {row.sketch_width for row in rows}


def test_recovers_small_edit_of_long_text_from_stored_fingerprints(spark):
    versions = [
        (lines(range(5000)), lines(range(4, 5003))),
        (lines(range(500)), lines(range(500, 999))),
    ]
    versions_df = frame(spark, VERSION_PAIR_SCHEMA, versions)
    fingerprints_df = staged(
        versions_df.select(
            *[
                compute_fingerprint(col(column)).alias(column)
                for column in versions_df.columns
            ]
        )
    )
    assert all(len(row.old) <= 3264 for row in fingerprints_df.collect())
    diffs = [
        row[0]
        for row in fingerprints_df.select(
            subtract_fingerprints(col("old"), col("new")).alias("c")
        ).collect()
    ]
    (edit,) = (diff for diff in diffs if diff.complete)
    assert (edit.removed, edit.added) == (
        sorted(digests(lines(range(4)))),
        sorted(digests(lines(range(5000, 5003)))),
    )
